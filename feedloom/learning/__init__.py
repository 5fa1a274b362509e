"""Machine learning models for posts. Both training and inference run on Spark."""

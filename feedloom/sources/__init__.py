"""Data sources and sinks: databases, topics, streams, landed files and tables."""

"""Reports on posts. Each is a function that takes cleaned records and returns a DataFrame."""

"""Column expressions for post fields: strings, numbers, timestamps and JSON."""

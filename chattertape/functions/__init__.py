"""Column expressions for text, sentiment, timestamps, JSON and compressed files."""

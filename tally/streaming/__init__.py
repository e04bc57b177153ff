"""Structured Streaming jobs over delivered feed files."""

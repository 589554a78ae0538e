"""Structured Streaming jobs over delivered reading files."""

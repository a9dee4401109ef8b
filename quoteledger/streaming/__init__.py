"""Structured Streaming jobs over landed pages and quotes."""

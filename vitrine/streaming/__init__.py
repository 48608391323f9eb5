"""Structured Streaming jobs over arriving purchase files."""

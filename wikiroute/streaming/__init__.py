"""Structured Streaming jobs over arriving log lines."""

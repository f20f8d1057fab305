"""Structured Streaming jobs over delivered play log lines."""

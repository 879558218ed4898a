"""Structured Streaming jobs over the raw event and order streams."""

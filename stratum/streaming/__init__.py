"""Structured Streaming jobs over the page responses and the change feed."""

"""Structured Streaming jobs over the stored tables."""

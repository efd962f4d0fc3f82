"""Structured Streaming jobs over the online line feed."""

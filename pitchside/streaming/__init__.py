"""Structured Streaming jobs over the landed main feed."""

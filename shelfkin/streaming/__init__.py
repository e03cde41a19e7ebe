"""Structured Streaming jobs over broker frames and recommendation requests."""

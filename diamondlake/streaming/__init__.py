"""Structured Streaming jobs over landed market pulls."""

"""Structured Streaming jobs over the raw lake zone."""

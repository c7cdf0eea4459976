"""Structured Streaming jobs over the live feed of raw payload lines."""

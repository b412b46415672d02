"""Structured Streaming jobs over the arriving flight log."""

"""Structured Streaming jobs over landed event logs."""

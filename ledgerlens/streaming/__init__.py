"""Structured Streaming jobs over the line journal."""

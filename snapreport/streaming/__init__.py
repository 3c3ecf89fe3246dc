"""Structured Streaming jobs over detail files arriving in a folder."""

"""Structured Streaming jobs over the live state feed and the command log."""

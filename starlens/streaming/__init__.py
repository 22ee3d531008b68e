"""Structured Streaming jobs over arriving rentals and export files."""

"""Structured Streaming jobs for incrementally arriving source rows."""

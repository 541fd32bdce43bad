"""Structured Streaming jobs that read from a landing directory and incrementally update stored tables."""

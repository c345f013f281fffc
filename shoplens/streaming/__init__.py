"""Structured Streaming jobs over a landing folder of tracking log files."""

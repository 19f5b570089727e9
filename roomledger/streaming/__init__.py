"""Structured Streaming jobs with exactly-once writes to the store."""

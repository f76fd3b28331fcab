"""Structured Streaming jobs. Each has exactly-once output and resumes from its own checkpoint."""

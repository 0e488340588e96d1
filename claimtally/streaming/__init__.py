"""Structured Streaming jobs. They never drop late data and resume where they left off after a restart."""

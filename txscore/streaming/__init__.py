"""Structured Streaming jobs: the feed relay and the scorer."""

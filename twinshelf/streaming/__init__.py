"""Structured Streaming jobs for incoming catalog rows and scoring requests."""

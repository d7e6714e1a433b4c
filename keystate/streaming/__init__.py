"""Structured Streaming jobs and the steps they take per micro-batch."""

"""Structured Streaming queries that update tables incrementally and resume from checkpoints."""

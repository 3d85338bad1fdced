"""Continuous jobs: checkpointed Structured Streaming queries with keyed upserts."""

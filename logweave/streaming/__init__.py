"""Structured Streaming jobs: checkpointed ingest, restart policy, live aggregates."""

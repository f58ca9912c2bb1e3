"""Structured Streaming versions of the batch jobs, with checkpointed state and idempotent sinks."""

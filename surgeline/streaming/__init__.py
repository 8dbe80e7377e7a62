"""Continuous, checkpointed forms of the batch jobs (Structured Streaming)."""

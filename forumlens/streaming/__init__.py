"""Structured Streaming versions of the batch jobs, with checkpointed state and
exactly-once sinks."""

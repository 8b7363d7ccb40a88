"""Checkpointed incremental ingest, stream fan-out and key-based merges."""

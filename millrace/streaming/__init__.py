"""Structured Streaming helpers: checkpointed runs and replay-safe micro-batch sinks."""

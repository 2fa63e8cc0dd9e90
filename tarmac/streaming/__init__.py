"""Structured Streaming jobs over topic messages with checkpointed state."""

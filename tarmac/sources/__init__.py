"""Readers: stored tables, zipped CSV archives and topic messages (batch and stream)."""

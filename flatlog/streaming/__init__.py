"""Structured Streaming versions of the base and entity tables."""

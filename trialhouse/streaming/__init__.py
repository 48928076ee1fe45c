"""Structured Streaming versions of the load, mart and report jobs."""

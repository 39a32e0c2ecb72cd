"""Structured Streaming versions of the action-log jobs."""

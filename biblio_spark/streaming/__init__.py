"""Structured Streaming versions of the extraction, line-count and decision jobs."""

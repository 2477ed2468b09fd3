"""Structured Streaming versions of the report, profile and cache jobs."""

"""Structured Streaming versions of the validation and monitoring jobs."""

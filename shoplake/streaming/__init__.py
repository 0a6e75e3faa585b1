"""Structured Streaming runners and jobs."""

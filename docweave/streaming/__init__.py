"""Structured Streaming forms of the history, receipt and queue jobs."""

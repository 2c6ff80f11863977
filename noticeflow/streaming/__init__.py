"""Structured Streaming versions of the feeds and of the arrival-time reports."""

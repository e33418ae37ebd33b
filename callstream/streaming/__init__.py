"""Structured Streaming jobs and scans that keep state per key."""

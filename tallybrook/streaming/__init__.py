"""Streaming reports with exactly-once updates across restarts."""

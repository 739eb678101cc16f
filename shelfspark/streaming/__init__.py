"""Structured Streaming jobs for uploads and search attempts."""

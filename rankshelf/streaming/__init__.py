"""Structured Streaming jobs that incrementally update tables from the review and record feeds."""

"""Structured Streaming jobs that incrementally update tables as archives and reports arrive."""

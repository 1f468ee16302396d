"""Structured Streaming jobs that update tables as pages and raw rows arrive."""

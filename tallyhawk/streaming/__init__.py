"""Restartable Structured Streaming jobs that process files from landing folders."""

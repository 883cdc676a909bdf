"""Structured Streaming jobs: draining landing folders, keeping keyed silver tables
current across restarts, and running totals over an appended table."""

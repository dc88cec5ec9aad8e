"""Structured Streaming jobs: runs, findings and uploads processed as they land."""

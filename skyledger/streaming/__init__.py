"""Structured Streaming jobs that keep summaries and current-state tables up to date."""

"""Data sources: stored tables, raw response bodies, saved JSON files and the time-tracking service."""

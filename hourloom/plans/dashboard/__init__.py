"""Metrics for the client and the dashboard."""

"""Relationships between tasks, lists and users."""

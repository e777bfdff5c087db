"""Incremental refresh of stored tables from refetched data."""

"""Data quality checks to run before billing."""

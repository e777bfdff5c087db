"""Per-user reports."""

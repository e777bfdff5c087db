"""Output sinks: tables, CSV and text reports, JSON snapshots and versioned tables."""

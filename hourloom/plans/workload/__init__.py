"""Daily and weekly workload analysis."""

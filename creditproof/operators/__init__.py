"""Distributed operators not built into Spark: exact ranking, pair counting, skew-safe joins and grouped fitting."""

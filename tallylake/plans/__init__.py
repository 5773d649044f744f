"""Inspect Spark's executed plans to measure what a query actually read."""

"""Structured Streaming utilities and the jobs that maintain live tables."""

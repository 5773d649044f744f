"""API request log analytics: latency, bursts, retries and feature flags."""

"""Structured Streaming jobs: snapshot reconciliation, notification and subscriptions."""

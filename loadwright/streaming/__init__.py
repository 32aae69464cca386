"""Streaming versions of the loads and reports. Each function starts and returns a Structured Streaming query."""

"""Streaming jobs. Each processes the data that has arrived since its last run in the same warehouse, then stops."""

"""Maintenance jobs for the stored definitions, the request queue and the run log."""

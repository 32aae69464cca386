"""Audited operations on stored tables: flows, statements, processes and control table maintenance."""

"""Jobs for multi-step processes: staging, auditing, restarts and execution from stored definitions."""

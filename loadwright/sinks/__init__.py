"""Data sinks. File sinks always write to a new folder and never overwrite an existing one."""

"""Jobs that read from and write to a key-value entity store."""

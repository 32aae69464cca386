"""Jobs that load data and run SQL statements across tables and databases."""

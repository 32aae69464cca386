"""Storage layer: atomically published Parquet tables and shared scratch space."""

"""Prebuilt jobs for a ledger warehouse, composed from the rest of the library.

Most jobs take ``(spark, data_dir)``, where ``data_dir`` contains one ``<table>.parquet`` file or directory per input
table, and return a DataFrame. Inputs are never modified. Jobs that write tables also take ``work_dir``, the
warehouse root, which defaults to a new temporary directory.

The ``.sql`` file next to a job is its reference implementation in plain SQL. The tests compare the two results.
"""

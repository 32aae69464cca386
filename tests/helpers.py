"""Helpers for building test data, inspecting query plans and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from loadwright.jobs.plain_sql import load_job_sql
from loadwright.schema import as_schema


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(df, expected):
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_counts, expected_counts = (
        Counter(repr(tuple(row)) for row in rows) for rows in (df.collect(), expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus, such as {sorted(extra)[:3]}; {len(missing)} missing, such as {sorted(missing)[:3]}"


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result_df, job, data_dir):
    expected = connect_duckdb(data_dir).sql(load_job_sql(job))
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_folders(df):
    """Return the directories of the files Spark plans to scan after partition pruning."""
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    folders = set()
    for scan in (scans.apply(index) for index in range(scans.size())):
        partitions = (
            scan.inputRDD().partitions()
            if scan.getClass().getSimpleName() == "FileSourceScanExec"
            else []
        )
        folders |= {
            file.toPath().getParent().toString()
            for partition in partitions
            for file in partition.files()
        }
    return folders


def collect_log_events(warehouse, *columns):
    selected_columns = columns or ("process_step", "status_id", "rows_affected")
    return collect_rows(
        warehouse.log().orderBy("queue_id", "log_id").select(*selected_columns)
    )


def write_files(folder, files):
    """Write a mapping of relative paths to bytes under a folder and return the folder's path."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def make_dataframe(spark, schema, **columns):
    """Build a DataFrame from column values. Scalars are repeated for every row, and omitted columns are null."""
    schema = as_schema(schema)
    num_rows = max(
        (len(values) for values in columns.values() if isinstance(values, list)),
        default=1,
    )
    data = [columns.get(name) for name in schema.names]
    return spark.createDataFrame(
        zip(*(col if isinstance(col, list) else [col] * num_rows for col in data)),
        schema,
    )

"""Partition-pruned and bucketed scans for matching a small batch of keys against a large table."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, lit

from loadwright.schema import named, quoted
from loadwright.storage.layout import (
    NULL_PARTITION_VALUE,
    REJECTED_COLUMN,
    WRITE_ID_COLUMN,
)
from loadwright.storage.table import Table

# Maps a subset of the partition columns to their selected values, cast to strings.
PartitionSelection = dict[str, set[str | None]]


def _select_partitions(table: Table, keys: DataFrame) -> PartitionSelection:
    # Values derived from a timestamp depend on the writer's session time zone, so they cannot be used for pruning.
    known_columns = [
        (name, dtype) for name, dtype in keys.dtypes if dtype != "timestamp"
    ]
    unknown_columns = {
        field.name
        for field in table.schema
        if (field.name, field.dataType.simpleString()) not in known_columns
    }
    exprs = table.layout.values(unknown_columns)
    if not exprs or table.is_one_folder():
        return {}
    partition_rows = (
        keys.select(*(expr.cast("string").alias(name) for name, expr in exprs.items()))
        .distinct()
        .collect()
    )
    return {name: {row[name] for row in partition_rows} for name in exprs}


def _build_partition_predicate(selection: PartitionSelection) -> Column:
    condition = lit(True)
    for name, values in selection.items():
        in_values = named(name).cast("string").isin(sorted(values - {None}))
        condition &= in_values | isnull(named(name)) if None in values else in_values
    return condition


def partition_filter(table: Table, keys: DataFrame) -> Column:
    """Return a predicate for the table's scan that matches every partition that could contain one of the keys.

    It only uses partition columns that can be derived from ``keys``. One row per partition is collected to the driver.
    """
    return _build_partition_predicate(_select_partitions(table, keys))


def lookup_rows(table: Table, **values: object) -> DataFrame:
    """Return the rows that match the given column values, using partition pruning. None matches any value."""
    filters = {name: value for name, value in values.items() if value is not None}
    keys = table.spark.sql("VALUES (0)").select(
        *(lit(value).alias(name) for name, value in filters.items())
    )
    df = table.scan().filter(partition_filter(table, keys))
    for name, value in filters.items():
        df = df.filter(named(name) == value)
    return df.drop(*table.layout.computed)


def _list_partition_values(
    table: Table, selection: PartitionSelection
) -> list[dict[str, str | None]]:
    """Return the partition values of each current folder that matches the selection, without listing other folders."""

    def parse_partition_values(folder: str) -> dict[str, str | None]:
        segments = (
            segment.split("=")
            for segment in folder.removeprefix(f"{table.path}/data/").split("/")
        )
        return {
            unquote(name): None if value == NULL_PARTITION_VALUE else unquote(value)
            for name, value in segments
        }

    def is_selected(folder: str) -> bool:
        return all(
            value in selection[name]
            for name, value in parse_partition_values(folder).items()
            if name in selection
        )

    folders = list(filter(is_selected, table.parts))
    for _ in table.layout.columns:
        folders = [
            child
            for folder in folders
            for child in table.files.partitions(folder) or [folder]
            if is_selected(child)
        ]
    return list(map(parse_partition_values, folders))


@contextmanager
def bucketed_scan(table: Table, keys: DataFrame) -> Iterator[DataFrame]:
    """Yield a bucketed scan of the partitions that could contain the keys, which Spark can join without shuffling it.

    Spark only reads bucketing metadata from its catalog, so the partitions are registered in an external table for the
    duration of the block. Adopted data is not bucketed until it is rewritten, and forces a fallback to a plain scan.
    """
    layout = table.layout
    data_path = f"{table.path}/data/"
    selection = _select_partitions(table, keys)
    if not (
        layout.bucket_by
        and table.parts
        and all(part.startswith(data_path) for part in table.parts)
    ):
        yield table.scan().filter(_build_partition_predicate(selection))
        return
    partition_cols, sql_args, partition_specs = (
        [WRITE_ID_COLUMN, REJECTED_COLUMN, *map(quoted, layout.columns)],
        {},
        [],
    )
    for partition_values in _list_partition_values(table, selection):
        spec_args = {
            f"v{len(sql_args) + i}": value
            for i, value in enumerate(partition_values.values())
        }
        partition_specs.append(
            f"PARTITION ({', '.join(map('{} = :{}'.format, partition_cols, spec_args))})"
        )
        sql_args |= spec_args
    table_name = f"loadwright_{uuid.uuid4().hex}"
    spark = table.spark
    bucket_key, sort_key = (
        ", ".join(map(quoted, names))
        for names in (layout.bucket_by, layout.sort_by or layout.bucket_by)
    )
    spark.sql(
        f"""CREATE TABLE {table_name} ({table.scan([]).schema.toDDL()}, {WRITE_ID_COLUMN} string, {REJECTED_COLUMN} string) USING parquet
            PARTITIONED BY ({", ".join(partition_cols)}) CLUSTERED BY ({bucket_key}) SORTED BY ({sort_key}) INTO {layout.groups} BUCKETS
            LOCATION ?""",
        [data_path],
    )
    try:
        if partition_specs:
            spark.sql(
                f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}", sql_args
            )
        yield spark.table(table_name).drop(WRITE_ID_COLUMN, REJECTED_COLUMN).filter(
            _build_partition_predicate(selection)
        )
    finally:
        spark.sql(f"DROP TABLE {table_name}")

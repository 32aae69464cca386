"""Inspect Parquet files and directories written by other tools, so a table can adopt them without data loss."""

import posixpath
from itertools import takewhile

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import bool_or
from pyspark.sql.types import (
    DataType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from loadwright.schema import named
from loadwright.sizing import estimated_bytes
from loadwright.storage.files import FileSystem, escape_glob, read_parquet

_PARQUET_HEADER = b"PAR1"
# Commit log of Spark's streaming file sink. The output directory may also contain files that are not in the log.
STREAM_METADATA_DIR = "_spark_metadata"
# Overrides for the partition types Spark infers from directory names, which carry no time zone.
_PARTITION_TYPE_OVERRIDES = {
    NullType(): StringType(),
    TimestampType(): TimestampNTZType(),
}


def infer_merged_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the merged schema of all files, including partition columns. Tasks read only the Parquet footers.

    Spark's default inference would use a single file's schema and read the postcode 01234 as a number. Here a
    partition column stays a string unless every value round-trips through its inferred type. Files with conflicting
    column types need an explicit schema.
    """
    inferred_schema = spark.read.parquet(escape_glob(path), mergeSchema=True).schema
    partition_types = {
        name: inferred_schema[name].dataType
        for name in discover_partition_columns(spark, path, inferred_schema.names)
    }
    if not partition_types:
        return inferred_schema
    partition_types = {
        name: _PARTITION_TYPE_OVERRIDES.get(data_type, data_type)
        for name, data_type in partition_types.items()
    }
    raw_values_df = read_parquet(
        spark,
        StructType(
            [StructField(name, StringType()) for name in ("_none", *partition_types)]
        ),
        [path],
    )
    lossy_flags = (
        raw_values_df.drop("_none")
        .distinct()
        .agg(*(_is_lossy_cast(*item) for item in partition_types.items()))
        .first()
    )
    partition_types = {
        name: StringType() if is_lossy else data_type
        for (name, data_type), is_lossy in zip(partition_types.items(), lossy_flags)
    }
    return StructType(
        [
            (
                StructField(field.name, partition_types[field.name])
                if field.name in partition_types
                else field
            )
            for field in inferred_schema
        ]
    )


def _is_lossy_cast(name: str, data_type: DataType) -> Column:
    return bool_or(
        ~named(name).try_cast(data_type).cast("string").eqNullSafe(named(name))
    )


def discover_partition_columns(
    spark: SparkSession, path: str, columns: list[str]
) -> list[str]:
    """Return the subset of ``columns`` that Spark discovers as partition columns, outermost first."""
    discovered_cols = (
        read_parquet(spark, "_none int", [path]).columns
        if FileSystem(spark, path).partitions(path)
        else []
    )
    return [
        name
        for discovered_col in discovered_cols
        for name in columns
        if name.lower() == discovered_col.lower()
    ]


def has_undiscovered_files(spark: SparkSession, path: str) -> bool:
    """Check whether Spark would skip data files next to partition directories or in non-partition subdirectories."""
    filesystem = FileSystem(spark, path)
    if not filesystem.is_folder(path):
        return False
    if filesystem.partitions(path):
        return filesystem.has_file(path, "[!._]*", _PARQUET_HEADER)
    reader = spark.read.schema("_none int")
    top_level_df, recursive_df = (
        reader.parquet(escape_glob(path), recursiveFileLookup=recursive)
        for recursive in (False, True)
    )
    return estimated_bytes(recursive_df) > estimated_bytes(top_level_df)


def find_replaceable_parts(
    spark: SparkSession, root: str, directories: set[str]
) -> set[str]:
    """Return the smallest units to swap to replace the files in ``directories``, which may be under an adopted root.

    An adopted single file is replaced on its own, regardless of its siblings. A partition is replaced together with
    its non-partition subdirectories. Streaming sink output is replaced as a whole, because Spark can distinguish
    committed files from orphaned ones only at its root.
    """
    can_replace_partitions = not FileSystem(spark, root).is_folder(
        f"{root}/{STREAM_METADATA_DIR}"
    )

    def resolve_part(directory: str) -> str:
        if not directory.startswith(f"{root}/"):
            return root if directory == posixpath.dirname(root) else directory
        segments = (
            directory.removeprefix(f"{root}/").split("/")
            if can_replace_partitions
            else []
        )
        return "/".join([root, *takewhile(lambda segment: "=" in segment, segments)])

    return set(map(resolve_part, directories))

"""List and read the files in a landing directory. Paths are relative to the input root.

Files with ordinary names use Spark's built-in sources. Those sources skip empty files and names that start with a dot
or an underscore or end in ``._COPYING_``, and they fail on names containing a colon. Such files are still valid input,
so tasks also list the directory through Arrow's filesystems and read the files Spark would miss.
"""

import fnmatch
import posixpath
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import isqrt

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    instr,
    lit,
    replace,
    substr,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadwright.errors import LoadError
from loadwright.functions.text import base_name
from loadwright.schema import as_schema
from loadwright.sizing import TASK_OVERHEAD_BYTES
from loadwright.storage.adoption import STREAM_METADATA_DIR
from loadwright.storage.files import STRICT_READ_OPTIONS, FileSystem, escape_glob
from loadwright.storage.scratch import materialize_with_metric
from loadwright.storage.task_files import resolve_filesystem, register_pickle_by_value

# Maps compressed file extensions to Arrow codec names.
CODECS = {"gz": "gzip", "deflate": "gzip", "bz2": "bz2", "zst": "zstd"}
TASK_BYTES = 64 << 20
BATCH_BYTES = 4 << 20
BATCH_ROWS = 10_000
_ENTRY_SCHEMA = (
    "location string, size bigint, modified_at timestamp_ntz, is_folder boolean"
)
# Names that Spark skips or fails on, plus extensions for which its codec choice would differ from ``CODECS``.
_SPECIAL_NAME_PATTERN = r"(?:\A|/)[._]|:|\._COPYING_(?:/|\z)|\.(?!(?:gz|deflate|bz2)\z)(?i:gz|gzip|deflate|bz2|zstd?|lz4|snappy)\z"
# Magic bytes of the .crc sidecar that Hadoop creates for each file it writes to local disk.
_CHECKSUM_HEADER = b"crc\0"


@dataclass(frozen=True)
class _FileSelection:
    """Files under ``top`` whose names match a glob. ``prefix`` is the path of ``top`` relative to the root."""

    spark: SparkSession
    top: str
    prefix: str
    pattern: str
    recursive: bool

    def describe(self, files_df: DataFrame) -> DataFrame:
        """Add file_path, codec and is_ordinary, derived from the ``below`` column (the path relative to ``top``)."""
        supports_utf8_paths = (
            self.spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
        )
        is_special = col("below").rlike(
            _SPECIAL_NAME_PATTERN
            if supports_utf8_paths
            else rf"{_SPECIAL_NAME_PATTERN}|\P{{ASCII}}"
        )
        codec = coalesce(
            *(
                when(col("below").endswith(f".{ext}"), codec_name)
                for ext, codec_name in CODECS.items()
            )
        )
        path = concat(lit(self.prefix), "below")
        return files_df.withColumns(
            {"file_path": path, "codec": codec, "is_ordinary": ~is_special}
        )

    def scan(self, file_format: str, **options: str) -> DataFrame:
        filesystem = FileSystem(self.spark, self.top)
        # If a streaming sink also writes here, Spark reads only that sink's files unless the path is a glob.
        load_path = escape_glob(self.top) + (
            "{}" if filesystem.is_folder(f"{self.top}/{STREAM_METADATA_DIR}") else ""
        )
        files_df = self.spark.read.load(
            load_path,
            file_format,
            recursiveFileLookup=True,
            **STRICT_READ_OPTIONS,
            **options,
        )
        url = col("_metadata.file_path")
        base_path = f"/{filesystem.url_path(self.top)}/"
        rel_path = substr(url, instr(url, base_path) + len(base_path))
        rel_path = when(
            rel_path.contains("%"), url_decode(replace(rel_path, lit("+"), lit("%2B")))
        ).otherwise(rel_path)
        metadata_cols = {
            "below": rel_path,
            "size": col("_metadata.file_size"),
            "start": col("_metadata.file_block_start"),
        }
        is_match = base_name(col("below")).rlike(
            rf"\A{fnmatch.translate(self.pattern)}\z"
        )
        is_within_depth = ~col("below").contains("/") | self.recursive
        return self.describe(files_df.withColumns(metadata_cols)).where(
            col("is_ordinary") & is_match & is_within_depth
        )


@dataclass(frozen=True)
class FileListing:
    """A materialized listing (file_path, location, size, modified_at, codec, is_ordinary) with summary statistics.

    ``scan`` reads the ordinary files with a Spark file source. Filters on file_path, size or codec are pushed down
    and applied before any file is opened.
    """

    files: DataFrame
    scan: Callable[..., DataFrame]
    work_bytes: int
    largest: int
    has_compressed: bool
    has_odd_names: bool

    @property
    def tasks(self) -> int:
        """The number of tasks to use, based on total input size."""
        cores = self.files.sparkSession.sparkContext.defaultParallelism
        return max(
            self.work_bytes // TASK_BYTES,
            min(cores, isqrt(self.work_bytes // TASK_OVERHEAD_BYTES)),
            1,
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition files or file splits into ``tasks`` partitions."""
        return df.repartition(self.tasks)


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: StructType | str
) -> DataFrame:
    """Map each row to zero or more output rows, emitted in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(as_schema(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for output_row in (
            output_row
            for batch in batches
            for row in batch.to_pylist()
            for output_row in func(row)
        ):
            buffer.append(output_row)
            buffer_size += sum(
                len(value)
                for value in output_row.values()
                if isinstance(value, str | bytes)
            )
            if buffer_size >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def with_storage_columns(
    df: DataFrame, columns_ddl: str, read_fn: Callable[[dict], dict]
) -> DataFrame:
    """Add or replace the columns that ``read_fn`` reads from storage for each row."""
    added_schema = as_schema(columns_ddl)
    schema = StructType(
        [
            *(
                field
                for field in df.schema.toNullable()
                if field.name not in added_schema.names
            ),
            *added_schema,
        ]
    )
    return flat_map_rows(df, lambda row: [row | read_fn(row)], schema)


def _list_entries(parent: dict, pattern: str, recursive: bool) -> Iterator[dict]:
    filesystem, path = resolve_filesystem(directory := parent["location"])
    infos = filesystem.get_file_info(fs.FileSelector(path))
    checksum_names = {f".{info.base_name}.crc" for info in infos if info.is_file}

    def is_checksum(info: fs.FileInfo) -> bool:
        if info.base_name not in checksum_names:
            return False
        with filesystem.open_input_file(info.path) as file:
            return file.read(len(_CHECKSUM_HEADER)) == _CHECKSUM_HEADER

    for info in infos:
        entry = {
            "location": f"{directory}/{info.base_name}",
            "is_folder": info.type == fs.FileType.Directory,
        }
        if (
            info.is_file
            and fnmatch.fnmatchcase(info.base_name, pattern)
            and not is_checksum(info)
        ):
            yield entry | {
                "size": info.size,
                "modified_at": info.mtime_ns // 1_000_000 * 1000,
            }
        elif recursive and entry["is_folder"]:
            yield entry


def list_files(
    spark: SparkSession, root: str, pattern: str = "*", recursive: bool = False
) -> FileListing:
    """List the files that match a glob such as ``east/*.txt``. A pattern naming a directory matches all its files.

    Directories at each depth are listed in parallel, and no paths are collected to the driver. Timestamps are in UTC.
    """
    filesystem = FileSystem(spark, root)
    root = filesystem.qualified(root).rstrip("/")
    full_path = filesystem.spelled(f"{root}/{pattern}").rstrip("/")
    base_dir, name_pattern = (
        (full_path, "*")
        if filesystem.is_folder(full_path)
        else posixpath.split(full_path)
    )
    if not filesystem.is_folder(base_dir):
        raise LoadError(f"there is no folder {base_dir}")
    selection = _FileSelection(
        spark, base_dir, f"{base_dir}/"[len(root) + 1 :], name_pattern, recursive
    )
    count_exprs = "count(codec), count_if(NOT is_ordinary), count_if(is_folder)"
    metrics = expr(
        f"struct(sum(size + {TASK_OVERHEAD_BYTES}), max(size), {count_exprs})"
    )
    dirs_df = spark.range(1, numPartitions=1).select(lit(base_dir).alias("location"))
    level_dfs = []
    level_stats = []
    while dirs_df is not None:
        entries_df = flat_map_rows(
            dirs_df,
            partial(_list_entries, pattern=name_pattern, recursive=recursive),
            _ENTRY_SCHEMA,
        )
        entries_df = selection.describe(
            entries_df.withColumn("below", substr("location", lit(len(base_dir) + 2)))
        )
        level_df, (*stats, num_subdirs) = materialize_with_metric(entries_df, metrics)
        level_dfs.append(level_df)
        level_stats.append([value or 0 for value in stats])
        num_partitions = min(num_subdirs, 4 * spark.sparkContext.defaultParallelism)
        dirs_df = (
            level_df.where("is_folder").select("location").repartition(num_partitions)
            if num_subdirs
            else None
        )
    work_bytes, max_sizes, compressed_counts, special_counts = zip(*level_stats)
    files_df = (
        reduce(DataFrame.union, level_dfs)
        .where("NOT is_folder")
        .drop("is_folder", "below")
    )
    return FileListing(
        files_df,
        selection.scan,
        sum(work_bytes),
        max(max_sizes),
        any(compressed_counts),
        any(special_counts),
    )


def _read_content(file: dict) -> dict:
    filesystem, path = resolve_filesystem(file["location"])
    with filesystem.open_input_file(path) as stream:
        return {"file_bytes": stream.read()}


def read_files(
    spark: SparkSession, root: str, pattern: str = "*", recursive: bool = False
) -> DataFrame:
    """Read each matching file as one row of file_path, modified_at and file_bytes."""
    listing = list_files(spark, root, pattern, recursive)
    modified_at = "timestampadd(MILLISECOND, unix_millis(modificationTime), TIMESTAMP_NTZ '1970-01-01') AS modified_at"
    non_empty_df = (
        listing.scan("binaryFile")
        .where("size > 0")
        .selectExpr("file_path", modified_at, "content AS file_bytes")
    )
    files_df = non_empty_df.union(
        listing.files.where("size = 0").selectExpr("file_path", "modified_at", "X''")
    )
    if not listing.has_odd_names:
        return files_df
    fallback_df = listing.deal(listing.files.where("size > 0 AND NOT is_ordinary"))
    return files_df.union(
        with_storage_columns(fallback_df, "file_bytes binary", _read_content).select(
            files_df.columns
        )
    )


register_pickle_by_value(__name__)

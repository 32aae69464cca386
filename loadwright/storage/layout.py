"""Physical table layout: partitioning, bucketing, and sort order within files."""

import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, raise_error, when
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from loadwright.errors import SchemaError
from loadwright.schema import disambiguate_names, named, quoted, require_columns
from loadwright.storage.files import read_parquet

# Two partition levels sit above the table's own: one identifies the write, the other separates rejected and valid rows.
WRITE_ID_COLUMN = "_write"
REJECTED_COLUMN = "_rejected"
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
GROUP_BYTES = 128 << 20
# Types whose values round-trip through a partition folder name, regardless of the session time zone.
_PARTITIONABLE_TYPES = (
    BooleanType | DateType | NumericType | StringType | TimestampNTZType
)


def _references_column(sql: str, column: str) -> bool:
    return bool(re.search(rf"(?i)(?<!\w){re.escape(column)}(?!\w)", sql))


@dataclass(frozen=True)
class Layout:
    """A table's partitioning, bucketing and sort order. The default is unpartitioned and unsorted.

    :param partition_by: table columns to partition by. String values must not be empty.
    :param computed: additional int partition columns, each derived from the row by a SQL expression. The placeholder
        ``{groups}`` expands to a count that grows with the table, which keeps hash partitions at a stable size.
        In SQL, these columns appear after the table's own, unless their names start with an underscore.
    :param bucket_by: the key used to hash rows into ``groups`` buckets, for shuffle-free joins.
    """

    partition_by: Sequence[str] = ()
    computed: Mapping[str, str] = field(default_factory=dict)
    sort_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    groups: int = 1

    @property
    def columns(self) -> list[str]:
        return [*self.partition_by, *self.computed]

    @property
    def grows(self) -> bool:
        return bool(self.bucket_by) or any(
            "{groups}" in sql for sql in self.computed.values()
        )

    def places_by(self, column: str) -> bool:
        """Return whether the column affects a row's partition or bucket."""
        is_referenced = any(
            _references_column(sql, column) for sql in self.computed.values()
        )
        return is_referenced or column in (*self.partition_by, *self.bucket_by)

    def check(self, spark: SparkSession, schema: StructType) -> None:
        """Validate that rows with this schema can be written in this layout and read back unchanged."""
        require_columns(
            [*self.partition_by, *self.bucket_by, *self.sort_by],
            schema.names,
            "the table has no column",
        )
        names = [*schema.names, *self.computed]
        if duplicates := [
            name
            for name, unique in zip(names, disambiguate_names(names))
            if name != unique
        ]:
            raise SchemaError(f"the table has two columns named {duplicates[0]}")
        for name in self.partition_by:
            if not isinstance(dtype := schema[name].dataType, _PARTITIONABLE_TYPES):
                raise SchemaError(
                    f"no folder name can hold the {dtype.simpleString()} {name}; use a computed partition"
                )
        if self.computed:
            read_parquet(spark, schema, []).withColumns(self.values())

    def sized_for(self, table_bytes: int) -> Self:
        """Return a copy with enough groups to keep each group, or each of its buckets, within about ``GROUP_BYTES``."""
        groups = self.groups
        while groups ** (2 if self.bucket_by else 1) * GROUP_BYTES < table_bytes:
            groups *= 2
        return replace(self, groups=groups)

    def values(self, unknown_columns: Collection[str] = ()) -> dict[str, Column]:
        """Return the expression for each partition column, omitting those that depend on ``unknown_columns``."""
        exprs = {
            name: named(name)
            for name in self.partition_by
            if name not in unknown_columns
        }
        for name, sql in self.computed.items():
            if not any(_references_column(sql, column) for column in unknown_columns):
                exprs[name] = F.expr(
                    f"int({sql.replace('{groups}', str(self.groups))})"
                )
        return exprs

    def write(self, df: DataFrame, folder: str) -> tuple[str, int, int]:
        """Write to a new folder and return the path of the valid rows, their count, and the rejected row count.

        Rows where the optional ``REJECTED_COLUMN`` is true are written to :meth:`reject_folder`.
        """
        if self.columns or self.bucket_by:
            df = self._gathered(
                df
                if REJECTED_COLUMN in df.columns
                else df.withColumn(REJECTED_COLUMN, lit(False))
            )
        partition_cols = (
            [REJECTED_COLUMN, *self.columns] if REJECTED_COLUMN in df.columns else []
        )
        observation = Observation()
        rejected_metric = count_if(
            col(REJECTED_COLUMN) if partition_cols else lit(False)
        )
        df = df.observe(
            observation, count("*").alias("all"), rejected_metric.alias("rejects")
        )
        if self.bucket_by:
            self._write_buckets(df, folder, partition_cols)
        else:
            df = (
                df.sortWithinPartitions(*map(named, [*partition_cols, *self.sort_by]))
                if self.sort_by
                else df
            )
            df.write.parquet(folder, partitionBy=partition_cols or None)
        total = observation.get["all"]
        rejected = observation.get["rejects"]
        return (
            f"{folder}/{REJECTED_COLUMN}=false" if partition_cols else folder,
            total - rejected,
            rejected,
        )

    def reject_folder(self, folder: str) -> str:
        return "/".join(
            [
                folder,
                f"{REJECTED_COLUMN}=true",
                *(f"{name}={NULL_PARTITION_VALUE}" for name in self.columns),
            ]
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition and bucket so tasks don't each write to every folder. Skewed partitions are split."""
        exprs, dtypes = self.values(), dict(df.dtypes)
        for name in (name for name in self.partition_by if dtypes[name] == "string"):
            error = raise_error(
                f"'' or '{NULL_PARTITION_VALUE}' in the partition column {name} would read back as null"
            )
            exprs[name] = when(
                exprs[name].isin("", NULL_PARTITION_VALUE), error
            ).otherwise(exprs[name])
        exprs = {
            name: when(~col(REJECTED_COLUMN), expr) for name, expr in exprs.items()
        }
        if self.bucket_by:
            exprs["_bucket"] = pmod(
                F.hash(*map(named, self.bucket_by)), lit(self.groups)
            )
        return (
            df.withColumns(exprs)
            .hint("rebalance", REJECTED_COLUMN, *map(quoted, exprs))
            .drop("_bucket")
        )

    def _write_buckets(
        self, df: DataFrame, folder: str, partition_cols: list[str]
    ) -> None:
        """Write via a temporary external table, as Spark only buckets catalog tables. Dropping it keeps the files."""
        table_name = f"loadwright_{uuid.uuid4().hex}"
        writer = df.write.format("parquet").partitionBy(partition_cols)
        try:
            writer.bucketBy(self.groups, *self.bucket_by).sortBy(
                *self.sort_by or self.bucket_by
            )
            writer.saveAsTable(table_name, path=folder)
        finally:
            df.sparkSession.sql(f"DROP TABLE IF EXISTS {table_name}")


UNPARTITIONED = Layout()

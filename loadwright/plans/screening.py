"""Write a load's valid and rejected rows in a single pass, and quarantine the rejected rows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, struct, when
from pyspark.sql.types import StructType

from loadwright import control_tables
from loadwright.operators.rejects import ERROR_COLUMN, RAW_RECORD_COLUMN
from loadwright.storage.files import read_parquet
from loadwright.storage.layout import UNPARTITIONED, REJECTED_COLUMN, Layout
from loadwright.storage.publication import PendingVersion
from loadwright.storage.scratch import new_scratch_path
from loadwright.storage.table import Table

REJECT_COLUMN = "_reject"
_QUARANTINE_SCHEMA = f"{REJECT_COLUMN} struct<{control_tables.REJECT_SCHEMA}>"


@dataclass(frozen=True)
class ValidatedOutput:
    """The written output of a load, with valid and rejected rows in separate folders."""

    spark: SparkSession
    schema: StructType
    fitting_folder: str
    fitting_count: int
    rejected_folder: str
    rejected_count: int

    def fitting(self) -> DataFrame:
        return read_parquet(
            self.spark, self.schema, [self.fitting_folder] if self.fitting_count else []
        )

    def rejected(self) -> DataFrame:
        """Read the rejected rows with any values that could be converted. Only available until they are quarantined."""
        return read_parquet(
            self.spark,
            self.schema,
            [self.rejected_folder] if self.rejected_count else [],
        )

    def add_to(self, change: PendingVersion) -> None:
        """Add the valid rows to ``change`` without rewriting them. They must already be in one of its folders."""
        if self.fitting_count:
            change.added.append(self.fitting_folder)


def screen(
    df: DataFrame,
    task_name: str,
    queue_id: int | Column | None = None,
    folder: str | None = None,
    layout: Layout = UNPARTITIONED,
) -> ValidatedOutput:
    """Write and count rows, separating those flagged as invalid from the rest. Nothing is committed yet."""
    spark = df.sparkSession
    schema = df.drop(ERROR_COLUMN, RAW_RECORD_COLUMN).schema
    folder = folder or new_scratch_path(spark, task_name)
    if ERROR_COLUMN in df.columns:
        audit_cols = [
            lit(queue_id).cast("bigint").alias("queue_id"),
            lit(task_name).alias("task"),
        ]
        reject_struct = when(
            isnotnull(ERROR_COLUMN),
            struct(*audit_cols, f"{RAW_RECORD_COLUMN}.*", f"{ERROR_COLUMN}.*"),
        )
        df = df.withColumns(
            {REJECT_COLUMN: reject_struct, REJECTED_COLUMN: isnotnull(ERROR_COLUMN)}
        )
    valid_folder, valid_count, rejected_count = layout.write(
        df.drop(ERROR_COLUMN, RAW_RECORD_COLUMN), folder
    )
    return ValidatedOutput(
        spark,
        schema,
        valid_folder,
        valid_count,
        layout.reject_folder(folder),
        rejected_count,
    )


class Quarantine(Table):
    """Table of rejected rows from all loads. Each task's rejects are appended as a separate folder."""

    def rejects(self) -> DataFrame:
        return self.ensure(_QUARANTINE_SCHEMA).read().select(f"{REJECT_COLUMN}.*")

    def keep(
        self,
        validated: ValidatedOutput,
        label: str,
        properties: Mapping[str, object] | None = None,
    ) -> None:
        if validated.rejected_count:
            with self.ensure(_QUARANTINE_SCHEMA).change() as change:
                change.take(validated.rejected_folder, label)
                change.properties |= properties or {}

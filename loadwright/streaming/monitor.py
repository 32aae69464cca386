"""Streaming aggregations over the run log.

The aggregates are mergeable, so each batch appends its partial results without reading existing data. They are merged
on read, and the stream also compacts them periodically, which keeps the table to a few rows per key.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadwright.operators.runs import hourly_counts, merge_hourly_counts
from loadwright.operators.tasks import merge_summaries, summarize_tasks, with_status
from loadwright.storage.files import read_parquet
from loadwright.storage.publication import PendingVersion
from loadwright.storage.table import Table, Transform
from loadwright.streaming.batches import BatchProgress, stream_into


def track_task_status(
    events_df: DataFrame,
    table: Table,
    name: str = "tasks",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the status of every run and task, to be read with :func:`read_task_status`."""
    return _start_summary_stream(
        table, events_df, name, summarize_tasks, merge_summaries, trigger_interval
    )


def read_task_status(table: Table) -> DataFrame:
    """Return one status row per run and task. Filters on those keys are pushed down to the scan."""
    return with_status(merge_summaries(table.read()))


def track_hourly_counts(
    events_df: DataFrame,
    requests: DataFrame,
    table: Table,
    name: str = "hours",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain event and row counts per process and hour, to be read with :func:`read_hourly_counts`."""
    return _start_summary_stream(
        table,
        events_df,
        name,
        partial(hourly_counts, requests=requests),
        merge_hourly_counts,
        trigger_interval,
    )


def read_hourly_counts(table: Table) -> DataFrame:
    """Return one row of counts per process and hour."""
    return merge_hourly_counts(table.read())


def _start_summary_stream(
    table: Table,
    events_df: DataFrame,
    name: str,
    summarize: Transform,
    merge: Transform,
    trigger_interval: str | None,
) -> StreamingQuery:
    def stage_batch(
        batch_df: DataFrame, change: PendingVersion, _: BatchProgress
    ) -> None:
        table.stage(change, summarize(batch_df))

    table.ensure(summarize(read_parquet(table.spark, events_df.schema, [])).schema)
    return stream_into(table, events_df, name, stage_batch, trigger_interval, merge)

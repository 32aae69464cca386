"""Maintenance of the run log and request queue tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loadwright import control_tables
from loadwright.operators.joins import lookup_join
from loadwright.operators.log_events import classify_runs_for_archive
from loadwright.operators.numbering import assign_identity, max_key
from loadwright.plans.journal import LAST_RUN_PROPERTY
from loadwright.plans.merges import stage_delete_by_key
from loadwright.storage.publication import PendingVersion
from loadwright.storage.scratch import materialize
from loadwright.storage.table import Table

# Default row count above which the log is archived, and default retention in years. Settings can override both.
ARCHIVE_ROW_LIMIT = 1_000_000
ARCHIVE_YEARS = 10


def _update_last_run_id(change: PendingVersion, df: DataFrame) -> None:
    change.properties[LAST_RUN_PROPERTY] = max(
        change.properties.get(LAST_RUN_PROPERTY, 0), max_key(df, "queue_id")
    )


def append_events(log: Table, events: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Append events with sequential log ids starting after the current maximum, and return them with their ids."""
    with log.change() as change:
        numbered_events = assign_identity(
            events, max_key(log.read(), "log_id"), "log_id", order_by
        )
        log.stage(change, numbered_events)
        if LAST_RUN_PROPERTY in change.properties:
            _update_last_run_id(change, numbered_events)
    return numbered_events


def archive_log(
    log: Table,
    archive: Table,
    requests: DataFrame,
    now: datetime,
    row_limit: int = ARCHIVE_ROW_LIMIT,
    retention_years: int = ARCHIVE_YEARS,
) -> DataFrame:
    """Archive closed runs once the log exceeds ``row_limit``, and drop those whose last event is past retention.

    Returns the destination of each run. The archive is published before events are removed from the log, and
    already archived events are skipped, so retrying after an interruption neither loses nor duplicates events.
    Events appended concurrently stay in the log.
    """
    archive.ensure(control_tables.RUN_LOG_SCHEMA, layout=control_tables.ARCHIVE_LAYOUT)
    log_parts = log.parts
    events = log.read(log_parts)
    archived_events = archive.read()
    if events.count() <= row_limit:
        return classify_runs_for_archive(
            events, requests, now, retention_years
        ).withColumn("place", lit("log"))

    unarchived_events = (
        events.join(archived_events, ["log_id", "queue_id"], "left_anti")
        if archive.parts
        else events
    )
    classified_runs = materialize(
        classify_runs_for_archive(
            unarchived_events.unionByName(archived_events),
            requests,
            now,
            retention_years,
        )
    )

    def select_run_ids(destination: str) -> DataFrame:
        return classified_runs.filter(col("place") == destination).select("queue_id")

    with archive.change() as change:
        stage_delete_by_key(archive, change, select_run_ids("dropped"), ["queue_id"])
        archive.stage(
            change,
            lookup_join(
                unarchived_events, select_run_ids("archive"), ["queue_id"], "left_semi"
            ),
        )
    with log.change() as change:
        log.restage(
            change,
            lambda df: lookup_join(
                df, select_run_ids("log"), ["queue_id"], "left_semi"
            ),
            log_parts,
        )
        _update_last_run_id(change, classified_runs)
    return classified_runs

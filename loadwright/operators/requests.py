"""Bulk operations on the request queue: admitting, chaining and stopping runs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    substring,
    uuid,
    when,
    year,
)

from loadwright.codes import Status, is_open
from loadwright.control_tables import USER_NAME_WIDTH
from loadwright.functions.options import format_chain
from loadwright.functions.times import timestamp_literal
from loadwright.operators.coverage import with_successor
from loadwright.operators.definitions import step_lists
from loadwright.operators.joins import lookup_join
from loadwright.operators.mutations import flag_key_conflicts
from loadwright.operators.numbering import assign_identity, max_key
from loadwright.storage.scratch import materialize

# At most one run can be open per key.
REQUEST_DEDUP_KEY = ["process_id", "start_step_id", "calendar_year", "calendar_month"]


def _with_defaults(calls: DataFrame, definitions: DataFrame) -> DataFrame:
    processes = step_lists(definitions).select(
        "process_id",
        array_min("steps.step_id").alias("first_step_id"),
        lit(True).alias("is_known"),
    )
    month = coalesce("calendar_month", F.month("called_at"))
    return lookup_join(calls, processes, ["process_id"], "left").select(
        "call_id",
        "is_known",
        "process_id",
        "process_option",
        "lineage_id",
        coalesce("calendar_year", year("called_at")).alias("calendar_year"),
        when(month == 0, 1).otherwise(month).alias("calendar_month"),
        coalesce("start_step_id", "first_step_id").alias("start_step_id"),
        coalesce("status_id", lit(Status.QUEUED)).alias("request_status"),
        substring("called_by", 1, USER_NAME_WIDTH).alias("requested_by"),
        col("called_at").alias("requested_date"),
        coalesce("given_date", "called_at").alias("scheduled_date"),
    )


def admit_requests(
    calls: DataFrame, requests: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Admit or reject deduplicated request calls as if processed sequentially, adding the run columns to each.

    outcome is unknown_process, no_step, duplicate or added, and only added calls get a queue_id. Order affects the
    outcome in only one way: the first call with an open status makes later calls with the same key duplicates.
    """
    candidates = materialize(_with_defaults(calls, definitions))
    has_open_status = is_open(col("request_status"))
    outcome = (
        when(isnull("is_known"), "unknown_process")
        .when(isnull("start_step_id"), "no_step")
        .when(expr("is_stored OR is_claimed"), "duplicate")
        .otherwise("added")
    )
    classified_calls = (
        flag_key_conflicts(
            candidates,
            requests.filter(has_open_status),
            candidates.filter(has_open_status),
            REQUEST_DEDUP_KEY,
            "call_id",
        )
        .withColumns({"outcome": outcome, "lineage_id": coalesce("lineage_id", uuid())})
        .drop("is_known", "is_stored", "is_claimed")
    )
    max_queue_id = max_key(requests, "queue_id")
    return assign_identity(
        classified_calls,
        max_queue_id,
        "queue_id",
        ["call_id"],
        where=col("outcome") == "added",
    )


def admit_successors(
    requests: DataFrame, definitions: DataFrame, now: datetime
) -> DataFrame:
    """Request the next process in each Started run's chain. call_id is the queue_id of the requesting run."""
    calls = (
        with_successor(requests.filter(col("request_status") == Status.STARTED))
        .filter(isnotnull("next_process_id"))
        .select(
            col("queue_id").alias("call_id"),
            timestamp_literal(now).alias("called_at"),
            col("requested_by").alias("called_by"),
            col("next_process_id").alias("process_id"),
            "calendar_year",
            "calendar_month",
            col("scheduled_date").alias("given_date"),
            format_chain(col("remaining")).alias("process_option"),
            lit(Status.QUEUED).alias("status_id"),
            lit(None).cast("int").alias("start_step_id"),
            lit(None).cast("string").alias("lineage_id"),
        )
    )
    return admit_requests(calls, requests, definitions).replace(
        "no_step", "unknown_process", "outcome"
    )


def stop_runs(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Apply stop calls and return all runs. Newly stopped runs get the lowest matching call_id as stop_call_id."""
    first_calls = calls.groupBy(*REQUEST_DEDUP_KEY).agg(
        F.min("call_id").alias("stop_call_id")
    )
    should_stop = is_open(col("request_status")) & isnotnull("stop_call_id")
    return lookup_join(requests, first_calls, REQUEST_DEDUP_KEY, "left").withColumns(
        {
            "request_status": when(should_stop, Status.STOPPED).otherwise(
                col("request_status")
            ),
            "stop_call_id": when(should_stop, col("stop_call_id")),
        }
    )

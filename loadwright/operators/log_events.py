"""Build run log events in bulk. Each event's log_id is assigned when it is appended to the log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    instr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    replace,
    substr,
    substring,
    try_make_interval,
    try_subtract,
    when,
    zeroifnull,
)

from loadwright.codes import Status, is_open
from loadwright.control_tables import DESCRIPTION_WIDTH, TASK_NAME_WIDTH
from loadwright.functions.times import timestamp_literal
from loadwright.operators.graphs import find_roots
from loadwright.operators.joins import lookup_join
from loadwright.operators.mutations import first_per_key
from loadwright.operators.rejects import reject_where
from loadwright.operators.tasks import TASK_KEY, events_for_runs, aggregate_task_metrics

AUTO_QUEUE = "Auto Queue"
# Precedes the queue_id of the added run at the end of an Auto Queue event's description.
QUEUE_ID_MARKER = "Queue id: "
# Marks the start of the useful part of a raw error message.
ERROR_MARKER = " Description:"


def description_format(status: int) -> str:
    """Return the default description template for a status, where {0} is the task name and {1} the row count."""
    if status in (Status.STARTED, Status.FINISHED, Status.STOPPED):
        return f"{{0}} {Status(status).label}. "
    return "{0} Failed. Estimated Rows({1})"


def default_description() -> Column:
    """Build an event's default description from its process_step, status_id and rows_affected."""

    def describe(status: Status) -> Column:
        return format_string(
            description_format(status).format("%s", "%d"),
            "process_step",
            "rows_affected",
        )

    return coalesce(
        *(when(col("status_id") == status, describe(status)) for status in Status),
        describe(Status.FAILED),
    )


def _resolve_queue_ids(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """Default a null queue_id to that of the lowest Started run, and truncate process_step to its column width."""
    default_queue_id = (
        requests.filter(col("request_status") == Status.STARTED)
        .agg(F.min("queue_id"))
        .first()[0]
    )
    return calls.withColumns(
        {
            "queue_id": coalesce("queue_id", lit(default_queue_id)),
            "process_step": substring("process_step", 1, TASK_NAME_WIDTH),
        }
    )


def calls_to_events(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """Convert deduplicated log calls to events with defaults. Flag calls with no task or known run as rejected."""
    events = (
        _resolve_queue_ids(calls, requests)
        .select(
            "call_id",
            *TASK_KEY,
            coalesce("given_date", "called_at").alias("process_date"),
            coalesce("status_id", lit(Status.STARTED)).alias("status_id"),
            zeroifnull("rows_affected").alias("rows_affected"),
            substring("description", 1, DESCRIPTION_WIDTH).alias("description"),
        )
        .withColumn("description", coalesce("description", default_description()))
    )
    events = lookup_join(
        events,
        requests.select("queue_id", lit(True).alias("has_run")),
        ["queue_id"],
        "left",
    )
    events = reject_where(events, isnull("process_step"), "missing_key", "process_step")
    return reject_where(events, isnull("has_run"), "unknown_run", "queue_id").drop(
        "has_run"
    )


def first_failures(
    error_calls: DataFrame, log: DataFrame, requests: DataFrame
) -> DataFrame:
    """Build a Failed event with a cleaned message from each task's first error call, unless one is already logged."""
    calls = _resolve_queue_ids(error_calls, requests).filter(isnotnull("process_step"))
    message = substring(coalesce("description", lit("")), 1, DESCRIPTION_WIDTH)
    return (
        first_per_key(
            calls.select(*TASK_KEY, "call_id", "called_at", "description"),
            TASK_KEY,
            ["call_id"],
        )
        .join(
            log.filter(col("status_id") == Status.FAILED).select(*TASK_KEY).distinct(),
            TASK_KEY,
            "left_anti",
        )
        .join(requests.select("queue_id"), "queue_id", "left_semi")
        .select(
            *TASK_KEY,
            "call_id",
            lit(Status.FAILED).alias("status_id"),
            lit(0).cast("bigint").alias("rows_affected"),
            col("called_at").alias("process_date"),
            replace(substr(message, instr(message, ERROR_MARKER) + 1), lit('"')).alias(
                "description"
            ),
        )
    )


def stop_events_for_open_tasks(
    log: DataFrame, requests: DataFrame, now: datetime
) -> DataFrame:
    """Build a Stopped event for each task that belongs to a stopped run and whose last event is Started."""
    stopped_runs = requests.filter(col("request_status") == Status.STOPPED)
    return (
        aggregate_task_metrics(events_for_runs(log, stopped_runs))
        .filter(col("status_id") == Status.STARTED)
        .select(
            *TASK_KEY,
            lit(Status.STOPPED).alias("status_id"),
            lit(0).cast("bigint").alias("rows_affected"),
            timestamp_literal(now).alias("process_date"),
        )
        .withColumn("description", default_description())
    )


def auto_queue_events(successors: DataFrame) -> DataFrame:
    """Build a start and an end event for each run that requested a successor.

    The end event records the queue_id of the added run, or the reason the request was rejected.
    """
    is_added = col("outcome") == "added"
    end_status = when(is_added, Status.FINISHED).otherwise(Status.FAILED)
    result = when(is_added, concat(lit(QUEUE_ID_MARKER), "queue_id")).otherwise(
        concat(lit(" "), "outcome")
    )
    events = successors.select(
        col("call_id").alias("queue_id"),
        lit(AUTO_QUEUE).alias("process_step"),
        col("requested_date").alias("process_date"),
        explode(array(lit(Status.STARTED), end_status)).alias("status_id"),
        lit(0).cast("bigint").alias("rows_affected"),
        result.alias("result"),
    )
    suffix = when(col("status_id") != Status.STARTED, col("result"))
    return events.withColumn(
        "description", concat_ws("", default_description(), suffix)
    ).drop("result")


def find_chain_roots(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Trace each run back through Auto Queue events to the root run of its chain."""
    nodes = requests.selectExpr("queue_id AS node")
    child_id = regexp_extract(
        "description", rf"{QUEUE_ID_MARKER}([0-9]+)\z", 1
    ).try_cast("bigint")
    edges = (
        log.filter(
            (col("process_step") == AUTO_QUEUE) & (col("status_id") == Status.FINISHED)
        )
        .select(child_id.alias("node"), col("queue_id").alias("parent"))
        .filter("node > parent")
        .join(nodes.toDF("parent"), "parent", "left_semi")
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
        .join(nodes, "node", "left_semi")
    )
    descendants = find_roots(edges)
    descendant_counts = descendants.groupBy("root").agg(count("*").alias("queued_runs"))
    nodes_with_root = nodes.join(descendants, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    return lookup_join(nodes_with_root, descendant_counts, ["root"], "left").selectExpr(
        "node AS queue_id",
        "parent AS parent_queue_id",
        "root AS root_queue_id",
        "zeroifnull(depth) AS depth",
        "zeroifnull(queued_runs) + 1 AS chain_runs",
    )


def classify_runs_for_archive(
    events: DataFrame, requests: DataFrame, now: datetime, retention_years: int
) -> DataFrame:
    """Assign each run a destination: open runs stay in the log, expired runs are dropped, the rest are archived."""
    open_runs = requests.filter(is_open(col("request_status"))).select(
        "queue_id", lit(True).alias("is_open")
    )
    is_expired = col("last_date") < try_subtract(
        timestamp_literal(now), try_make_interval(years=lit(retention_years))
    )
    destination = (
        when(col("is_open"), "log").when(is_expired, "dropped").otherwise("archive")
    )
    return (
        events.groupBy("queue_id")
        .agg(count("*").alias("event_count"), F.max("process_date").alias("last_date"))
        .join(open_runs, "queue_id", "left")
        .select("queue_id", destination.alias("place"), "event_count", "last_date")
    )

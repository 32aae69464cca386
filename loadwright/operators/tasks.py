"""Task-level reports. A task is keyed by queue_id and process_step; its events are ordered by log_id, not time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    percentile_approx,
    struct,
    when,
)

from loadwright.codes import Status
from loadwright.functions.times import clock_time, day_label, seconds_between
from loadwright.operators.joins import lookup_join
from loadwright.operators.numbering import max_key, number_rows

TASK_KEY = ["queue_id", "process_step"]
STATUS_COLUMNS = [
    "start_date",
    "end_date",
    "status",
    "source_rows",
    "target_rows",
    "description",
]
MAX_BROADCAST_RUNS = 2_000_000

# Map each summary column to its source column in the task's first or last event.
_FIRST_EVENT_COLUMNS = {
    "start_log_id": "log_id",
    "start_date": "process_date",
    "source_rows": "rows_affected",
    "start_status_id": "status_id",
    "start_description": "description",
}
_LAST_EVENT_COLUMNS = {
    "last_log_id": "log_id",
    "last_date": "process_date",
    "target_rows": "rows_affected",
    "status_id": "status_id",
    "description": "description",
}
_RUN_COLUMNS = [
    "calendar_year",
    "calendar_month",
    "lineage_id",
    "process_id",
    "start_step_id",
    "requested_by",
]


def apply_optional_filters(df: DataFrame, **filters: object) -> DataFrame:
    """Apply an equality filter for each column whose given value is not None."""
    for name, value in filters.items():
        if value is not None:
            df = df.filter(col(name) == value)
    return df


def events_for_runs(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the events of the given runs, without the description column."""
    return lookup_join(
        log.drop("description"), runs.select("queue_id"), ["queue_id"], "left_semi"
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial task summaries computed over disjoint sets of events."""
    return (
        summaries.groupBy(*TASK_KEY)
        .agg(
            F.sum("event_count").alias("event_count"),
            F.min(struct(*_FIRST_EVENT_COLUMNS)).alias("first"),
            F.max(struct(*_LAST_EVENT_COLUMNS)).alias("last"),
        )
        .select(*TASK_KEY, "event_count", "first.*", "last.*")
    )


def summarize_tasks(log: DataFrame) -> DataFrame:
    """Return the first and last event of each task, using a single aggregation instead of a self-join."""
    alias_exprs = [
        f"{source} AS {alias}"
        for alias, source in (_FIRST_EVENT_COLUMNS | _LAST_EVENT_COLUMNS).items()
    ]
    return merge_summaries(log.selectExpr(*TASK_KEY, "1L AS event_count", *alias_exprs))


def aggregate_task_metrics(log: DataFrame) -> DataFrame:
    """Like :func:`summarize_tasks`, but omit the descriptions so Spark can use hash instead of sort aggregation."""
    agg_exprs = [
        expr(f"{agg_func}({source}, log_id) AS {alias}")
        for agg_func, columns in (
            ("min_by", _FIRST_EVENT_COLUMNS),
            ("max_by", _LAST_EVENT_COLUMNS),
        )
        for alias, source in columns.items()
        if source != "description"
    ]
    return log.groupBy(*TASK_KEY).agg(count("*").alias("event_count"), *agg_exprs)


def with_status(summaries: DataFrame) -> DataFrame:
    """Add end_date (null for a task with a single event) and status (Failed for any unknown status code)."""
    status_code = col("status_id")
    status = when(
        status_code.between(Status.STARTED, Status.STOPPED),
        Status.label_of(status_code),
    ).otherwise("Failed")
    return summaries.withColumns(
        {"end_date": expr("if(event_count > 1, last_date, NULL)"), "status": status}
    )


def _duration() -> Column:
    return seconds_between(col("start_date"), col("end_date"))


def join_runs(
    summaries: DataFrame, requests: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Add status, run columns and process_name to task summaries, dropping tasks of unknown runs or processes.

    Hot runs are already aggregated to one row per task, and adaptive query execution handles any remaining skew.
    """
    process_names = definitions.select("process_id", "process_name")
    runs = lookup_join(
        requests.select("queue_id", *_RUN_COLUMNS), process_names, ["process_id"]
    )
    return with_status(summaries).join(runs, "queue_id")


def _prefilter_events(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter out most events of other runs before the log is shuffled.

    Runs in the same period have clustered ids, so a range filter enables file skipping. If there are few enough
    runs, a broadcast semi join is applied as well.
    """
    min_id, max_id, run_count = runs.agg(
        F.min("queue_id"), F.max("queue_id"), count("*")
    ).first()
    events_in_range = log.filter(col("queue_id").between(min_id, max_id))
    if run_count > MAX_BROADCAST_RUNS:
        return events_in_range
    return events_in_range.join(
        broadcast(runs.select("queue_id")), "queue_id", "left_semi"
    )


def load_status(
    log: DataFrame,
    requests: DataFrame,
    definitions: DataFrame,
    year: int | None = None,
    month: int | None = None,
    queue_id: int | None = None,
) -> DataFrame:
    """Return one row per run and task with its times, status and row counts. Filters set to None are ignored."""
    runs = apply_optional_filters(
        requests, calendar_year=year, calendar_month=month, queue_id=queue_id
    )
    events = apply_optional_filters(log, queue_id=queue_id)
    if year is not None or month is not None:
        events = _prefilter_events(events, runs)
    return join_runs(summarize_tasks(events), runs, definitions).select(
        *TASK_KEY,
        *_RUN_COLUMNS,
        "process_name",
        *STATUS_COLUMNS,
        "start_description",
        day_label(col("start_date")).alias("start_day"),
        clock_time(col("start_date")).alias("start_time"),
        clock_time(col("end_date")).alias("end_time"),
        "start_log_id",
    )


def process_log(
    log: DataFrame,
    requests: DataFrame,
    definitions: DataFrame,
    year: int | None = None,
    month: int | None = None,
    process_id: int | None = None,
    start_step_id: int | None = None,
) -> DataFrame:
    """Return :func:`load_status` for a process and start step. The result is empty if only one of them is given."""
    runs = apply_optional_filters(
        requests, process_id=process_id, start_step_id=start_step_id
    )
    if (process_id is None) != (start_step_id is None):
        runs = runs.filter(lit(False))
    return load_status(log, runs, definitions, year, month)


def latest_run_tasks(
    log: DataFrame, requests: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Return :func:`load_status` for the highest queue_id in the log, with task_no assigned in start order."""
    latest_queue_id = max_key(log, "queue_id")
    tasks = number_rows(
        load_status(log, requests, definitions, queue_id=latest_queue_id),
        ["start_log_id"],
        "task_no",
    )
    return tasks.withColumn("task_no", col("task_no").cast("int")).orderBy("task_no")


def longest_first(tasks: DataFrame) -> DataFrame:
    """Return the duration in seconds of each task from :func:`join_runs`, longest first."""
    durations = tasks.select(
        *TASK_KEY, "process_name", "start_date", _duration().alias("duration_seconds")
    )
    return durations.orderBy(desc_nulls_last("duration_seconds"), *TASK_KEY)


def reconcile_counts(tasks: DataFrame) -> DataFrame:
    """Compare source and target row counts for each task from :func:`join_runs`, marking mismatches as Failed."""
    return tasks.select(
        *TASK_KEY,
        "source_rows",
        "target_rows",
        expr("source_rows - target_rows").alias("missing_rows"),
        expr("if(source_rows = target_rows, 'Success', 'Failed')").alias("load_status"),
    )


def duration_percentiles(log: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return the p50, p90, p99 and maximum duration in seconds of finished tasks, per task name.

    The percentiles are approximated with mergeable sketches and have a rank error of 1 / accuracy.
    """
    durations = (
        with_status(aggregate_task_metrics(log))
        .withColumn("seconds", _duration())
        .filter((col("status_id") == Status.FINISHED) & (col("seconds") >= 0))
    )
    return (
        durations.groupBy("process_step")
        .agg(
            count("*").alias("task_count"),
            F.max("seconds").alias("max_seconds"),
            percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy).alias("marks"),
        )
        .selectExpr(
            "* EXCEPT (marks)",
            "marks[0] p50_seconds",
            "marks[1] p90_seconds",
            "marks[2] p99_seconds",
        )
    )

"""Run-level reports and table load summaries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    isnull,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from loadwright.codes import DocType, Stage, Status
from loadwright.functions.text import table_name
from loadwright.functions.times import hour_start
from loadwright.operators.coverage import covered_steps
from loadwright.operators.definitions import (
    process_steps,
    process_tasks,
    stage_start_steps,
)
from loadwright.operators.joins import lookup_join
from loadwright.operators.numbering import number_rows
from loadwright.operators.tasks import (
    TASK_KEY,
    events_for_runs,
    aggregate_task_metrics,
    apply_optional_filters,
)

ENTRY_POINT_KEY = ["process_id", "start_step_id"]

# Default (status code, status name) for a stage with no latest run and no previous run, respectively.
NOT_RUNNING = (5, "NotRunning")
NOT_AVAILABLE = (6, "NA")


def _with_status_name(requests: DataFrame) -> DataFrame:
    status_code = col("request_status")
    return requests.filter(status_code.isin(list(Status))).withColumn(
        "status_name", Status.label_of(status_code)
    )


def run_outcomes(log: DataFrame) -> DataFrame:
    """Classify each run as Passed or Failed. It fails if its highest status is Failed, even if the task later finished."""
    max_status = F.max("status_id")
    return log.groupBy("queue_id").agg(
        count("*").alias("event_count"),
        max_status.alias("highest_status"),
        when(max_status == Status.FAILED, "Failed")
        .otherwise("Passed")
        .alias("verdict"),
    )


def build_notifications(
    log: DataFrame, requests: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Build a notification subject and body for each ended run. The body includes the run's first failure, if any."""
    status = col("request_status")
    ended_runs = requests.filter(
        status.isin(Status.FINISHED, Status.STOPPED, Status.FAILED)
    )
    failures = (
        log.filter(col("status_id") == Status.FAILED)
        .groupBy("queue_id")
        .agg(
            count("*").alias("failures"),
            F.min(struct("log_id", "process_step", "description")).alias("first"),
        )
    )
    subject_args = [
        "process_name",
        "calendar_year",
        "calendar_month",
        Status.label_of(status),
    ]
    body_args = ["failures", "first.process_step", "first.description"]
    body = format_string("Failures: %d. The first was in %s: %s", *body_args)
    return (
        lookup_join(
            ended_runs, definitions.select("process_id", "process_name"), ["process_id"]
        )
        .join(failures, "queue_id", "left")
        .select(
            "queue_id",
            format_string("%s for %d-%02d: %s", *subject_args).alias("subject"),
            when(isnull("failures"), "No failures were logged.")
            .otherwise(body)
            .alias("body"),
        )
    )


def label_runs(requests: DataFrame, definitions: DataFrame) -> DataFrame:
    """Label each run with its status, stage and document type names. Runs with an unknown code are excluded."""
    stages = process_steps(definitions).select(
        "process_id",
        col("step_id").alias("start_step_id"),
        Stage.label_of(col("type_id")).alias("stage_name"),
    )
    runs = _with_status_name(requests).select(
        "queue_id", *ENTRY_POINT_KEY, "status_name"
    )
    return lookup_join(runs, stages.dropna(), ENTRY_POINT_KEY).select(
        "queue_id",
        "process_id",
        "status_name",
        "stage_name",
        lit(DocType.PROCESS.label).alias("doc_type_name"),
    )


def latest_runs_per_process(requests: DataFrame, status: int) -> DataFrame:
    """Return each process's latest run (by queue_id) and its status, plus the latest run with the given status."""
    return requests.groupBy("process_id").agg(
        F.max("queue_id").alias("latest_queue_id"),
        max_by("request_status", "queue_id").alias("latest_status"),
        F.max(when(col("request_status") == status, col("queue_id"))).alias(
            "latest_with_status"
        ),
    )


def current_and_previous_runs(
    requests: DataFrame, definitions: DataFrame, year: int, month: int
) -> DataFrame:
    """Return the month's latest and previous run for each process stage, excluding mid-stage restarts."""
    runs = apply_optional_filters(
        _with_status_name(requests), calendar_year=year, calendar_month=month or 1
    )
    # Spark applies the rank filter map-side, so each task shuffles at most two rows per process stage.
    rank = row_number().over(
        Window.partitionBy(*ENTRY_POINT_KEY).orderBy(desc("queue_id"))
    )
    run_struct = struct("request_status", "status_name", "requested_date")
    recent_runs = (
        runs.withColumn("rank", rank)
        .filter("rank <= 2")
        .groupBy(*ENTRY_POINT_KEY)
        .agg(
            min_by(run_struct, "rank").alias("latest"),
            F.max(when(col("rank") == 2, run_struct)).alias("previous"),
        )
    )
    return (
        stage_start_steps(definitions)
        .join(recent_runs, ENTRY_POINT_KEY, "left")
        .select(
            *ENTRY_POINT_KEY,
            "process_name",
            "type_name",
            coalesce("latest.request_status", lit(NOT_RUNNING[0])).alias(
                "request_status"
            ),
            coalesce("latest.status_name", lit(NOT_RUNNING[1])).alias("status_name"),
            "latest.requested_date",
            coalesce("previous.request_status", lit(NOT_AVAILABLE[0])).alias(
                "previous_status"
            ),
            coalesce("previous.status_name", lit(NOT_AVAILABLE[1])).alias(
                "previous_status_name"
            ),
            col("previous.requested_date").alias("previous_requested_date"),
        )
    )


def history(
    requests: DataFrame,
    definitions: DataFrame,
    year: int | None = None,
    month: int | None = None,
    process_id: int | None = None,
) -> DataFrame:
    """Return the matching runs, numbered newest first per process stage and year. Filters set to None are ignored."""
    report_columns = [
        "request_status",
        "status_name",
        "calendar_year",
        "calendar_month",
        "requested_date",
    ]
    runs = apply_optional_filters(
        _with_status_name(requests),
        calendar_year=year,
        calendar_month=month,
        process_id=process_id,
    )
    runs_with_stage = lookup_join(
        runs.select("queue_id", *ENTRY_POINT_KEY, *report_columns),
        stage_start_steps(definitions),
        ENTRY_POINT_KEY,
    )
    return (
        number_rows(
            runs_with_stage,
            [desc("queue_id")],
            "serial_no",
            within=[*ENTRY_POINT_KEY, "calendar_year"],
        )
        .withColumn("serial_no", col("serial_no").cast("int"))
        .select(
            "queue_id",
            "serial_no",
            "process_id",
            "process_name",
            "type_name",
            "start_step_id",
            *report_columns,
        )
        .orderBy("process_id", "type_name", "calendar_year", "serial_no")
    )


def restart_steps(
    log: DataFrame, requests: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Return the planned and finished task counts and the lowest unfinished step of each stopped or failed run."""
    restartable_runs = requests.filter(
        col("request_status").isin(Status.STOPPED, Status.FAILED)
    )
    tasks = process_tasks(definitions).select("process_id", "step_id", "process_step")
    planned_tasks = (
        lookup_join(
            covered_steps(restartable_runs, definitions),
            tasks,
            ["process_id", "step_id"],
        )
        .groupBy(*TASK_KEY)
        .agg(F.min("process_id").alias("process_id"), F.min("step_id").alias("step_id"))
    )
    logged_tasks = aggregate_task_metrics(events_for_runs(log, restartable_runs))
    is_finished = col("status_id").eqNullSafe(Status.FINISHED)
    return (
        planned_tasks.join(logged_tasks, TASK_KEY, "left")
        .groupBy("queue_id", "process_id")
        .agg(
            count("*").cast("int").alias("planned_tasks"),
            count_if(is_finished).cast("int").alias("done_tasks"),
            F.min(when(~is_finished, col("step_id"))).alias("restart_step_id"),
        )
    )


def table_load_summary(
    log: DataFrame, requests: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Return the load count, failure count and last successful load for each target table of a defined flow."""
    targets = (
        process_tasks(definitions)
        .filter("target_type = 'Table' AND target_name IS NOT NULL")
        .select(
            "process_id",
            "process_step",
            table_name(col("target_name")).alias("table_name"),
        )
        .distinct()
    )
    is_finished = col("status_id") == Status.FINISHED
    is_failed = col("status_id") == Status.FAILED
    end_events = log.filter(is_finished | is_failed).drop("description")
    task_stats = (
        lookup_join(end_events, requests.select("queue_id", "process_id"), ["queue_id"])
        .groupBy("process_id", "process_step")
        .agg(
            count_if(is_finished).alias("loads"),
            count_if(is_failed).alias("failures"),
            F.max(
                when(
                    is_finished,
                    struct("process_date", "queue_id", "log_id", "rows_affected"),
                )
            ).alias("last"),
        )
    )
    last_load = F.max("last")
    return (
        targets.join(task_stats, ["process_id", "process_step"], "left")
        .groupBy("table_name")
        .agg(
            zeroifnull(F.sum("loads")).alias("load_count"),
            zeroifnull(F.sum("failures")).alias("failure_count"),
            last_load["process_date"].alias("last_loaded_at"),
            last_load["queue_id"].alias("last_queue_id"),
            last_load["rows_affected"].alias("last_rows"),
        )
    )


def hourly_counts(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Count events, starts, finishes, failures and loaded rows per process and hour.

    Events of unknown runs are counted under a null process_id.
    """

    def has_status(status: Status) -> Column:
        return col("status_id") == status

    counts_per_run = log.groupBy(
        "queue_id", hour_start(col("process_date")).alias("hour_start")
    ).agg(
        count("*").alias("event_count"),
        count_if(has_status(Status.STARTED)).alias("started"),
        count_if(has_status(Status.FINISHED)).alias("finished"),
        count_if(has_status(Status.FAILED)).alias("failed"),
        F.sum(
            when(has_status(Status.FINISHED), col("rows_affected")).otherwise(0)
        ).alias("loaded_rows"),
    )
    return merge_hourly_counts(
        counts_per_run.join(
            requests.select("queue_id", "process_id"), "queue_id", "left"
        )
    )


def merge_hourly_counts(counts: DataFrame) -> DataFrame:
    """Sum partial hourly counts computed over disjoint sets of events."""
    totals = [
        F.sum(name).alias(name)
        for name in ("event_count", "started", "finished", "failed", "loaded_rows")
    ]
    return counts.groupBy("process_id", "hour_start").agg(*totals)

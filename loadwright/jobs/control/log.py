"""Jobs that append to and archive the run log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadwright import Warehouse
from loadwright.jobs.inputs import AS_OF, InputTables
from loadwright.operators.definitions import global_settings
from loadwright.operators.log_events import (
    calls_to_events,
    stop_events_for_open_tasks,
    first_failures,
)
from loadwright.operators.tasks import TASK_KEY
from loadwright.plans.control import (
    ARCHIVE_ROW_LIMIT,
    ARCHIVE_YEARS,
    append_events,
    archive_log,
)

EVENT_DETAIL_COLUMNS = ["status_id", "rows_affected", "process_date", "description"]


def append_log_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append pending log calls with defaults applied, and return the new events. Invalid calls are quarantined."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, work_dir)
    candidate_events = calls_to_events(
        inputs.calls("log").distinct(), inputs.read("run_requests")
    )
    valid_events = warehouse.set_aside(candidate_events, "Log calls")
    appended = append_events(
        inputs.adopt(warehouse, "run_log"), valid_events, ["call_id"]
    )
    return appended.select(
        "call_id",
        "log_id",
        *TASK_KEY,
        "process_date",
        "status_id",
        "rows_affected",
        "description"
    )


def first_failure_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Log one sanitized failure per run and task from the pending error calls, and return the new events."""
    inputs = InputTables(spark, data_dir)
    run_log = inputs.adopt(Warehouse(spark, work_dir), "run_log")
    failures = first_failures(
        inputs.calls("error"), run_log.read(), inputs.read("run_requests")
    )
    return append_events(run_log, failures, ["call_id"]).select(
        *TASK_KEY, "call_id", *EVENT_DETAIL_COLUMNS
    )


def close_open_tasks(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Log a Stopped event for every open task of a stopped run, and return the new events."""
    inputs = InputTables(spark, data_dir)
    run_log = inputs.adopt(Warehouse(spark, work_dir), "run_log")
    events = stop_events_for_open_tasks(
        run_log.read(), inputs.read("run_requests"), now
    )
    return append_events(run_log, events, TASK_KEY).select(
        *TASK_KEY, "log_id", *EVENT_DETAIL_COLUMNS
    )


def archive_run_log(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Archive the run log according to the stored retention settings, and return each run's resulting location."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, work_dir)
    settings = global_settings(
        inputs.read("process_defs"),
        {"LogArchiveRowLimit": "bigint", "LogArchiveYears": "int"},
    )
    return archive_log(
        inputs.adopt(warehouse, "run_log"),
        warehouse.table("run_log_archive"),
        inputs.read("run_requests"),
        now,
        settings.get("LogArchiveRowLimit", ARCHIVE_ROW_LIMIT),
        settings.get("LogArchiveYears", ARCHIVE_YEARS),
    )

"""Reports with one row per task, or per task name."""

from pyspark.sql import DataFrame, SparkSession

from loadwright.jobs.inputs import InputTables
from loadwright.operators import tasks
from loadwright.operators.tasks import STATUS_COLUMNS, TASK_KEY


def load_status_report(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    month: int | None = None,
    queue_id: int | None = None,
) -> DataFrame:
    """Build the main audit report of task timings, statuses and row counts. Pass None to disable a filter."""
    return tasks.load_status(
        *InputTables(spark, data_dir).audit_tables(), year, month, queue_id
    )


def process_log_report(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2024,
    month: int | None = 11,
    process_id: int | None = 1010,
    start_step_id: int | None = 10,
) -> DataFrame:
    """Return the tasks of runs that match the given year, month, process and start step."""
    task_status = tasks.process_log(
        *InputTables(spark, data_dir).audit_tables(),
        year,
        month,
        process_id,
        start_step_id
    )
    return task_status.select(
        *TASK_KEY, "process_name", "requested_by", *STATUS_COLUMNS
    )


def latest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks of the latest logged run in start order."""
    task_status = tasks.latest_run_tasks(*InputTables(spark, data_dir).audit_tables())
    return task_status.select(
        "queue_id", "task_no", "process_step", "process_name", *STATUS_COLUMNS
    )


def _load_task_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    log, requests, definitions = InputTables(spark, data_dir).audit_tables()
    return tasks.join_runs(tasks.aggregate_task_metrics(log), requests, definitions)


def task_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of every task, longest first."""
    return tasks.longest_first(_load_task_metrics(spark, data_dir))


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source and loaded row counts of every task."""
    return tasks.reconcile_counts(_load_task_metrics(spark, data_dir))


def task_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duration percentiles for each task across all runs."""
    return tasks.duration_percentiles(InputTables(spark, data_dir).read("run_log"))

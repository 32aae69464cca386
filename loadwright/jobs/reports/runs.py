"""Reports on runs, processes and target tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadwright import Status
from loadwright.jobs.inputs import InputTables
from loadwright.operators import runs
from loadwright.operators.definitions import global_settings
from loadwright.operators.log_events import find_chain_roots


def run_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run as Passed or Failed based on its highest logged status."""
    return runs.run_outcomes(InputTables(spark, data_dir).read("run_log"))


def run_status_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an email outbox with one message per ended run. Empty unless the settings enable notifications."""
    log, requests, definitions = InputTables(spark, data_dir).audit_tables()
    settings = global_settings(
        definitions, {"SendNotification": "boolean", "NotificationAlias": "string"}
    )
    recipient = (
        settings.get("NotificationAlias") if settings.get("SendNotification") else None
    )
    notifications = runs.build_notifications(log, requests, definitions).withColumn(
        "recipient", lit(recipient).cast("string")
    )
    return notifications.filter("recipient <> ''")


def label_run_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run with labels for its status, stage and document type."""
    inputs = InputTables(spark, data_dir)
    return runs.label_runs(inputs.read("run_requests"), inputs.read("process_defs"))


def latest_run_per_process(
    spark: SparkSession, data_dir: str, status: int = Status.STARTED
) -> DataFrame:
    """Return each process's latest run overall and its latest run with the given status."""
    latest_runs = runs.latest_runs_per_process(
        InputTables(spark, data_dir).read("run_requests"), status
    )
    return latest_runs.withColumnRenamed(
        "latest_with_status", f"latest_{Status(status).label.lower()}_id"
    )


def current_previous_run(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 11
) -> DataFrame:
    """Return the latest and previous runs of the given month for each process and stage."""
    inputs = InputTables(spark, data_dir)
    return runs.current_and_previous_runs(
        inputs.read("run_requests"), inputs.read("process_defs"), year, month
    )


def run_history(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    month: int | None = 11,
    process_id: int | None = None,
) -> DataFrame:
    """Number the runs within each process stage and year, newest first. Pass None to disable a filter."""
    inputs = InputTables(spark, data_dir)
    return runs.history(
        inputs.read("run_requests"),
        inputs.read("process_defs"),
        year,
        month,
        process_id,
    )


def restart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step from which to restart each stopped or failed run."""
    return runs.restart_steps(*InputTables(spark, data_dir).audit_tables())


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each target table was last loaded and how often its loads failed."""
    return runs.table_load_summary(*InputTables(spark, data_dir).audit_tables())


def run_chain_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run to the root of its chain of automatically queued runs."""
    inputs = InputTables(spark, data_dir)
    return find_chain_roots(inputs.read("run_log"), inputs.read("run_requests"))

"""Jobs that query and update the run request queue."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from loadwright import Warehouse
from loadwright.control_tables import REQUEST_LAYOUT, RUN_LOG_SCHEMA
from loadwright.jobs.inputs import AS_OF, InputTables
from loadwright.operators import coverage
from loadwright.operators.log_events import auto_queue_events
from loadwright.operators.requests import admit_requests, admit_successors, stop_runs
from loadwright.plans.control import append_events


def request_option_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per step listed in a run's option, with its process and usage."""
    return coverage.explode_options(InputTables(spark, data_dir).read("run_requests"))


def chain_successor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next process and the remaining processes in the chain for each run that has an option."""
    remaining_ids = array_join(
        col("remaining.process_id").cast("array<string>"), ","
    ).alias("remaining_ids")
    runs_with_successor = coverage.with_successor(
        InputTables(spark, data_dir).read("run_requests")
    )
    return runs_with_successor.select(
        "queue_id", "process_id", "next_process_id", remaining_ids
    )


def effective_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps each run covers after applying its option, stage and start step."""
    inputs = InputTables(spark, data_dir)
    return coverage.covered_steps(
        inputs.read("run_requests"), inputs.read("process_defs")
    )


def active_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest Started run with its process, stage and pruned definition."""
    inputs = InputTables(spark, data_dir)
    return coverage.oldest_started_run(
        inputs.read("run_requests"), inputs.read("process_defs")
    )


def guarded_request_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Enqueue pending run requests, rejecting unknown processes and duplicates of open runs."""
    inputs = InputTables(spark, data_dir)
    requests = inputs.adopt(
        Warehouse(spark, work_dir), "run_requests", layout=REQUEST_LAYOUT
    )
    outcomes = admit_requests(
        inputs.calls("request").distinct(), requests.read(), inputs.read("process_defs")
    )
    requests.append(outcomes.filter("outcome = 'added'"))
    return outcomes.select(
        "call_id",
        "outcome",
        "queue_id",
        "process_id",
        "calendar_year",
        "calendar_month",
        "start_step_id",
        "request_status",
        "requested_by",
        "scheduled_date",
    )


def auto_queue_successors(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Enqueue the next process in each Started run's chain for the same period, and log each attempt."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, work_dir)
    requests = inputs.adopt(warehouse, "run_requests", layout=REQUEST_LAYOUT)
    outcomes = admit_successors(requests.read(), inputs.read("process_defs"), now)
    requests.append(outcomes.filter("outcome = 'added'"))
    append_events(
        warehouse.table("run_log").ensure(RUN_LOG_SCHEMA),
        auto_queue_events(outcomes),
        ["queue_id", "status_id"],
    )
    return outcomes.selectExpr(
        "call_id AS queue_id",
        "process_id AS next_process_id",
        "calendar_year",
        "calendar_month",
        "start_step_id",
        "scheduled_date",
        "outcome",
        "queue_id AS new_queue_id",
    )


def stop_requested_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply pending stop calls to open runs, and return every run's status with the call that stopped it, if any."""
    inputs = InputTables(spark, data_dir)
    requests = inputs.adopt(
        Warehouse(spark, work_dir), "run_requests", layout=REQUEST_LAYOUT
    )
    stop_calls = inputs.calls("stop")
    stopped_runs = (
        stop_runs(requests.read(), stop_calls)
        .select("queue_id", "stop_call_id")
        .dropna()
    )
    requests.rewrite(
        lambda runs: stop_runs(runs, stop_calls),
        lambda runs: runs.join(stopped_runs, "queue_id", "left_semi"),
    )
    return (
        requests.read()
        .select("queue_id", "request_status")
        .join(stopped_runs, "queue_id", "left")
    )

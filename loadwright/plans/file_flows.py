"""Load many files in a single Spark job, auditing each file as a flow and each sender as a run.

One job per file would not scale to a landing directory with a million files, so the counts, statuses and log
events of all flows are also computed as DataFrames.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    expr,
    inline,
    lit,
    struct,
    substring,
    when,
)

from loadwright import control_tables
from loadwright.codes import Status
from loadwright.functions.times import timestamp_literal
from loadwright.operators.conform import conform_records
from loadwright.operators.joins import lookup_join
from loadwright.operators.log_events import default_description
from loadwright.operators.mutations import delete_by_key
from loadwright.operators.numbering import number_rows
from loadwright.plans.journal import LAST_RUN_PROPERTY, last_run_id
from loadwright.plans.run import EXECUTION_SUFFIX
from loadwright.plans.screening import ValidatedOutput, screen
from loadwright.plans.warehouse import LOG_TABLE, Warehouse
from loadwright.sizing import spread
from loadwright.sources.delimited import filter_data_records
from loadwright.storage.table import Table

FLOW_KEY = ["sender", "file_name"]


def load_file_flows(
    warehouse: Warehouse,
    target: Table,
    lines_df: DataFrame,
    now: datetime,
    abort_on_rejects: bool = False,
) -> DataFrame:
    """Append the valid records from CSV files with a header row, and return one audit row per file.

    ``lines_df`` has sender, file_name, line_no and raw_line. The target stores the first two as audit columns.
    With ``abort_on_rejects``, a file containing any rejected record is skipped entirely.
    """
    records_df = conform_records(spread(filter_data_records(lines_df)), target.schema)
    with target.change() as change:
        write_in_place = not (
            abort_on_rejects or target.layout.columns or target.layout.bucket_by
        )
        validated = screen(
            records_df, "Files", folder=change.new_folder() if write_in_place else None
        )
        flows_df = _build_audit_rows(validated, lines_df, abort_on_rejects)
        warehouse.quarantine.keep(validated, "Files")
        if write_in_place:
            validated.add_to(change)
        else:
            target.stage(
                change,
                delete_by_key(
                    validated.fitting(), flows_df.filter("is_aborted"), ["file_name"]
                ),
            )
    _log_flows(
        warehouse.table(LOG_TABLE).ensure(control_tables.RUN_LOG_SCHEMA), flows_df, now
    )
    return flows_df.select(
        *FLOW_KEY,
        "source_rows",
        "loaded_rows",
        "rejected_rows",
        "status_id",
        "run_status_id"
    )


def _build_audit_rows(
    validated: ValidatedOutput, lines_df: DataFrame, abort_on_rejects: bool
) -> DataFrame:
    """Compute per-file counts and statuses from the written output.

    Files with no data records are identified by their header or blank lines.
    """
    flags_df = (
        validated.fitting()
        .selectExpr(*FLOW_KEY, "1 AS fits", "0 AS misfits")
        .union(validated.rejected().selectExpr(*FLOW_KEY, "0", "1"))
        .union(
            lines_df.filter("line_no = 1 OR raw_line = ''").selectExpr(
                *FLOW_KEY, "0", "0"
            )
        )
    )
    totals_df = flags_df.groupBy(*FLOW_KEY).agg(
        F.sum("fits").alias("fits"), F.sum("misfits").alias("rejected_rows")
    )
    aborted_df = (
        validated.rejected()
        .filter(lit(abort_on_rejects))
        .selectExpr("file_name", "true AS is_aborted")
    )
    counts_df = totals_df.join(aborted_df.distinct(), "file_name", "left").withColumns(
        {
            "source_rows": expr("fits + rejected_rows"),
            "loaded_rows": expr("if(is_aborted, 0, fits)"),
            "status_id": when(
                expr("is_aborted OR rejected_rows > 0"), Status.FAILED
            ).otherwise(Status.FINISHED),
        }
    )
    flows_df = number_rows(counts_df, FLOW_KEY, "flow_no")
    runs_df = flows_df.groupBy("sender").agg(
        F.max("status_id").alias("run_status_id"),
        F.max("flow_no").alias("last_flow_no"),
    )
    return lookup_join(flows_df, runs_df, ["sender"])


def _log_flows(log_table: Table, flows_df: DataFrame, now: datetime) -> None:
    """Write start and end events for each flow to the run log.

    A run's ID is derived from its last flow, which also emits the run's end event. IDs are not consecutive.
    """

    def build_event(
        offset: int, task_name: Column, status: Column, row_count: Column
    ) -> Column:
        return struct(
            (col("flow_no") * 3 + offset).alias("log_id"),
            substring(task_name, 1, control_tables.TASK_NAME_WIDTH).alias(
                "process_step"
            ),
            status.alias("status_id"),
            row_count.cast("bigint").alias("rows_affected"),
        )

    run_end_event = build_event(
        2, concat("sender", lit(EXECUTION_SUFFIX)), col("run_status_id"), lit(0)
    )
    events = array(
        build_event(0, col("file_name"), lit(Status.STARTED), col("source_rows")),
        build_event(1, col("file_name"), col("status_id"), col("loaded_rows")),
        when(expr("flow_no = last_flow_no"), run_end_event),
    )
    with log_table.change() as change:
        last_run = last_run_id(log_table, change)
        queue_id = (col("last_flow_no") + last_run).alias("queue_id")
        log_df = flows_df.select(
            queue_id,
            timestamp_literal(now).alias("process_date"),
            inline(array_compact(events)),
        )
        event_count = log_table.stage(
            change, log_df.withColumn("description", default_description())
        )
        change.properties[LAST_RUN_PROPERTY] = last_run + event_count

"""Jobs that process the ledger feed: raw CSV lines collected in the feed_lines table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.types import StructType

from loadwright import (
    Flow,
    LoadRules,
    RecordSource,
    Run,
    TableTarget,
    Warehouse,
    column,
    replay_rejects,
    run_tasks,
)
from loadwright.functions.times import timestamp_literal
from loadwright.functions.typed import to_hex
from loadwright.jobs.inputs import (
    AS_OF,
    LEDGER_LAYOUT,
    LEDGER_SUMMARY_COLUMNS,
    InputTables,
    ledger_schema,
)
from loadwright.operators.conform import conform_records
from loadwright.operators.feed_audit import profile_columns, reconcile_by_key
from loadwright.operators.joins import lookup_join
from loadwright.operators.rejects import (
    ERROR_COLUMN,
    RAW_RECORD_COLUMN,
    filter_valid_rows,
    reject_where,
)
from loadwright.plans.file_flows import load_file_flows
from loadwright.plans.merges import replace_rows_by_key


def append_load_with_identity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the feed to the ledger, assigning identity values in file and line order."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, work_dir)
    schema = ledger_schema(column("entry_key", "bigint", identity=True))
    ledger = inputs.adopt(warehouse, "ledger_entries", "ledger", schema)
    run_tasks(
        warehouse,
        "Feed",
        Flow("Append", RecordSource(inputs.feed_records()), TableTarget("ledger")),
    )
    return ledger.read().select("entry_key", *LEDGER_SUMMARY_COLUMNS, "file_name")


def truncating_file_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the feed, truncating values that exceed their column width and flagging the affected rows."""
    warehouse = Warehouse(spark, work_dir)
    target = warehouse.table("entries").ensure(
        ledger_schema(column("was_cut", "boolean", stamp="was_cut"))
    )
    source = RecordSource(InputTables(spark, data_dir).feed_records())
    rules = LoadRules("Truncate", allow_truncate=True)
    run_tasks(warehouse, "Feed", Flow("Load", source, TableTarget("entries"), rules))
    seal_hex = to_hex(col("seal")).alias("seal_hex")
    return target.read().select(
        "file_name", "doc_no", "amount", "currency", "memo", seal_hex, "was_cut"
    )


def reject_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate the feed and export this run's rejected records as text, with one directory per source file."""
    warehouse = Warehouse(spark, work_dir)
    with Run(warehouse, "Feed") as run, run.task("Check") as task:
        task.screen(
            conform_records(
                InputTables(spark, data_dir).feed_records(), ledger_schema()
            ).select(ERROR_COLUMN, RAW_RECORD_COLUMN)
        )
        rejects = warehouse.export_rejects(run.queue_id, flow="source")
    return rejects.selectExpr(
        "source AS file_name",
        "raw_text AS raw_line",
        "reason",
        "error_column",
        "error_count",
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the feed, widen the target schema, and replay the quarantined records that now pass validation.

    Returns all records: loaded rows with their load number, plus those still in quarantine.
    If the warehouse has already loaded the feed, only the replay is repeated.
    """
    warehouse = Warehouse(spark, work_dir)
    schema = ledger_schema(
        column("line_no", "bigint", stamp="line_no"),
        column("load_no", "int", stamp="load_no"),
    )
    target = warehouse.table("entries").ensure(schema)
    if target.schema == schema and not target.parts:
        records = (
            InputTables(spark, data_dir).feed_records().withColumn("load_no", lit(1))
        )
        run_tasks(
            warehouse,
            "Feed",
            Flow("Load", RecordSource(records), TableTarget("entries")),
        )
    widened_fields = [
        column("doc_no", "string", width=32),
        column("territory", "smallint"),
        column("currency", "string", width=8, default="XXX"),
        column("memo", "string", width=4000),
        column("seal", "binary", width=16),
    ]
    target.alter(
        StructType(
            list({field.name: field for field in [*schema, *widened_fields]}.values())
        )
    )
    with Run(warehouse, "Feed") as run, run.task("Replay") as task:
        replay_rejects(task, target, "Load", facts={"load_no": lit(2)})
    output_columns = ["load_no", "doc_no", "territory", "amount", "currency", "memo"]
    loaded = target.read().selectExpr(
        "file_name", "line_no", "'loaded' AS state", *output_columns
    )
    rejected = (
        warehouse.rejects()
        .filter("task = 'Load'")
        .selectExpr("source AS file_name", "line_no")
    )
    return loaded.unionByName(
        rejected.withColumn("state", lit("rejected")), allowMissingColumns=True
    )


def _load_feed_with_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None, abort: bool
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, work_dir)
    target = warehouse.table("entries").ensure(
        ledger_schema(column("sender", "string", stamp="sender"))
    )
    audit = load_file_flows(
        warehouse, target, InputTables(spark, data_dir).read("feed_lines"), AS_OF, abort
    )
    return audit, target.read()


def reject_gate_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the feed and return row counts per file. Any rejected record fails its file and its sender's run."""
    audit, _ = _load_feed_with_audit(spark, data_dir, work_dir, abort=False)
    return audit


def abort_on_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load only the feed files in which every record passes validation."""
    _, entries = _load_feed_with_audit(spark, data_dir, work_dir, abort=True)
    return entries.select("file_name", *LEDGER_SUMMARY_COLUMNS)


def replace_documents_by_key(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Replace the ledger rows of each document in the feed with its rows from the most recently arrived file."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, work_dir)
    target_schema = ledger_schema(column("updated_at", "datetime"))
    ledger = inputs.adopt(
        warehouse, "ledger_entries", "ledger", target_schema, LEDGER_LAYOUT
    )
    source_schema = ledger_schema(column("arrived_at", "datetime", stamp="arrived_at"))
    records = conform_records(inputs.feed_records(), source_schema)
    with Run(warehouse, "Feed") as run, run.task("ReplaceDocuments") as task:
        changes = task.screen(
            reject_where(records, isnull("doc_no"), "missing_key", "doc_no")
        ).fitting()
        latest_file = F.max(struct("arrived_at", "file_name"))["file_name"].alias(
            "file_name"
        )
        latest_changes = lookup_join(
            changes,
            changes.groupBy("doc_no").agg(latest_file),
            ["doc_no", "file_name"],
            "left_semi",
        )
        task.loaded_rows = replace_rows_by_key(
            ledger,
            latest_changes.withColumn("updated_at", timestamp_literal(now)),
            ["doc_no"],
        )
    return ledger.read().select(*LEDGER_SUMMARY_COLUMNS, "file_name", "updated_at")


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's columns against the ledger schema before loading."""
    return profile_columns(InputTables(spark, data_dir).feed_records(), ledger_schema())


def feed_target_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts per document between the feed and the ledger."""
    inputs = InputTables(spark, data_dir)
    feed = filter_valid_rows(conform_records(inputs.feed_records(), ledger_schema()))
    return reconcile_by_key(feed, inputs.read("ledger_entries"), "doc_no", "amount")

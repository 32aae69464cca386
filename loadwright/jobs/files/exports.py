"""Ledger export jobs. Rerunning a job in the same warehouse overwrites its previous export."""

from pyspark.sql import DataFrame, SparkSession

from loadwright import (
    Dialect,
    FileTarget,
    Flow,
    FrameSource,
    Warehouse,
    WorkbookTarget,
    run_tasks,
)
from loadwright.jobs.inputs import InputTables
from loadwright.operators.conform import conform_records
from loadwright.sources.delimited import read_records


def table_to_flat_file_export(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    name: str = "ledger",
    separator: str = "\t",
) -> DataFrame:
    """Export the ledger as delimited text, and return the records read back from the exported files."""
    warehouse = Warehouse(spark, work_dir)
    dialect = Dialect(separator, multiline=True)
    ledger = InputTables(spark, data_dir).read("ledger_entries")
    entries = ledger.select(
        "entry_key", "doc_no", "posted_at", "amount", "is_final", "memo"
    )
    run_tasks(
        warehouse,
        "Export",
        Flow("Write", FrameSource(entries), FileTarget(name, dialect)),
    )
    records = read_records(spark, warehouse.export(name).parts[0], "part-*", dialect)
    return conform_records(records, entries.schema, dialect.separator).select(
        entries.columns
    )


def table_to_workbooks_export(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    name: str = "territories",
) -> DataFrame:
    """Export the ledger as workbooks, one or more per territory, and return their manifest."""
    warehouse = Warehouse(spark, work_dir)
    columns = ["entry_key", "doc_no", "posted_at", "amount", "memo"]
    target = WorkbookTarget(
        name, "Entries", order_by="entry_key", group_by="territory", columns=columns
    )
    run_tasks(
        warehouse,
        "Export",
        Flow(
            "Write",
            FrameSource(InputTables(spark, data_dir).read("ledger_entries")),
            target,
        ),
    )
    return warehouse.table(f"{name}_manifest").read()

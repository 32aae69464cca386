"""Jobs that read ledger records directly from a folder of files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, encode, lit
from pyspark.sql.types import StructType

from loadwright import (
    REPLACE,
    Dialect,
    FileSource,
    FileTarget,
    Flow,
    LoadRules,
    Process,
    RecordSource,
    Step,
    TableTarget,
    TaskSet,
    Warehouse,
    WorkbookSource,
    column,
    run_tasks,
)
from loadwright.functions.typed import to_hex
from loadwright.jobs.inputs import (
    LEDGER_LAYOUT,
    LEDGER_SUMMARY_COLUMNS,
    InputTables,
    ledger_schema,
)
from loadwright.operators.conform import bind_fields
from loadwright.operators.rejects import ERROR_COLUMN, RAW_RECORD_COLUMN
from loadwright.schema import as_schema, get_source_fields
from loadwright.sources.delimited import read_records

# File dialect used by the senders for each subfolder of the drop folder.
DIALECTS = {
    "semi": Dialect(";", header=False),
    "tab": Dialect("Tab {t}", record_end="\n", multiline=True),
    "bar": Dialect("|", record_end="\r", header=False),
    "wide": Dialect(encoding="utf-16"),
    "ansi": Dialect(encoding="windows-1252"),
}

REGION_FILE_PATTERNS = {
    "East": "east_*.txt",
    "West": "west_*.txt",
    "WestCopy": "west_*.txt",
}

# Source dialects of the folders forwarded to a partner, and the output dialect that partner requires.
FORWARDED_FOLDER_DIALECTS = {
    "wide": DIALECTS["wide"],
    "inbox": Dialect("|", multiline=True),
}
PARTNER_DIALECT = Dialect("\t", encoding="utf-16", multiline=True)


def _ledger_schema_with_file_path() -> StructType:
    return ledger_schema(column("file_path", "string", stamp="file_path"))


def load_feed_folder(
    spark: SparkSession, feed_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite a typed table with the CSV files found recursively in a folder. Invalid records are quarantined."""
    warehouse = Warehouse(spark, work_dir)
    target = warehouse.table("entries").ensure(ledger_schema())
    run_tasks(
        warehouse,
        "Feed",
        Flow(
            "Load",
            FileSource(feed_dir, recursive=True),
            TableTarget("entries"),
            REPLACE,
        ),
    )
    return (
        target.read()
        .withColumn("seal", to_hex(col("seal")))
        .withColumnRenamed("seal", "seal_hex")
    )


def reload_period(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str,
    work_dir: str | None = None,
    period: int = 202406,
) -> DataFrame:
    """Overwrite one month (yyyyMM) of the ledger with the records from files whose names contain that period.

    The first reload partitions the ledger by month, so later reloads read no files from other months.
    """
    warehouse = Warehouse(spark, work_dir)
    ledger = InputTables(spark, data_dir).adopt(
        warehouse, "ledger_entries", "ledger", ledger_schema(), LEDGER_LAYOUT
    )
    source = FileSource(feed_dir, "*_@[Period]_*.csv", recursive=True)
    reload_flow = Flow(
        "Reload",
        source,
        TableTarget("ledger"),
        LoadRules("Delete", "period = @[Period]"),
    )
    run_tasks(warehouse, "Month", reload_flow, variables={"Period": period})
    return ledger.read().select(*LEDGER_SUMMARY_COLUMNS, "file_name")


def load_regions(
    spark: SparkSession, drop_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each region's files into a separate table in parallel, and return one audit row per flow."""
    warehouse = Warehouse(spark, work_dir)
    tables = {
        region: warehouse.table(region).ensure(ledger_schema())
        for region in REGION_FILE_PATTERNS
    }
    flows = [
        Flow(
            region,
            FileSource(drop_dir, f"semi/{pattern}", DIALECTS["semi"]),
            TableTarget(region),
            REPLACE,
        )
        for region, pattern in REGION_FILE_PATTERNS.items()
    ]
    run = Process(
        "Regions", [Step(10, "Load", [TaskSet("Files", flows, parallel=True)])]
    ).run(warehouse)
    tasks_by_name = {task.name: task for task in run.tasks}

    def build_audit_row(region: str) -> DataFrame:
        task = tasks_by_name[f"Load_Files_{region}"]
        loaded = tables[region].read()
        return loaded.select(
            lit(task.name).alias("task"),
            lit(task.source_rows).cast("bigint").alias("source_rows"),
            count("*").alias("loaded_rows"),
            lit(task.rejected_rows).cast("bigint").alias("rejected_rows"),
            F.sum(col("amount").cast("decimal(38,4)")).alias("total_amount"),
            lit(task.status).alias("status_id"),
            lit(run.status).alias("run_status_id"),
        )

    return reduce(DataFrame.union, map(build_audit_row, REGION_FILE_PATTERNS))


def scan_dialects(
    spark: SparkSession, drop_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the well-formed tab- and pipe-delimited records as strings. Malformed records are quarantined."""
    tab_records, pipe_records = (
        bind_fields(
            read_records(spark, drop_dir, f"{folder}/*.txt", dialect),
            _ledger_schema_with_file_path(),
            dialect.separator,
        )
        for folder, dialect in DIALECTS.items()
        if folder in ("tab", "bar")
    )
    records = tab_records.union(pipe_records).select(
        "file_path",
        "doc_no",
        "posted_at",
        "amount",
        "memo",
        "seal",
        ERROR_COLUMN,
        RAW_RECORD_COLUMN,
    )
    return Warehouse(spark, work_dir).set_aside(records, "Scan")


def load_encoded_files(
    spark: SparkSession, drop_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite a typed table with the records from both the UTF-16 and the Windows-1252 files."""
    warehouse = Warehouse(spark, work_dir)
    target = warehouse.table("entries").ensure(_ledger_schema_with_file_path())
    utf16_records, cp1252_records = (
        read_records(spark, drop_dir, f"{folder}/*.txt", DIALECTS[folder])
        for folder in ("wide", "ansi")
    )
    run_tasks(
        warehouse,
        "Encoded",
        Flow(
            "Load",
            RecordSource(utf16_records.union(cp1252_records)),
            TableTarget("entries"),
            REPLACE,
        ),
    )
    return target.read().select("file_path", *LEDGER_SUMMARY_COLUMNS)


def convert_files(
    spark: SparkSession,
    drop_dir: str,
    work_dir: str | None = None,
    dialect: Dialect = PARTNER_DIALECT,
) -> DataFrame:
    """Export the well-formed records of each forwarded folder in another dialect, without a staging table.

    Field values are passed through as strings. Returns the records read back from the exports, with their
    hex-encoded UTF-16 bytes.
    """
    warehouse = Warehouse(spark, work_dir)
    column_names = [field.name for field in get_source_fields(ledger_schema())]
    flows = [
        Flow(
            folder,
            FileSource(
                drop_dir, f"{folder}/*.txt", source_dialect, columns=column_names
            ),
            FileTarget(folder, dialect),
        )
        for folder, source_dialect in FORWARDED_FOLDER_DIALECTS.items()
    ]
    run_tasks(warehouse, "Forward", *flows)
    string_schema = as_schema(", ".join(f"{name} string" for name in column_names)).add(
        column("record", "string", stamp="raw_line")
    )

    def read_export(folder: str) -> DataFrame:
        records = read_records(
            spark, warehouse.export(folder).parts[0], "part-*", dialect
        )
        record_hex = to_hex(encode("record", "UTF-16LE")).alias("record_hex")
        return bind_fields(records, string_schema, dialect.separator).select(
            lit(folder).alias("folder"), *column_names, record_hex
        )

    return reduce(DataFrame.union, map(read_export, FORWARDED_FOLDER_DIALECTS))


def load_workbooks(
    spark: SparkSession,
    drop_dir: str,
    work_dir: str | None = None,
    sheet: str = "Entries",
) -> DataFrame:
    """Overwrite a table with one sheet from every workbook. Unreadable or incompatible workbooks are quarantined."""
    schema = StructType(
        [
            column("file_path", "string", stamp="file_path"),
            column("row_no", "int", stamp="row_no"),
            column("doc_no", "string"),
            column("account_id", "bigint"),
            column("posted_at", "datetime"),
            column("amount", "money"),
            column("is_final", "boolean"),
            column("memo", "string"),
        ]
    )
    warehouse = Warehouse(spark, work_dir)
    target = warehouse.table("entries").ensure(schema)
    source = WorkbookSource(drop_dir, sheet, "books")
    run_tasks(warehouse, "Books", Flow("Load", source, TableTarget("entries"), REPLACE))
    return target.read()

"""Table modification jobs built from DataFrame operations, SQL statements and stored routines."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    substring_index,
)

from loadwright import (
    Call,
    Capture,
    DefineProcedure,
    Flow,
    Layout,
    RecordSource,
    Run,
    Statement,
    TableTarget,
    Warehouse,
    column,
    compact_table,
    delete_keys,
    delete_rows,
    migrate_table,
    run_tasks,
    update_rows,
)
from loadwright.functions.times import timestamp_literal
from loadwright.jobs.inputs import LEDGER_LAYOUT, InputTables, ledger_schema
from loadwright.operators.graphs import explode_assemblies
from loadwright.storage.table import FOLDER_COLUMN, Table

BALANCE_STATEMENTS = (
    Statement(
        "Create",
        """CREATE OR REPLACE TABLE balances AS
           SELECT account_id, count(*) AS entry_count,
                  coalesce(sum(CAST(amount AS decimal(38, 4))), 0) AS balance,
                  CAST(0 AS decimal(38, 4)) AS overdraft
           FROM ledger_entries WHERE is_final GROUP BY account_id""",
    ),
    Statement(
        "AddIdleAccounts",
        """INSERT INTO balances
           SELECT account_id, 0, 0, 0
           FROM (SELECT DISTINCT account_id FROM ledger_entries EXCEPT SELECT account_id FROM balances)""",
    ),
    Statement(
        "MoveOverdrafts",
        "UPDATE balances SET balance = 0, overdraft = -balance WHERE balance < 0",
    ),
    Statement("DropUnassigned", "DELETE FROM balances WHERE account_id IS NULL"),
)

MOVEMENTS_FUNCTION_SQL = """
    CREATE OR REPLACE FUNCTION Movements(Before timestamp_ntz)
    RETURNS TABLE (account_id bigint, currency string, period int, entry_count bigint, movement decimal(38, 4))
    RETURN SELECT account_id, currency, year(posted_at) * 100 + month(posted_at), count(*),
                  sum(CAST(coalesce(amount, 0) AS decimal(38, 4)))
           FROM ledger_entries
           WHERE account_id IS NOT NULL AND posted_at < Before
           GROUP BY ALL
"""

# The window functions run on one row per account, currency and month, regardless of the account's entry count.
CLOSE_MONTHS_SQL = """
    BEGIN
        DECLARE first_period int DEFAULT year(Since) * 100 + month(Since);
        DECLARE end_period int DEFAULT year(Before) * 100 + month(Before);
        IF Since > Before THEN
            SELECT raise_error('the months to close end before they begin');
        END IF;
        DELETE FROM balances WHERE period >= first_period AND period < end_period;
        INSERT INTO balances BY NAME
        SELECT *, CallNo AS call_no
        FROM (SELECT *, sum(movement) OVER (PARTITION BY account_id, currency ORDER BY period) AS closing,
                     zeroifnull(sum(movement) OVER (PARTITION BY account_id, currency ORDER BY period
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS opening
              FROM Movements(Before => Before))
        WHERE period >= first_period AND period < end_period;
    END
"""

BALANCES_SCHEMA = """
    account_id bigint, currency string, period int, entry_count bigint,
    opening decimal(38,4), movement decimal(38,4), closing decimal(38,4), call_no int
"""

CLOSING_PERIODS = (
    (datetime(2023, 7, 1), datetime(2024, 4, 1)),
    (datetime(2024, 1, 1), datetime(2025, 1, 1)),
)


def sql_task_sequence(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build account balances with CREATE, INSERT, UPDATE and DELETE statements, committing and logging each in turn."""
    warehouse = Warehouse(spark, work_dir)
    InputTables(spark, data_dir).adopt(warehouse, "ledger_entries")
    run_tasks(warehouse, "Balances", *BALANCE_STATEMENTS)
    return warehouse.table("balances").read()


def delete_matching_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delete draft ledger entries, then delete every document that still has a row with a null amount."""
    warehouse = Warehouse(spark, work_dir)
    ledger = InputTables(spark, data_dir).adopt(
        warehouse, "ledger_entries", "ledger", layout=LEDGER_LAYOUT
    )
    with Run(warehouse, "Purge") as run:
        with run.task("DropDrafts"):
            delete_rows(ledger, ~col("is_final"))
        with run.task("DropUnpricedDocuments"):
            delete_keys(ledger, ledger.read().filter(isnull("amount")), ["doc_no"])
    return ledger.read().select("entry_key", "doc_no", "amount", "is_final")


def variable_driven_update(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    nation: str = "NATION_7",
    bonus: int = 10_000,
) -> DataFrame:
    """Capture a nation's key in a run variable and add a bonus to the ledger entries for that territory."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, work_dir)
    inputs.adopt(warehouse, "nation")
    ledger = inputs.adopt(
        warehouse, "ledger_entries", "ledger", layout=Layout(["territory"])
    )
    with Run(warehouse, "Bonus", variables={"Nation": nation}) as run:
        Capture(
            "SELECT n_nationkey FROM nation WHERE n_name = @[Nation]", {"Territory": 0}
        ).execute(run)
        with run.task("Raise"):
            update_rows(
                ledger,
                {"amount": col("amount") + bonus},
                col("territory") == run.variables["Territory"],
            )
    return ledger.read().select("entry_key", "doc_no", "territory", "amount")


def store_bill_of_materials(warehouse: Warehouse, check_date: datetime) -> None:
    """Overwrite ``bill_of_materials`` with the BOM explosion of ``assembly_links`` as of ``check_date``."""
    links_df = warehouse.table("assembly_links").read()
    warehouse.table("bill_of_materials").replace(
        explode_assemblies(links_df, check_date)
    )


def bill_of_materials_routine(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    check_date: datetime = datetime(2024, 6, 30),
) -> DataFrame:
    """Register the routine that explodes every product's bill of materials and call it by name with a date."""
    warehouse = Warehouse(spark, work_dir)
    InputTables(spark, data_dir).adopt(warehouse, "assembly_links")
    warehouse.routines["explode_products"] = store_bill_of_materials
    call = Statement("Explode", "CALL explode_products(@[CheckDate])")
    run_tasks(warehouse, "Materials", call, variables={"CheckDate": check_date})
    return warehouse.table("bill_of_materials").read()


def sql_routine_month_close(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    closings: Sequence[tuple[datetime, datetime]] = CLOSING_PERIODS,
) -> DataFrame:
    """Write each account's monthly opening and closing balances using a SQL table function and a stored procedure.

    Each (since, before) pair in ``closings`` overwrites the balances from the month of ``since`` up to, but not
    including, the month of ``before``. Calls are numbered from 1.
    """
    warehouse = Warehouse(spark, work_dir)
    InputTables(spark, data_dir).adopt(warehouse, "ledger_entries")
    balances = warehouse.table("balances").ensure(
        BALANCES_SCHEMA, layout=Layout(["period"])
    )
    parameters = "Since timestamp_ntz, Before timestamp_ntz, CallNo int"
    procedure = DefineProcedure(
        "DefineCloseMonths", "CloseMonths", parameters, CLOSE_MONTHS_SQL
    )
    run_tasks(
        warehouse,
        "Routines",
        Statement("DefineMovements", MOVEMENTS_FUNCTION_SQL),
        procedure,
    )
    call = Call(
        "Close",
        "CloseMonths",
        {"CallNo": "@[CallNo]", "Since": "@[Since]", "Before": "@[Before]"},
    )
    for call_no, (since, before) in enumerate(closings, start=1):
        run_tasks(
            warehouse,
            "Closing",
            call,
            variables={"Since": since, "Before": before, "CallNo": call_no},
        )
    return balances.read()


def maintain_territories(
    spark: SparkSession,
    data_dir: str,
    ledger_dir: str,
    work_dir: str | None = None,
    keep_from: datetime = datetime(2023, 4, 1),
) -> DataFrame:
    """Adopt an externally partitioned ledger, append the feed, merge territories and purge old rows.

    Territories that are null or at least 128 are remapped to 99, and rows in territory 12 are deleted. The table
    keeps its existing partitioning, and ``ledger_dir`` itself is never modified.
    """
    warehouse = Warehouse(spark, work_dir)
    territory = col("territory")
    schema = ledger_schema(column("entry_key", "bigint", stamp="entry_key"))
    ledger = warehouse.table("ledger").ensure(schema, adopt=ledger_dir)
    with Run(warehouse, "Territories") as run:
        Flow(
            "Append",
            RecordSource(InputTables(spark, data_dir).feed_records()),
            TableTarget("ledger"),
        ).execute(run)
        with run.task("Merge"):
            update_rows(
                ledger, {"territory": lit(99)}, territory.isNull() | (territory >= 128)
            )
        with run.task("Purge"):
            delete_rows(
                ledger,
                (territory == 12) | (col("posted_at") < timestamp_literal(keep_from)),
            )
    ledger_df = ledger.read().drop("rate", "row_guid", "seal")
    return ledger_df.select("entry_key", *ledger_df.drop("entry_key").columns)


def _aggregate_ledger_totals(ledger: Table, *group_cols: str) -> DataFrame:
    total = F.sum(col("amount").cast("decimal(38,4)"))
    folder_count = count_distinct(FOLDER_COLUMN)
    grouped = ledger.scan(located=True).groupBy(*group_cols)
    return grouped.agg(
        count("*").alias("entry_count"),
        total.alias("total"),
        folder_count.alias("folder_count"),
    )


def ledger_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the feed to a ledger partitioned by month, then compact every partition that spans multiple folders.

    Returns the entry count, total amount and number of folders to scan for each month.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, work_dir)
    schema = ledger_schema(column("entry_key", "bigint", stamp="entry_key"))
    ledger = inputs.adopt(warehouse, "ledger_entries", "ledger", schema, LEDGER_LAYOUT)
    with Run(warehouse, "Upkeep") as run:
        Flow(
            "Append", RecordSource(inputs.feed_records()), TableTarget("ledger")
        ).execute(run)
        with run.task("Compact"):
            compact_table(ledger)
    return _aggregate_ledger_totals(ledger, "period")


def ledger_migration(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Add a sender column to the ledger, append the feed, and repartition it by territory instead of by month.

    The sender of existing entries is backfilled from the file name prefix. Returns the entry count, total amount
    and folder count for each territory and sender.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, work_dir)
    entry_key = column("entry_key", "bigint", stamp="entry_key")
    sender = column("sender", "string", stamp="sender")
    ledger = inputs.adopt(
        warehouse, "ledger_entries", "ledger", ledger_schema(entry_key), LEDGER_LAYOUT
    )
    backfill_exprs = {
        "sender": coalesce("sender", substring_index("file_name", "_", 1))
    }
    with Run(warehouse, "Migration") as run:
        with run.task("AddSender"):
            ledger.alter(ledger_schema(entry_key, sender))
        Flow(
            "Append", RecordSource(inputs.feed_records()), TableTarget("ledger")
        ).execute(run)
        with run.task("Migrate") as task:
            new_layout = Layout(["territory"], sort_by=["account_id"])
            task.source_rows = task.loaded_rows = migrate_table(
                ledger, layout=new_layout, derived=backfill_exprs
            )
    return _aggregate_ledger_totals(ledger, "territory", "sender")

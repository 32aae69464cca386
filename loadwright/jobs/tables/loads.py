"""Jobs that load warehouse tables from other tables and queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadwright import (
    REPLACE,
    Capture,
    Flow,
    FrameSource,
    Layout,
    LoadRules,
    Mapping,
    QuerySource,
    TableSource,
    TableTarget,
    Warehouse,
    run_tasks,
)
from loadwright.jobs.inputs import InputTables
from loadwright.operators.mapping import mapped_schema

ORDERS_BY_NATION_SQL = """
    SELECT n_name AS nation, year(o_orderdate) AS order_year, count(*) AS order_count,
           sum(try_cast(o_totalprice AS decimal(18, 2))) AS order_value
    FROM orders
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    GROUP BY ALL
"""

LINE_ITEM_COPY_SCHEMA = """
    l_orderkey bigint, l_linenumber int, l_shipdate timestamp_ntz, l_suppkey bigint, l_partkey bigint,
    l_returnflag string, l_linestatus string, l_quantity double, l_extendedprice double, l_discount double,
    l_tax double, load_note string
"""

NEW_ENTRIES_SQL = """
    SELECT entry_key, doc_no, posted_at, amount, @[RunNo] AS run_no
    FROM ledger_entries
    WHERE (@[Mark] IS NULL OR posted_at > @[Mark]) AND posted_at < @[Until]
"""

CUTOFFS = (datetime(2024, 1, 1), datetime(2024, 7, 1), datetime(2025, 1, 1))

# Qualify columns with the table alias so that an unknown name cannot resolve to a function such as current_date.
MONTHLY_TOTALS_SQL = """
    SELECT @[Table] AS source_table, year(moment) * 100 + month(moment) AS period, count(*) AS row_count,
           count(DISTINCT key) AS key_count, min(key) AS lowest_key, max(key) AS highest_key, @[RunNo] AS run_no
    FROM (SELECT IDENTIFIER('source.' || @[TimeColumn]) AS moment, IDENTIFIER('source.' || @[KeyColumn]) AS key
          FROM IDENTIFIER(@[Table]) AS source)
    GROUP BY period
"""

CONTROL_TOTALS_SCHEMA = """
    source_table string, period int, row_count bigint, key_count bigint, lowest_key bigint, highest_key bigint,
    run_no int
"""

# The (table, time column, key column) of each source to compute control totals for.
CONTROL_TOTAL_SOURCES = (
    ("orders", "o_orderdate", "o_orderkey"),
    ("lineitem", "l_shipdate", "l_orderkey"),
    ("events", "ts", "event_id"),
    ("ledger_entries", "posted_at", "entry_key"),
    ("orders", "o_orderdate", "o_orderkey"),
)

ENTRY_MAPPINGS = (
    Mapping("entry_key", "row_id", "bigint"),
    Mapping("doc_no", "doc_ref", "string", width=12),
    Mapping("account_id", "account_code", "string", width=20),
    Mapping("territory", "region", "tinyint"),
    Mapping("posted_at", "posted_on", "date"),
    Mapping("amount", "net", "decimal(6,2)"),
    Mapping("memo", "note", "string", width=20, allow_truncate=True),
)


def query_to_table_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the order count and value per nation and year from a SQL query."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, work_dir)
    for name in ("orders", "customer", "nation"):
        inputs.adopt(warehouse, name)
    target = warehouse.table("nation_orders")
    target.ensure(
        "nation string, order_year int, order_count bigint, order_value decimal(28,2)"
    )
    run_tasks(
        warehouse,
        "Orders",
        Flow(
            "Load",
            QuerySource(ORDERS_BY_NATION_SQL),
            TableTarget("nation_orders"),
            REPLACE,
        ),
    )
    return target.read()


def table_copy_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh a copy of ``lineitem`` that has a different column order and one extra column."""
    warehouse = Warehouse(spark, work_dir)
    InputTables(spark, data_dir).adopt(warehouse, "lineitem")
    target = warehouse.table("lineitem_copy").ensure(LINE_ITEM_COPY_SCHEMA)
    run_tasks(
        warehouse,
        "LineItems",
        Flow("Copy", TableSource("lineitem"), TableTarget("lineitem_copy"), REPLACE),
    )
    return target.read()


def incremental_high_water_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """For each cutoff, append the ledger entries posted after the target's high-water mark and before the cutoff."""
    warehouse = Warehouse(spark, work_dir)
    InputTables(spark, data_dir).adopt(warehouse, "ledger_entries")
    target = warehouse.table("postings")
    target.ensure(
        "entry_key bigint, doc_no string, posted_at timestamp_ntz, amount decimal(19,4), run_no int"
    )
    capture_high_water_mark = Capture(
        "SELECT max(posted_at) FROM postings", {"Mark": 0}
    )
    load = Flow("Append", QuerySource(NEW_ENTRIES_SQL), TableTarget("postings"))
    for run_no, cutoff in enumerate(cutoffs, start=1):
        run_tasks(
            warehouse,
            "Postings",
            capture_high_water_mark,
            load,
            variables={"RunNo": run_no, "Until": cutoff},
        )
    return target.read()


def explicit_column_mapping(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    mappings: Sequence[Mapping] = ENTRY_MAPPINGS,
) -> DataFrame:
    """Load the ledger into a narrower table using explicit column mappings, quarantining rows that fail conversion."""
    warehouse = Warehouse(spark, work_dir)
    target = warehouse.table("short_entries").ensure(mapped_schema(mappings))
    source = FrameSource(InputTables(spark, data_dir).read("ledger_entries"))
    run_tasks(
        warehouse,
        "ShortEntries",
        Flow("Map", source, TableTarget("short_entries"), REPLACE, mappings),
    )
    return target.read()


def table_variable_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    sources: Sequence[tuple[str, str, str]] = CONTROL_TOTAL_SOURCES,
) -> DataFrame:
    """Load monthly control totals for multiple tables using one query parameterized by table and column names.

    Each entry in ``sources`` gets its own run, which overwrites that table's partition in the target.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, work_dir)
    for name, _, _ in CONTROL_TOTAL_SOURCES:
        inputs.adopt(warehouse, name)
    target = warehouse.table("control_totals").ensure(
        CONTROL_TOTALS_SCHEMA, layout=Layout(["source_table"])
    )
    overwrite_partition = LoadRules("Delete", "source_table = @[Table]")
    load = Flow(
        "Count",
        QuerySource(MONTHLY_TOTALS_SQL),
        TableTarget("control_totals"),
        overwrite_partition,
    )
    for run_no, identifiers in enumerate(sources, start=1):
        variables = dict(
            zip(("Table", "TimeColumn", "KeyColumn"), identifiers), RunNo=run_no
        )
        run_tasks(warehouse, "ControlTotals", load, variables=variables)
    return target.read()

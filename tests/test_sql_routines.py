"""Tests for SQL routines and parameterized table and column identifiers."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from loadwright import LoadError, Warehouse, run_tasks
from loadwright.jobs.inputs import SCHEMAS
from loadwright.jobs.tables.loads import table_variable_load
from loadwright.jobs.tables.statements import sql_routine_month_close
from tests.helpers import assert_rows_equal, collect_log_events, make_dataframe

ABOVE_FUNCTION_SQL = """CREATE FUNCTION [dw].[Above](Least int, Step int DEFAULT 1) RETURNS TABLE (id bigint)
           RETURN SELECT id FROM dw.Numbers WHERE id > Least AND id % Step = 0"""
MOVE_PROCEDURE_SQL = """BEGIN
              INSERT INTO moved SELECT id, Note FROM dw.Above(Least => Least);
              DELETE FROM dw.Numbers WHERE id > @[Least] AND 1 / Least > 0; -- fails for 0
          END"""


def test_locking_tables_in_opposite_order_does_not_deadlock(warehouse):
    tables = [warehouse.table(name).ensure("id int") for name in "ab"]

    def increment_visits(ordered_tables):
        with warehouse.held_back([], open_ended=True):
            for table in ordered_tables:
                with warehouse.held_back([table]), table.change() as change:
                    change.properties["visits"] = change.properties.get("visits", 0) + 1

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(increment_visits, [tables, tables[::-1]] * 5))
    assert [table.properties["visits"] for table in tables] == [10, 10]


def test_later_month_close_overwrites_only_its_own_periods(spark, tmp_path):
    posted_at = [
        datetime(2023, 6, 30),
        datetime(2023, 7, 1),
        datetime(2024, 1, 1),
        datetime(2025, 1, 1),
        None,
    ]
    entries = {
        "account_id": 1,
        "posted_at": posted_at,
        "amount": [Decimal(5), None, Decimal(2), Decimal(9), Decimal(9)],
    }
    make_dataframe(spark, SCHEMAS["ledger_entries"], **entries).write.parquet(
        f"{tmp_path}/ledger_entries.parquet"
    )
    balances = sql_routine_month_close(spark, str(tmp_path)).orderBy("period").collect()
    assert balances == [
        (1, None, 202307, 1, 5, 0, 5, 1),
        (1, None, 202401, 1, 5, 2, 7, 2),
    ]


def test_identifier_variables_reject_sql_injection(
    spark, small_data, warehouse, work_dir
):
    valid_identifiers = ("ledger_entries", "posted_at", "entry_key")
    expected_rows = table_variable_load(
        spark, small_data, work_dir, [valid_identifiers]
    ).collect()
    # Simulate attempts to inject SQL or a file path through an identifier.
    for invalid_identifiers in [
        ("ledger_entries UNION SELECT * FROM ledger_entries", *valid_identifiers[1:]),
        (f"parquet.`{small_data}/ledger_entries.parquet`", *valid_identifiers[1:]),
        (*valid_identifiers[:2], "entry_key + 1"),
        (valid_identifiers[0], "current_date", valid_identifiers[2]),
    ]:
        with pytest.raises(AnalysisException):
            table_variable_load(spark, small_data, work_dir, [invalid_identifiers])
    assert_rows_equal(warehouse.table("control_totals").read(), expected_rows)
    assert ("Count", 2, len(expected_rows)) in collect_log_events(warehouse)

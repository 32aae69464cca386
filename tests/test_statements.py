"""Tests for SQL statements, variables and routines."""

import pytest
from pyspark.sql.types import StructType

from loadwright import LoadError, column, run_tasks
from loadwright.plans.sql_text import inline_variables, split_statements

EXISTING_ROWS = [(1, 10, "a"), (2, 20, "b"), (None, 30, None)]


@pytest.fixture
def table(spark, warehouse):
    text_field = column("t", "string", width=12, default="-")
    schema = StructType([column("x", "smallint"), column("y", "smallint"), text_field])
    pairs_table = warehouse.table("stg.Pairs").ensure(schema)
    for rows in (EXISTING_ROWS[:1], EXISTING_ROWS[1:]):
        pairs_table.append(spark.createDataFrame(rows, schema))
    return pairs_table


def test_statement_splitting_and_variable_inlining():
    assert split_statements("a ';\\' /* ; */; `;`;; EXEC b @C='@D=' -- ;") == [
        "a ';\\'",
        "`;`",
        "CALL b( C => '@D=')",
    ]
    assert (
        inline_variables("@[A] '@[A]' 1-@[B] @[C]", {"A": "o'l", "B": -1, "C": None})
        == "'o''l' '@[A]' 1-(-1) NULL"
    )

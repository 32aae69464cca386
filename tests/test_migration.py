"""Tests for schema evolution and table migration: added columns, type widening and layout changes."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

import loadwright as lw
from loadwright import Flow, Layout, TableTarget, run_tasks
from loadwright.plans.merges import stage_insert_if_absent
from tests.helpers import (
    assert_rows_equal,
    get_scanned_folders,
    make_dataframe,
    write_files,
)

EXISTING_SCHEMA = "id int, area int, price decimal(5,2), code string"


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("t").ensure(EXISTING_SCHEMA, layout=Layout(["area"]))
    table.append(
        make_dataframe(
            spark,
            EXISTING_SCHEMA,
            id=[1, 2],
            area=[1, 2],
            price=[Decimal("-999.99"), None],
            code=["07", "x"],
        )
    )
    return table


def test_overflow_rejects_are_replayed_after_type_widening(warehouse, tmp_path):
    table = warehouse.table("t").ensure(
        "id smallint, area int", layout=Layout(["area"])
    )
    source = lw.FileSource(
        write_files(tmp_path / "drop", {"a.csv": b"id,area\r\n1,1\r\n70000,2\r\n"}),
        "*.csv",
    )
    run_tasks(warehouse, "P", Flow("Load", source, TableTarget("t")))
    assert_rows_equal(table.read(), [(1, 1)])
    table.alter("id int, area int")
    with lw.Run(warehouse, "P") as run, run.task("Replay") as task:
        lw.replay_rejects(task, table, warehouse.rejects().first().task)
    assert_rows_equal(table.read(), [(1, 1), (70000, 2)])


def test_incompatible_schema_changes_require_migration(warehouse):
    layout = Layout(["area"], {"_group": "pmod(xxhash64(id), 4)"})
    table = warehouse.table("t").ensure(EXISTING_SCHEMA, layout=layout)
    changes = {
        "id int": "id bigint",
        "area int": "area bigint",
        "(5,2)": "(5,3)",
        "code": "name",
        "string": "int",
    }
    for old, new in changes.items():
        with pytest.raises(lw.SchemaError, match="migration"):
            table.alter(EXISTING_SCHEMA.replace(old, new))
    with pytest.raises(lw.SchemaError, match="two columns named CODE"):
        table.alter(f"{EXISTING_SCHEMA}, CODE string")
    assert table.schema == lw.schema.as_schema(EXISTING_SCHEMA)


def test_migration_renames_casts_drops_and_repartitions(warehouse, table):
    original_df = table.read()
    derived_columns = {"region": col("area") * 10, "id": col("id") + col("area")}
    assert (
        lw.migrate_table(
            table,
            "code string, id string, region bigint",
            Layout(["code"]),
            derived_columns,
        )
        == 2
    )
    assert_rows_equal(
        warehouse.query("SELECT * FROM t"), [("07", "2", 10), ("x", "4", 20)]
    )
    assert [
        Path(folder).name
        for folder in get_scanned_folders(table.read().filter("code = '07'"))
    ] == ["code=07"]
    assert_rows_equal(original_df.select("id", "area"), [(1, 1), (2, 2)])


def test_failed_migration_leaves_table_unchanged(table):
    original_state = table.parts, table.properties
    with pytest.raises(PySparkException, match="code cannot hold x"):
        lw.migrate_table(table, "code int, area int")
    with pytest.raises(lw.SchemaError, match="no value for the column: typo"):
        lw.migrate_table(table, "typo int, area int")
    with pytest.raises(lw.SchemaError, match="has no column: area"):
        lw.migrate_table(table, "id int")
    assert (table.parts, table.properties) == original_state and not table.superseded()


@pytest.mark.usefixtures("large_scale")
def test_insert_skips_existing_keys_after_bucketing_adopted_table(
    spark, warehouse, tmp_path
):
    spark.range(20).selectExpr("int(id)", "'stored' AS origin").write.parquet(
        existing_path := str(tmp_path / "found")
    )
    table = warehouse.table("t").ensure(adopt=existing_path)
    lw.migrate_table(
        table, "id bigint, origin string", Layout(bucket_by=["id"], groups=4)
    )
    with table.change() as change:
        assert (
            stage_insert_if_absent(
                table,
                change,
                spark.range(15, 25).withColumn("origin", lit("new")),
                ["id"],
            )
            == 5
        )
    assert_rows_equal(
        table.read().groupBy("origin").count(), [("stored", 20), ("new", 5)]
    )


def test_migrates_empty_table(warehouse):
    table = warehouse.table("t").ensure(EXISTING_SCHEMA)
    assert (
        lw.migrate_table(
            table, "id bigint, area int", Layout(["area"], bucket_by=["id"])
        )
        == 0
    )
    assert table.read().dtypes == [("id", "bigint"), ("area", "int")]

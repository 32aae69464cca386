"""Tests for entities with too many distinct properties to store each as a column."""

import json

import pytest
from pyspark.sql.functions import col, count_distinct, count_if, desc, expr, to_json

from loadwright import REPLACE, EntitySource, Flow, TableTarget, run_tasks
from loadwright.control_tables import ENTITY_LAYOUT, ENTITY_STORE_SCHEMA
from loadwright.jobs.entities.store import entity_long_tail_load, entity_property_decode
from tests.helpers import assert_rows_equal, make_dataframe


@pytest.fixture
def store(warehouse):
    return warehouse.table("entities").ensure(ENTITY_STORE_SCHEMA, layout=ENTITY_LAYOUT)


def test_loads_50k_property_names_without_collecting_them_to_driver(
    spark, warehouse, store, monkeypatch
):
    struct_expr = (
        "struct('P' || n AS name, 'Int64' AS type_name, string(n) AS text_value)"
    )
    properties_expr = f"transform(sequence(id * 25, id * 25 + 24), n -> {struct_expr})"
    key_exprs = (
        "'t' AS store_table",
        "string(id % 7) AS partition_key",
        "string(id) AS row_key",
    )
    store.append(
        spark.range(2000)
        .selectExpr(*key_exprs, f"{properties_expr} AS properties")
        .to(store.schema)
    )
    collected_rows = []
    original_collect = type(store.read()).collect
    monkeypatch.setattr(
        type(store.read()),
        "collect",
        lambda df: collected_rows.extend(rows := original_collect(df)) or rows,
    )
    target = TableTarget("wide", takes_source_schema=True)
    run_tasks(
        warehouse,
        "P",
        Flow(
            "F",
            EntitySource("t", declared={"P0": "Int32"}, rest="rest"),
            target,
            REPLACE,
        ),
    )
    assert len(collected_rows) <= 1
    assert warehouse.table("wide").read().dtypes[2:] == [
        ("rest", "variant"),
        ("P0", "int"),
    ]
    long_tail_df = warehouse.query(
        "SELECT key, bigint(value) AS n FROM wide, LATERAL variant_explode(rest)"
    )
    assert long_tail_df.agg(
        count_distinct("key"), count_if(expr("key = 'P' || n"))
    ).first() == (49_999, 49_999)


def test_long_tail_values_preserve_type_or_fall_back_to_string(spark, warehouse, store):
    properties = [
        ("Label", "String", "x"),
        ("n", "Int32", "7"),
        ("N", "Double", "1.5"),
        ("a.b", "Boolean", "true"),
    ]
    properties += [
        ("bad", "Int32", "seven"),
        ("none", "Int64", None),
        ("at", "DateTime", "2024-03-10T02:30:00Z"),
    ]
    entities = {
        "row_key": ["full", "bare", "broken"],
        "properties": [properties, [], None],
        "payload": "<cut",
    }
    store.append(
        make_dataframe(
            spark, ENTITY_STORE_SCHEMA, store_table="t", partition_key="p", **entities
        )
    )
    wide_table = warehouse.table("wide").ensure(
        "row_key string, Label string, rest variant"
    )
    run_tasks(
        warehouse, "P", Flow("F", EntitySource("t", rest="rest"), TableTarget("wide"))
    )
    json_df = wide_table.read().withColumn("rest", to_json("rest"))
    rows_by_key = {
        key: (label, json.loads(rest)) for key, label, rest in json_df.collect()
    }
    expected_long_tail = {
        "n": 7,
        "N": 1.5,
        "a.b": True,
        "bad": "seven",
        "none": None,
        "at": "2024-03-10 02:30:00",
    }
    assert rows_by_key == {"full": ("x", expected_long_tail), "bare": (None, {})}
    assert_rows_equal(
        warehouse.rejects().select("source", "reason"), [("t/p/broken", "unreadable")]
    )


def test_promotes_frequent_properties_to_columns_and_preserves_long_tail(
    spark, data_dir, warehouse, work_dir
):
    long_tail_df = entity_long_tail_load(spark, data_dir, work_dir, frequent=5)
    properties_df = entity_property_decode(spark, data_dir).filter(
        "store_table = 'profiles'"
    )
    top_properties = [
        row[0]
        for row in properties_df.groupBy("property")
        .count()
        .orderBy(desc("count"), "property")
        .take(5)
    ]
    assert warehouse.table("widened").schema.names[3:] == sorted(top_properties)
    expected_long_tail = (
        properties_df.filter(~col("property").isin(top_properties))
        .select(long_tail_df.columns[:3])
        .collect()
    )
    assert_rows_equal(long_tail_df.select(long_tail_df.columns[:3]), expected_long_tail)

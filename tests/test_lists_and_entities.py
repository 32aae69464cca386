"""Edge-case tests for list and entity processing."""

import os
import random
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, format_string, inline, inline_outer, lit

import loadwright as lw
from loadwright.control_tables import (
    ENTITY_PAYLOADS_SCHEMA,
    LIST_CHANGES_SCHEMA,
    LIST_FIELDS_SCHEMA,
    LIST_ITEMS_SCHEMA,
)
from loadwright.functions.list_fields import field_value
from loadwright.functions.multivalue import lookup_ids, lookup_values
from loadwright.jobs.lists import changes, reading
from loadwright.operators.entities import decode_entities, pivot_entities
from loadwright.operators.list_items import project_view, rename_fields
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    collect_log_events,
    make_dataframe,
    write_files,
)

FIELD_TYPES = {
    "Title": "Text",
    "Cost": "Number",
    "Units": "Integer",
    "Site": "Lookup",
    "Tags": "MultiChoice",
}


@pytest.fixture
def fields(spark):
    return make_dataframe(
        spark,
        LIST_FIELDS_SCHEMA,
        list_name="A",
        field_name=[*FIELD_TYPES],
        field_type=[*FIELD_TYPES.values()],
        is_hidden=[None, False, True, None, None],
        view_no=[None, None, 1, 2, 2],
        choices=[None, [], [None], ["1;#x"], [";#x", None]],
        culture="de-DE",
    )


@pytest.fixture
def odd_lists(spark, fields, tmp_path):
    """Write synthetic items and changes with null, blank, invalid and duplicate fields, including a list with no field definitions."""
    rng, sample_values = random.Random(7), [
        None,
        "",
        " \t",
        "1.234,5",
        "1,2,3",
        "x",
        ";#",
        "Folder",
        "1;#A/x",
        "A/x#y",
    ]

    def make_field_values():
        names = [*FIELD_TYPES, "FileRef", "ContentType", "ID", None]
        return [
            (rng.choice(names), rng.choice(sample_values))
            for _ in range(rng.randrange(7))
        ] + [None]

    item_rows = [
        (name, item_id, make_field_values())
        for name in "AB"
        for item_id in range(-1, 8)
    ]
    change_types = ["modify"] * 7 + ["delete", "add_folder", "remove_file"]
    item_ids = [None, 1, 1, 1, *range(10)]
    change_rows = [
        (
            change_no,
            rng.choice("AABC"),
            *map(
                rng.choice,
                (
                    change_types,
                    item_ids,
                    sample_values,
                    [make_field_values(), make_field_values(), None],
                ),
            ),
            None,
        )
        for change_no in range(150)
    ]
    spark.createDataFrame(item_rows, LIST_ITEMS_SCHEMA).write.parquet(
        f"{tmp_path}/list_items.parquet"
    )
    spark.createDataFrame(
        change_rows + change_rows[::4], LIST_CHANGES_SCHEMA
    ).write.parquet(f"{tmp_path}/list_changes.parquet")
    fields.write.parquet(f"{tmp_path}/list_fields.parquet")
    return str(tmp_path)


@pytest.mark.usefixtures("large_scale")
def test_list_jobs_match_reference_sql_on_edge_cases(spark, odd_lists):
    jobs = [
        changes.list_upsert,
        changes.list_change_outcomes,
        changes.list_add_folders,
        changes.library_remove_files,
    ]
    jobs += [
        reading.list_typed_values,
        reading.list_writable_projection,
        reading.choice_decode,
        reading.lookup_decode,
    ]
    for job in jobs:
        assert_matches_sql(job(spark, odd_lists), job, odd_lists)


def test_parses_lookup_ids_and_values(spark):
    cases = [
        ("1;#a", "1", "a"),
        ("1;#a;#2;#b", "1\n2", "a\nb"),
        ("1;#TEXT;#2", "1\n2", "TEXT"),
        (";#;#;#", "", ""),
        ("plain", "plain", "plain"),
        (";#a;#", ";#a;#", ";#a;#"),
    ]
    df = spark.createDataFrame(cases, "text string, ids string, names string")
    assert_rows_equal(
        df.select("text", lookup_ids(col("text")), lookup_values(col("text"))), cases
    )


def test_project_view_handles_hidden_fields_lookups_and_schema_drift(spark, fields):
    values = [("Site", "1;#x;#2;#y"), ("Tags", ";#a;#b;#"), ("Units", "3")]
    items_df = spark.createDataFrame([("A", 4, values)], LIST_ITEMS_SCHEMA)
    view_df = project_view(
        items_df, fields, include_hidden=True, decode_lookups=True, expected=fields
    )
    expected = [
        (1, "ID", "4"),
        (2, "Units", "3"),
        (3, "Site", "x\ny"),
        (4, "Tags", "a\nb"),
    ]
    assert_rows_equal(view_df.drop(*items_df.columns), expected)
    with pytest.raises(lw.SchemaError, match=r"drift.*A\.Tags"):
        project_view(items_df, fields.filter("field_name <> 'Tags'"), expected=fields)
    with pytest.raises(
        lw.SchemaDriftError, match="lost 70 expected columns"
    ) as exc_info:
        project_view(
            items_df,
            fields,
            expected=spark.range(70).selectExpr(
                "'A' AS list_name", "string(id) AS field_name"
            ),
        )
    assert exc_info.value.lost.count() == 70


def test_list_round_trip_returns_typed_rows(warehouse, fields):
    warehouse.table("list_fields").append(fields)
    target = warehouse.table("t").ensure("ID int, name string, Cost decimal(5,1)")
    source = lw.QuerySource(
        "VALUES ('b', 1.5), (NULL, 20.0), ('c', 0.5) AS v(name, Cost)"
    )
    write_flow = lw.Flow(
        "Out", source, lw.ListTarget("A", {"name": "Title"}, order_by=["Cost"])
    )
    read_flow = lw.Flow(
        "In",
        lw.ListSource("A", {"name": "Title"}, where="Cost > 1"),
        lw.TableTarget("t"),
    )
    lw.run_tasks(warehouse, "P", write_flow, read_flow)
    assert_rows_equal(
        target.read().withColumn("Cost", expr("double(Cost)")),
        [(2, "b", 1.5), (3, "", 20.0)],
    )

    with pytest.raises(lw.SchemaError, match="would write field: Cost"):
        lw.run_tasks(
            warehouse, "P", lw.Flow("Out", source, lw.ListTarget("A", {"name": "Cost"}))
        )
    with pytest.raises(lw.SchemaError, match="has no field: name"):
        lw.run_tasks(
            warehouse, "P", lw.Flow("In", lw.ListSource("A"), lw.TableTarget("t"))
        )


@pytest.fixture
def typed_fields(spark):
    types = {
        "Cost": "Number",
        "Open": "Boolean",
        "Units": "Integer",
        "Due": "DateTime",
        "Fixed": "Currency",
    }
    column_values = {
        "field_name": [*types],
        "field_type": [*types.values()],
        "is_read_only": [None] * 4 + [True],
    }
    return make_dataframe(
        spark, LIST_FIELDS_SCHEMA, list_name="A", culture="de-DE", **column_values
    )


def test_values_are_serialized_using_field_type_and_locale(warehouse, typed_fields):
    warehouse.table("list_fields").append(typed_fields)
    target = warehouse.table("t").ensure("ID int, Cost double, Open boolean, Units int")
    insert_source = lw.QuerySource(
        "VALUES (1.5D, true, 3.0), (1.25E10, true, NULL) AS v(Cost, Open, Units)"
    )
    lw.run_tasks(
        warehouse,
        "P",
        lw.Flow("Insert", insert_source, lw.ListTarget("A", order_by=["Cost"])),
        lw.Flow(
            "Update",
            lw.QuerySource("SELECT 2 AS ID, false AS Open"),
            lw.ListTarget("A"),
        ),
        lw.Flow("Read", lw.ListSource("A"), lw.TableTarget("t")),
    )
    assert_rows_equal(target.read(), [(1, 1.5, True, 3), (2, 1.25e10, False, None)])
    first_item_df = (
        warehouse.table("list_items")
        .read()
        .filter("item_id = 1")
        .select(inline("field_values"))
    )
    assert_rows_equal(first_item_df, [("Cost", "1,5"), ("Open", "1"), ("Units", "3")])


def test_write_back_updates_only_valid_writable_values(
    spark, tmp_path, warehouse, work_dir, typed_fields
):
    values = [
        [
            ("Cost", "1.001,0"),
            ("Open", "2"),
            ("Due", "2024-03-09 02:30:00.9"),
            ("Fixed", "2,0"),
            ("Units", "4"),
        ],
        [
            ("Cost", "1,7e308"),
            ("Open", "yes"),
            ("Due", "9999-12-31 00:00:00"),
            ("Fixed", " "),
        ],
    ]
    items_df = make_dataframe(
        spark,
        LIST_ITEMS_SCHEMA,
        list_name="A",
        item_id=[1, 2, 3],
        field_values=[*values, []],
    )
    items_df.write.parquet(f"{tmp_path}/list_items.parquet")
    typed_fields.write.parquet(f"{tmp_path}/list_fields.parquet")
    expected = [
        (1, "Cost", "number", 1501.5, None, None, "1501,5"),
        (1, "Open", "boolean", None, True, None, "1"),
        (
            1,
            "Due",
            "time",
            None,
            None,
            datetime(2024, 3, 10, 2, 30),
            "2024-03-10T02:30:00Z",
        ),
        (1, "Fixed", "number", 2.0, None, None, "2,0"),
        (2, "Cost", "number", 1.7e308, None, None, "1,7e308"),
        (2, "Open", "boolean", None, None, None, "yes"),
        (2, "Due", "time", None, None, datetime(9999, 12, 31), "9999-12-31 00:00:00"),
    ]
    assert_rows_equal(
        changes.list_write_back(spark, str(tmp_path), work_dir).drop("list_name"),
        expected,
    )
    stored_df = (
        warehouse.table("list_items").read().select("item_id", field_value("Units"))
    )
    assert_rows_equal(stored_df, [(1, "4"), (2, None), (3, None)])
    assert collect_log_events(warehouse)[1:3] == [
        ("WriteBack", 1, 1),
        ("WriteBack", 2, 1),
    ]


def test_list_view_load_creates_typed_table_with_display_names(
    spark, warehouse, work_dir, fields
):
    display_name = expr(
        "CASE field_name WHEN 'Cost' THEN 'id' WHEN 'Title' THEN 'No. 1' ELSE 'Place' END"
    )
    warehouse.table("list_fields").append(
        fields.withColumns({"display_name": display_name, "view_no": lit(1)})
    )
    values = [
        ("Cost", "1.234,5"),
        ("Site", "1;#x;#2;#y"),
        ("Tags", ";#a;#"),
        ("FileRef", "1;#A/deep/x"),
    ]
    items_df = make_dataframe(
        spark,
        LIST_ITEMS_SCHEMA,
        list_name="A",
        item_id=[1, 2, 3],
        field_values=[values, None, [("Cost", "x")]],
    )
    warehouse.table("list_items").append(items_df)
    result_df = reading.list_view_load(spark, "unused", work_dir, "A")
    assert result_df.columns == ["ID", "id_", "Place (Site)", "Place (Tags)", "No. 1"]
    assert_rows_equal(result_df, [(1, 1234.5, "x\ny", "a", ""), (2, None, "", "", "")])
    assert_rows_equal(
        warehouse.rejects().select("reason", "error_column"), [("conversion", "id_")]
    )


@pytest.mark.usefixtures("large_scale")
def test_list_target_updates_and_deletes_by_id_and_records_rejects(
    spark, warehouse, fields
):
    warehouse.table("list_fields").append(fields)
    items_table = warehouse.table("list_items")
    items_table.append(
        make_dataframe(
            spark,
            LIST_ITEMS_SCHEMA,
            list_name="A",
            item_id=[1, 2],
            field_values=[[("Title", "old")], None],
        )
    )
    upserts_sql = "VALUES ('1', NULL, '2'), ('2', 'b', 'x'), ('9', 'c', ''), (NULL, 'd', NULL), ('?', 'e', '')"
    run = lw.run_tasks(
        warehouse,
        "P",
        lw.Flow(
            "Up",
            lw.QuerySource(f"{upserts_sql} AS v(ID, Title, Cost)"),
            lw.ListTarget("A"),
        ),
        lw.Flow(
            "Out",
            lw.QuerySource("VALUES (2), (2), (8), (NULL) AS v(ID)"),
            lw.ListTarget("A", deletes=True),
        ),
    )
    stored_df = items_table.read().select("item_id", inline_outer("field_values"))
    assert_rows_equal(
        stored_df, [(1, "Title", "old"), (1, "Cost", "2"), (3, "Title", "d")]
    )
    expected_rejects = [
        ("Up", "conversion"),
        ("Up", "invalid_number"),
        ("Up", "item_missing"),
        ("Out", "item_missing"),
    ]
    assert_rows_equal(warehouse.rejects().select("task", "reason"), expected_rejects)
    assert [(task.source_rows, task.loaded_rows) for task in run.tasks] == [
        (5, 2),
        (2, 1),
    ]
    with pytest.raises(lw.SchemaError, match="item_id"):
        lw.run_tasks(
            warehouse,
            "P",
            lw.Flow(
                "Out", lw.QuerySource("SELECT 1 AS n"), lw.ListTarget("A", deletes=True)
            ),
        )


def test_rename_fields_rejects_duplicate_target_field(spark):
    items_df = make_dataframe(
        spark, LIST_ITEMS_SCHEMA, field_values=[[("Name", "a"), ("Title", "b")]]
    )
    swapped_df = rename_fields(items_df, {"Name": "Title", "Title": "Name"})
    assert_rows_equal(
        swapped_df.select(inline("field_values")), [("Title", "a"), ("Name", "b")]
    )
    with pytest.raises(PySparkException, match="would write field: Title"):
        rename_fields(items_df, {"Name": "Title"}).collect()


def test_upload_documents_is_idempotent(
    spark, small_data, tmp_path, warehouse, work_dir
):
    for name, content, mtime in [
        ("a/same", b"new", 2),
        ("b/same", b"old", 1),
        ("a/Same", b"", 1),
    ]:
        path = tmp_path / "docs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (mtime, mtime))
    for _ in range(2):
        outcomes_df = changes.upload_documents(
            spark, small_data, str(tmp_path), work_dir
        )
    assert_rows_equal(
        outcomes_df.filter("outcome <> 'created'").select("file_path", "outcome"),
        [("docs/b/same", "superseded")],
    )
    documents_df = (
        warehouse.table("documents").read().select("library_path", "file_bytes")
    )
    assert_rows_equal(
        documents_df, [("Documents/same", b"new"), ("Documents/Same", b"")]
    )


def test_upload_selects_latest_delivery_with_microsecond_precision(
    spark, small_data, tmp_path
):
    delivery_times = {
        "docs/a/same": datetime(2020, 1, 1, microsecond=2),
        "docs/b/same": datetime(2020, 1, 1, microsecond=1),
    }
    drop_dir = write_files(tmp_path, dict.fromkeys(delivery_times, b""))
    deliveries_df = spark.createDataFrame(
        delivery_times.items(), "file_path string, modified_at timestamp_ntz"
    )
    outcomes_df = changes.upload_documents(
        spark, small_data, drop_dir, deliveries=deliveries_df
    )
    assert_rows_equal(
        outcomes_df.select("file_path", "outcome"),
        [("docs/a/same", "created"), ("docs/b/same", "superseded")],
    )


def test_loads_thousands_of_sparse_properties_as_columns(spark, warehouse):
    payload_template = "<entry><content><m:properties><d:P%1$d>%1$d</d:P%1$d></m:properties></content></entry>"
    keys_df = spark.range(0, 5000, 1, 1).selectExpr(
        "'t' AS store_table", "'p' AS partition_key", "string(id) AS row_key"
    )
    warehouse.table("entities").append(
        keys_df.withColumn(
            "payload", format_string(payload_template, expr("int(row_key)"))
        )
    )
    lw.run_tasks(
        warehouse,
        "P",
        lw.Flow(
            "F", lw.EntitySource("t"), lw.TableTarget("wide", takes_source_schema=True)
        ),
    )
    wide_df = warehouse.table("wide").read()
    assert len(wide_df.columns) == 5002
    assert_rows_equal(wide_df.select("row_key", "P4999").dropna(), [("4999", "4999")])


def test_pivot_resolves_name_collisions_and_keeps_mixed_types_as_strings(spark):
    property_fragments = [
        '<d:N m:type="Edm.Int64">1</d:N><d:Mixed m:type="Edm.Int32">1</d:Mixed>',
        '<d:n m:type="Edm.Boolean">1</d:n><d:Mixed>x</d:Mixed><d:row_key>own</d:row_key><d:a.b m:null="true"/>',
    ]
    payloads = [
        f"<entry><content><m:properties>{fragment}</m:properties></content></entry>"
        for fragment in property_fragments
    ]
    entities_df = make_dataframe(
        spark,
        ENTITY_PAYLOADS_SCHEMA,
        store_table="t",
        row_key=["1", "2"],
        payload=payloads,
    )
    wide_df = pivot_entities(decode_entities(entities_df)).select(
        "row_key", "Mixed", "N", "n_", "row_key_", "`a.b`"
    )
    assert_rows_equal(
        wide_df, [("1", "1", 1, None, None, None), ("2", "x", None, True, "own", None)]
    )

"""Tests for partitioned and bucketed tables: adoption, updates, compaction and partition pruning."""

import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, count_distinct, lit

import loadwright as lw
from loadwright import Flow, FrameSource, Layout, Run, TableTarget, run_tasks
from loadwright.control_tables import (
    ENTITY_LAYOUT,
    FEED_LINES_SCHEMA,
    LIST_CHANGES_SCHEMA,
    LIST_FIELDS_SCHEMA,
    LIST_ITEMS_SCHEMA,
    LIST_LAYOUT,
)
from loadwright.jobs.catalog import discover_jobs
from loadwright.jobs.inputs import LEDGER_LAYOUT, SCHEMAS, InputTables
from loadwright.jobs.tables.statements import maintain_territories
from loadwright.plans import merges
from loadwright.storage.probes import bucketed_scan
from loadwright.storage.table import Table
from tests.helpers import (
    assert_rows_equal,
    collect_log_events,
    get_scanned_folders,
    make_dataframe,
    get_physical_plan,
    write_files,
)

JOBS = discover_jobs()
PARTITIONED_BY = {
    "ledger_entries": ["is_final", "currency"],
    "list_items": ["list_name"],
    "run_requests": ["request_status"],
    "run_log": ["status_id"],
    "entity_payloads": ["store_table"],
}
MUTATING_JOBS = """
    append_load_with_identity archive_run_log delete_matching_rows guarded_request_append ledger_compaction
    library_remove_files list_add_folders list_delete_by_id list_upsert replace_documents_by_key staged_warehouse_load
    stop_requested_runs stream_list_updates variable_driven_update
""".split()


@pytest.fixture(scope="module")
def shapes(spark, small_data, tmp_path_factory):
    """Create unpartitioned and partitioned copies of the single-file sample tables."""
    root = tmp_path_factory.mktemp("shapes")
    for layout in ("flat", "partitioned"):
        (root / layout).mkdir()
        for path in Path(small_data).glob("*.parquet"):
            if partition_cols := PARTITIONED_BY.get(path.stem):
                df = InputTables(spark, small_data).read(path.stem).repartition(2)
                df.write.parquet(
                    str(root / layout / path.name),
                    partitionBy=None if layout == "flat" else partition_cols,
                )
            else:
                (root / layout / path.name).symlink_to(path)
    return root


@pytest.fixture
def long_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    "folders", [["", "area=1"], ["", "2024"], ["2024/01", "2024/02"]]
)
def test_adoption_rejects_partially_readable_directory_layout(
    spark, warehouse, tmp_path, folders
):
    for folder in folders:
        spark.range(1).write.parquet(str(tmp_path / "found" / folder))
    with pytest.raises(lw.LoadError, match="neither flat nor partitioned"):
        warehouse.table("t").ensure(
            "id bigint, area int", adopt=str(tmp_path / "found")
        )
    assert not warehouse.table("t").exists()


@pytest.mark.parametrize("partition_by", [None, "area"])
def test_adoption_ignores_temporary_and_hidden_files(
    spark, warehouse, tmp_path, partition_by
):
    spark.sql("SELECT 1 AS id, 2 AS area").write.parquet(
        str(tmp_path / "found"), partitionBy=partition_by
    )
    source_dir = write_files(
        tmp_path / "found",
        {"_temporary/0/part-0.parquet": b"unfinished", ".part-1.parquet": b"draft"},
    )
    assert_rows_equal(warehouse.table("t").ensure(adopt=source_dir).read(), [(1, 2)])


def test_compaction_rewrites_only_fragmented_partitions(spark, warehouse):
    table = warehouse.table("t").ensure("id int, area int", layout=Layout(["area"]))
    for areas in ([1, 2, 3, None], [1, 2, None], [1, None]):
        table.append(make_dataframe(spark, table.schema, id=7, area=areas))
    expected_rows = table.read().collect()
    folders_before = get_scanned_folders(table.read())
    lw.compact_table(table, least_folders=3)
    folders_after = get_scanned_folders(table.read())
    assert sorted(Path(folder).name for folder in folders_after & folders_before) == [
        "area=2",
        "area=2",
        "area=3",
    ]
    assert len(folders_after) == len(table.read().inputFiles()) == 5
    assert_rows_equal(table.read(), expected_rows)


def test_unpartitioned_table_compaction_is_idempotent(spark, warehouse):
    table = warehouse.table("t")
    for _ in range(2):
        table.append(spark.range(2))
    lw.compact_table(table)
    [part] = table.parts
    lw.compact_table(table)
    assert table.parts == [part]
    assert_rows_equal(table.read(), [(0,), (1,)] * 2)


def test_rewrite_rejects_matches_outside_table_parts(spark, warehouse):
    table = warehouse.table("t").ensure(
        "id bigint", layout=Layout(computed={"parity": "id % 2"})
    )
    table.append(spark.range(4))
    with pytest.raises(lw.LoadError, match="elsewhere is no part"):
        table.rewrite(
            lambda df: df.limit(0),
            lambda df: df.withColumn("_folder", lit("file:/elsewhere")),
        )
    assert table.read().count() == 4


def test_string_partition_values_round_trip_and_empty_string_is_rejected(
    spark, warehouse
):
    partition_values = ["007", "a/b=c", "é %20+:", " ", None]
    table = warehouse.table("t").ensure("name string, id int", layout=Layout(["name"]))
    table.append(make_dataframe(spark, table.schema, name=partition_values, id=1))
    lw.update_rows(table, {"id": lit(2)}, col("name") != " ")
    assert_rows_equal(table.read(), zip(partition_values, [2, 2, 2, 1, 1]))
    with pytest.raises(PySparkException, match="would read back as null"):
        table.append(make_dataframe(spark, table.schema, name=""))


def test_partition_column_constraints_are_enforced(spark, warehouse):
    schema = lw.schema.as_schema("id int").add(lw.column("area", "unsigned tinyint"))
    table = warehouse.table("t").ensure(schema, layout=Layout(["area"]))
    table.append(make_dataframe(spark, schema, area=[1, 2]))
    with pytest.raises(PySparkException, match="area cannot hold 256"):
        lw.update_rows(table, {"area": lit(256)}, col("area") == 2)


def test_territories_are_merged_and_purged(spark, warehouse, work_dir, tmp_path):
    before_cutoff = datetime(2023, 3, 31, 23, 59)
    cutoff = datetime(2023, 4, 1)
    entries = {
        "entry_key": [*range(5)],
        "territory": [None, 128, 127, 12, 5],
        "posted_at": [None, cutoff, cutoff, cutoff, before_cutoff],
    }
    make_dataframe(spark, SCHEMAS["ledger_entries"], **entries).write.parquet(
        f"{tmp_path}/ledger", partitionBy="territory"
    )
    lines = {
        "line_no": [1, 2, 3],
        "raw_line": ["header", "D,,200" + "," * 8, "D,,256" + "," * 8],
    }
    make_dataframe(spark, FEED_LINES_SCHEMA, file_name="f", **lines).write.parquet(
        f"{tmp_path}/feed_lines.parquet"
    )
    ledger_df = maintain_territories(
        spark, str(tmp_path), f"{tmp_path}/ledger", work_dir
    )
    expected = [(0, 99, None), (1, 99, None), (2, 127, None), (None, 99, "XXX")]
    assert_rows_equal(ledger_df.select("entry_key", "territory", "currency"), expected)
    assert {Path(folder).name for folder in get_scanned_folders(ledger_df)} == {
        "territory=99",
        "territory=127",
    }
    assert collect_log_events(warehouse)[2:-1:2] == [
        ("Append", 4, 1),
        ("Merge", 2, 0),
        ("Purge", 2, 0),
    ]


def test_period_filter_prunes_partitions(spark, small_data, warehouse, long_plans):
    ledger = warehouse.table("ledger").ensure(
        SCHEMAS["ledger_entries"], layout=LEDGER_LAYOUT
    )
    ledger.append(InputTables(spark, small_data).read("ledger_entries"))
    month_df = warehouse.query(
        "SELECT doc_no FROM ledger WHERE period = @[Period]", {"Period": 202406}
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*period#\d+ = 202406", get_physical_plan(month_df)
    )
    assert [Path(folder).name for folder in get_scanned_folders(month_df)] == [
        "period=202406"
    ]
    assert len(get_scanned_folders(ledger.read())) > 20


def test_parallel_write_produces_one_file_per_partition(spark, warehouse):
    table = warehouse.table("t").ensure("id int, period int", layout=Layout(["period"]))
    df = spark.range(0, 3200, 1, 16).selectExpr(
        "if(id = 7, 'bad', string(id)) AS id", "id % 25 AS period"
    )
    run_tasks(warehouse, "P", Flow("F", FrameSource(df), TableTarget("t")))
    assert (
        len(table.read().inputFiles()),
        table.read().count(),
        warehouse.rejects().count(),
    ) == (25, 3199, 1)


def load_entity_ids(warehouse, store_table, ids_df):
    df = ids_df.selectExpr(
        "'grid ' || id % 40 AS grid", "string(id) AS meter", "id AS reading"
    )
    return (
        run_tasks(
            warehouse, "P", Flow("F", FrameSource(df), lw.EntityTarget(store_table))
        )
        .tasks[0]
        .loaded_rows
    )


def test_entity_partition_read_scans_one_folder_of_sorted_files(
    spark, warehouse, long_plans
):
    for store_table in ("meters", "profiles"):
        load_entity_ids(warehouse, store_table, spark.range(400))
    with Run(warehouse, "P") as run:
        grid_df = lw.EntitySource("meters", "grid 7").read(
            run, lw.schema.as_schema("reading bigint")
        )
    assert_rows_equal(grid_df.select("reading"), zip(range(7, 400, 40)))
    assert re.search(
        r"PartitionFilters: \[[^]]*_table_group[^]]*_key_group",
        get_physical_plan(grid_df),
    )
    assert "EqualTo(partition_key,grid 7)" in get_physical_plan(grid_df)
    [folder] = get_scanned_folders(grid_df)
    assert (
        len(get_scanned_folders(warehouse.table("entities").read()))
        == 2 * ENTITY_LAYOUT.groups
    )
    for file in Path(folder.removeprefix("file:")).glob("*.parquet"):
        keys = [
            (row["partition_key"], row["row_key"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert keys == sorted(keys)


def test_row_key_range_scan_reads_one_folder_after_compaction(
    spark, warehouse, long_plans
):
    for ids_df in (spark.range(100, 300), spark.range(300, 500)):
        load_entity_ids(warehouse, "meters", ids_df)
    lw.compact_table(warehouse.table("entities"))
    source = lw.EntitySource(
        "@[Table]", "grid @[Grid]", from_row="247", before_row="@[End]"
    )
    with Run(
        warehouse, "P", variables={"Table": "meters", "Grid": 7, "End": 367}
    ) as run:
        result_df = source.read(run, lw.schema.as_schema("reading bigint"))
    assert (
        "GreaterThanOrEqual(row_key,247), LessThan(row_key,367)"
        in get_physical_plan(result_df)
    )
    assert len(get_scanned_folders(result_df)) == 1
    assert_rows_equal(result_df.select("reading"), [(247,), (287,), (327,)])
    assert load_entity_ids(warehouse, "meters", spark.range(99, 501)) == 2


def test_bucketed_scan_registers_only_partitions_matching_lookup_keys(spark, warehouse):
    load_entity_ids(warehouse, "meters", spark.range(400))
    for store_table, partition_count, row_count in [
        ("meters", 1, 10),
        ("absent", 0, 0),
    ]:
        keys_df = spark.sql(
            "SELECT ? AS store_table, 'grid 7' AS partition_key", [store_table]
        )
        with bucketed_scan(warehouse.table("entities"), keys_df) as scan_df:
            [table_name] = (
                table.name for table in spark.catalog.listTables(pattern="loadwright_*")
            )
            assert spark.sql(f"SHOW PARTITIONS {table_name}").count() == partition_count
            assert scan_df.filter("partition_key = 'grid 7'").count() == row_count


@pytest.mark.usefixtures("large_scale", "long_plans")
def test_entity_insert_does_not_shuffle_target_table(spark, warehouse, monkeypatch):
    assert load_entity_ids(warehouse, "meters", spark.range(300)) == 300
    assert load_entity_ids(warehouse, "meters", spark.range(200, 400)) == 100
    lw.delete_rows(warehouse.table("entities"), col("row_key") == "47")
    plans, original_stage = [], Table.stage

    def stage_spy(table, change, df):
        plans.append((get_physical_plan(df), get_scanned_folders(df)))
        return original_stage(table, change, df)

    monkeypatch.setattr(Table, "stage", stage_spy)
    assert (
        load_entity_ids(
            lw.Warehouse(spark, warehouse.root), "meters", spark.range(7, 500, 40)
        )
        == 4
    )
    [(plan, folders)] = plans
    target_plan = "\n".join(
        line
        for line in plan.partition("LeftAnti")[2].splitlines()
        if line.strip()[:1] == "+"
    )
    assert (
        "Bucketed: true" in target_plan
        and "Exchange" not in target_plan
        and "properties" not in target_plan
    )
    assert len({Path(folder).name for folder in folders if "/entities/" in folder}) == 1
    assert warehouse.table("entities").read().agg(
        count("*"), count_distinct("row_key")
    ).first() == (403, 403)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("loadwright_")
    ]


@pytest.mark.usefixtures("large_scale")
def test_entity_insert_skips_existing_keys_after_rebucketing(
    spark, warehouse, monkeypatch
):
    load_entity_ids(warehouse, "meters", spark.range(100))
    with monkeypatch.context() as patch:
        patch.setattr("loadwright.storage.layout.GROUP_BYTES", 200)
        assert load_entity_ids(warehouse, "meters", spark.range(101)) == 1
    assert warehouse.table("entities").layout.groups == 16
    assert load_entity_ids(warehouse, "meters", spark.range(103)) == 2


@pytest.mark.usefixtures("large_scale")
def test_item_upsert_rewrite_size_stays_bounded_as_table_grows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("loadwright.storage.layout.GROUP_BYTES", 100_000)
    items = warehouse.table("list_items").ensure(LIST_ITEMS_SCHEMA, layout=LIST_LAYOUT)
    fields_df = make_dataframe(
        spark,
        LIST_FIELDS_SCHEMA,
        list_name="0",
        field_name="Title",
        field_type="Text",
        culture="en-US",
    )
    changes = {
        "change_kind": "modify",
        "list_name": "0",
        "item_id": [3, None],
        "field_values": [[("Title", "new")]] * 2,
    }
    title_expr = "array(named_struct('name', 'Title', 'value', sha2(string(id), 256))) AS field_values"
    group_counts = []
    for start, end in [(0, 1000), (1000, 20_000)]:
        items.append(
            spark.range(start, end).selectExpr(
                "string(id DIV 50) AS list_name", "id % 50 AS item_id", title_expr
            )
        )
        folders_before = get_scanned_folders(items.read())
        with Run(warehouse, "P") as run, run.task("T") as task:
            merges.upsert_items(
                task,
                items,
                make_dataframe(spark, LIST_CHANGES_SCHEMA, change_id=[1, 2], **changes),
                fields_df,
            )
        [rewritten_folder] = get_scanned_folders(items.read()) - folders_before
        assert items.read([rewritten_folder]).count() < 2500
        group_counts.append(items.layout.groups)
    assert group_counts == [1, 16]
    assert_rows_equal(
        items.read().filter("field_values[0].value = 'new'").select("item_id"),
        [(3,), (50,), (51,)],
    )
    assert items.read().count() == 20_002


def test_runs_and_replays_write_into_partitioned_tables(spark, warehouse, shapes):
    log_table = InputTables(spark, str(shapes / "partitioned")).adopt(
        warehouse, "run_log"
    )
    schema = lw.schema.as_schema("area int").add(lw.column("code", "string", width=1))
    table = warehouse.table("t").ensure(schema, layout=Layout(["area"]))
    initial_log_count = log_table.read().count()
    records_df = make_dataframe(
        spark,
        FEED_LINES_SCHEMA,
        file_name="f",
        line_no=[1, 2, 3],
        raw_line=["1,a", "2,bb", "x,c"],
    )
    with Run(warehouse, "P") as run:
        Flow("Load", lw.RecordSource(records_df), TableTarget("t")).execute(run)
        table.alter(lw.schema.as_schema("area int, code string"))
        with run.task("Replay") as task:
            lw.replay_rejects(task, table, "Load")
    assert_rows_equal(table.read(), [(1, "a"), (2, "bb")])
    assert_rows_equal(warehouse.rejects().select("raw_text"), [("x,c",)])
    assert (
        log_table.read().count() == initial_log_count + 6
        and log_table.layout.partition_by == ["status_id"]
    )

"""Tests for table commits and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from loadwright import (
    Layout,
    LoadError,
    MissingTableError,
    SchemaError,
    Warehouse,
    run_tasks,
)
from loadwright.storage.probes import partition_filter
from loadwright.storage.scratch import materialize, get_scratch_root
from loadwright.storage.table import MOST_WRITES
from tests.helpers import assert_rows_equal, get_scanned_folders


def test_failed_write_rolls_back_without_orphan_files(spark, warehouse):
    table = warehouse.table("t")
    table.append(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).select(expr("if(id = 99, raise_error('late'), id) AS id"))
        )
    assert_rows_equal(
        Warehouse(spark, warehouse.root).table("[T]").read(), [(0,), (1,)]
    )
    assert table.superseded() == []


def test_replace_preserves_reader_snapshot_and_lists_superseded_parts(spark, warehouse):
    table = warehouse.table("t")
    table.append(spark.range(2))
    snapshot_df, old_parts = table.read(), table.parts
    table.replace(snapshot_df.withColumn("id", col("id") + 10))
    assert_rows_equal(snapshot_df, [(0,), (1,)])
    assert_rows_equal(table.read(), [(10,), (11,)])
    assert table.superseded() == old_parts


def test_rewrite_replaces_only_folders_with_matching_rows(spark, warehouse, tmp_path):
    adopted_dir = tmp_path / "first [rows]+é"
    spark.range(100, 103, numPartitions=3).write.parquet(str(adopted_dir))
    original_files = sorted(adopted_dir.iterdir())
    layout = Layout(computed={"ten": "nullif(id DIV 10, 2)"})
    table = warehouse.table("a b%20é").ensure(adopt=str(adopted_dir), layout=layout)
    table.append(spark.range(30, numPartitions=6))
    assert (
        len(
            get_scanned_folders(
                table.scan().filter(partition_filter(table, spark.range(15, 25)))
            )
        )
        == 3
    )
    for delete_predicate, affected_folder_count in [
        ("id IN (15, 100)", 2),
        ("id IN (14, 16, 102)", 2),
        ("id = 29", 1),
        ("id < 0", 0),
    ]:
        folders_before = get_scanned_folders(table.read())
        table.rewrite(
            lambda df: df.filter(f"NOT {delete_predicate}"),
            lambda df: df.filter(delete_predicate),
        )
        assert (
            len(folders_before - get_scanned_folders(table.read()))
            == affected_folder_count
        )
    assert_rows_equal(
        table.read(), [(row_id,) for row_id in [*range(14), *range(17, 29), 101]]
    )
    assert sorted(adopted_dir.iterdir()) == original_files
    assert all(map(table.files.is_folder, table.parts)) and len(table.superseded()) == 3


def test_self_overwrite_compacts_table(spark, warehouse):
    table = warehouse.table("t").ensure(
        "id bigint", layout=Layout(computed={"parity": "id % 2"})
    )
    for start in range(0, 12, 4):
        table.append(spark.range(start, start + 4))
    assert len(table.read().inputFiles()) == 6
    assert table.replace(table.read()) == 12 and len(table.read().inputFiles()) == 2


def test_deferred_changes_commit_atomically(spark, warehouse):
    table = warehouse.table("t").ensure("id bigint")
    concurrent_reader = Warehouse(spark, warehouse.root).table("t")
    with pytest.raises(ZeroDivisionError), table.held_back():
        table.append(spark.range(1)) / 0
    with table.held_back():
        table.append(spark.range(5, 6))
        table.append(table.read())
        assert concurrent_reader.parts == []
    assert_rows_equal(concurrent_reader.read(), [(5,), (5,)])


def test_run_log_part_count_stays_bounded(spark, warehouse):
    for _ in range(40):
        run_tasks(warehouse, "P")
    reopened = Warehouse(spark, warehouse.root)
    assert len(reopened.table("run_log").parts) <= MOST_WRITES
    assert_rows_equal(
        reopened.log().groupBy("queue_id").count(),
        [(queue_id, 2) for queue_id in range(1, 41)],
    )


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(SchemaError, match="id:bigint"):
        warehouse.table("t").ensure("id int").append(spark.range(1))


def test_discard_rejects_unmanaged_folders(warehouse, tmp_path):
    with pytest.raises(KeyError):
        warehouse.files.discard(str(tmp_path))
    assert tmp_path.exists()


def test_concurrent_write_conflict_fails_without_overwriting(spark, warehouse):
    table = warehouse.table("t").ensure("id bigint")
    with pytest.raises(FileExistsError), table.change() as change:
        table.stage(change, spark.range(1))
        Warehouse(spark, warehouse.root).table("t").append(spark.range(5, 6))
    assert_rows_equal(table.read(), [(5,)])


def test_table_names_do_not_allow_path_traversal(warehouse):
    assert Path(warehouse.table("../x").path).parent.name == "tables"
    with pytest.raises(LoadError):
        warehouse.table("..")
    with pytest.raises(MissingTableError):
        warehouse.table("absent").read()


def test_materialize_uses_configured_checkpoint_dir(spark):
    [file, *_] = materialize(spark.range(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(LoadError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)

"""Tests for adopting directories written by other tools, and for layouts that would not round-trip their rows."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, lit

import loadwright as lw
from loadwright import Layout
from loadwright.storage.layout import NULL_PARTITION_VALUE
from tests.helpers import (
    assert_rows_equal,
    get_scanned_folders,
    make_dataframe,
    write_files,
)


def make_parquet_bytes(**columns):
    stream = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), stream)
    return stream.getvalue().to_pybytes()


def test_rewrite_preserves_column_present_only_in_newer_files(warehouse, tmp_path):
    files = {
        "year=2023/a": make_parquet_bytes(id=[1]),
        "year=2024/a": make_parquet_bytes(id=[2], memo=["kept"]),
    }
    table = warehouse.table("t").ensure(adopt=write_files(tmp_path / "found", files))
    lw.update_rows(table, {"id": col("id") + 10}, col("year") == 2024)
    assert_rows_equal(table.read(), [(1, None, 2023), (12, "kept", 2024)])


def test_declared_schema_widens_narrower_column_types(warehouse, tmp_path):
    files = {
        "month=01/a": make_parquet_bytes(id=pa.array([1, 2], pa.int32())),
        "month=02/a": make_parquet_bytes(id=[1 << 40]),
    }
    table = warehouse.table("t").ensure(
        "id bigint, month int", adopt=write_files(tmp_path / "found", files)
    )
    lw.delete_rows(table, col("id") == 1)
    assert_rows_equal(table.read(), [(2, 1), (1 << 40, 2)])


@pytest.mark.parametrize(
    ("names", "kind", "kept"),
    [
        (["1234", "01234"], "string", "01234"),
        (["12", "1E5"], "string", "1E5"),
        ([NULL_PARTITION_VALUE, NULL_PARTITION_VALUE], "string", None),
        ([NULL_PARTITION_VALUE, "-7"], "int", -7),
        (["2024-01-31", "2024-02-29"], "date", date(2024, 2, 29)),
        (
            ["2024-01-01 00%3A00%3A00", "2024-03-10 02%3A30%3A00"],
            "timestamp_ntz",
            datetime(2024, 3, 10, 2, 30),
        ),
    ],
)
def test_inferred_partition_type_round_trips_values(
    warehouse, tmp_path, names, kind, kept
):
    files = {
        f"code={name}/{index}": make_parquet_bytes(id=[index])
        for index, name in enumerate(names)
    }
    table = warehouse.table("t").ensure(adopt=write_files(tmp_path / "found", files))
    assert table.read().dtypes == [("id", "bigint"), ("code", kind)]
    lw.update_rows(table, {"id": lit(5)}, col("id") == 1)
    assert_rows_equal(table.read().filter("id > 0"), [(5, kept)])


def test_partition_rewrite_includes_non_partition_subdirectories(warehouse, tmp_path):
    files = {
        f"area={area}/batch_{batch}/a": make_parquet_bytes(id=[10 * area + batch])
        for area in (1, 2)
        for batch in (1, 2)
    }
    table = warehouse.table("t").ensure(
        adopt=(adopted_dir := write_files(tmp_path / "found", files))
    )
    lw.delete_rows(table, col("id") == 11)
    assert_rows_equal(table.read(), [(12, 1), (21, 2), (22, 2)])
    assert {
        Path(folder).parent.name
        for folder in get_scanned_folders(table.read())
        if adopted_dir in folder
    } == {"area=2"}


def test_data_files_outside_partitions_are_detected_by_content(warehouse, tmp_path):
    adopted_dir = write_files(
        tmp_path / "found",
        {"area=1/000000_0": make_parquet_bytes(id=[1]), "part-list.txt": b"area=1"},
    )
    assert_rows_equal(
        warehouse.table("t").ensure("id bigint, area int", adopt=adopted_dir).read(),
        [(1, 1)],
    )
    write_files(tmp_path / "found", {"000000_0": make_parquet_bytes(id=[2])})
    with pytest.raises(lw.LoadError, match="neither flat nor partitioned"):
        warehouse.table("u").ensure(adopt=adopted_dir)


def test_uncommitted_streaming_files_are_ignored(spark, warehouse, tmp_path):
    source_dir = write_files(
        tmp_path / "source", {"a": make_parquet_bytes(id=[1, 2], area=[1, 2])}
    )
    writer = (
        spark.readStream.schema("id bigint, area bigint")
        .parquet(source_dir)
        .writeStream.trigger(availableNow=True)
    )
    writer.start(
        f"{tmp_path}/found",
        partitionBy="area",
        checkpointLocation=f"{tmp_path}/offsets",
    ).awaitTermination()
    adopted_dir = write_files(
        tmp_path / "found",
        {"area=2/part-abandoned.parquet": make_parquet_bytes(id=[2])},
    )
    table = warehouse.table("t").ensure(adopt=adopted_dir)
    lw.delete_rows(table, col("id") == 1)
    assert_rows_equal(table.read(), [(2, 2)])


@pytest.mark.parametrize(
    ("layout", "problem"),
    [
        (Layout(["typo"]), "no column: typo"),
        (Layout(sort_by=["typo"]), "no column: typo"),
        (Layout(["seal"]), "hold the binary seal"),
        (Layout(["seen_at"]), "hold the timestamp seen_at"),
        (Layout(computed={"ID": "id % 2"}), "two columns named ID"),
        (Layout(computed={"parity": "typo % 2"}), "typo"),
    ],
)
def test_invalid_layout_prevents_table_creation(warehouse, layout, problem):
    with pytest.raises((lw.SchemaError, AnalysisException), match=problem):
        warehouse.table("t").ensure(
            "id bigint, seal binary, seen_at timestamp", layout=layout
        )
    assert not warehouse.table("t").exists()


def test_value_equal_to_null_partition_marker_is_rejected(spark, warehouse):
    table = warehouse.table("t").ensure("name string, id int", layout=Layout(["name"]))
    with pytest.raises(PySparkException, match="would read back as null"):
        table.append(make_dataframe(spark, table.schema, name=NULL_PARTITION_VALUE))


def test_timestamp_key_matches_across_session_time_zones(spark, warehouse, settings):
    df = spark.sql(
        "VALUES (1, TIMESTAMP '2024-01-01 02:00:00Z'), (2, TIMESTAMP '2022-06-01') AS v(id, seen_at)"
    )
    table = warehouse.table("t").ensure(
        df.schema, layout=Layout(computed={"seen_year": "year(seen_at)"})
    )
    table.append(df)
    settings({"spark.sql.session.timeZone": "UTC"})
    lw.delete_keys(table, df.filter("id = 1"), ["seen_at"])
    assert_rows_equal(table.read().select("id"), [(2,)])


def test_key_and_partition_column_names_may_contain_dots(spark, warehouse):
    df = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, "b")], "`doc.no` bigint, `sales.area` string"
    )
    table = warehouse.table("t").ensure(df.schema, layout=Layout(["sales.area"]))
    table.append(df)
    lw.delete_keys(table, df.filter("`doc.no` = 1"), ["doc.no", "sales.area"])
    assert_rows_equal(table.read(), [(2, "a"), (3, "b")])


def test_partition_rewrite_fails_instead_of_skipping_corrupt_file(
    warehouse, tmp_path, settings
):
    settings({"spark.sql.files.ignoreCorruptFiles": "true"})
    # The second file is deliberately truncated.
    files = {
        "area=1/whole": make_parquet_bytes(id=[1, 2]),
        "area=1/torn": make_parquet_bytes(id=[3])[:-9],
    }
    table = warehouse.table("t").ensure(
        "id bigint, area int", adopt=write_files(tmp_path / "found", files)
    )
    parts_before = table.parts
    with pytest.raises((PySparkException, Py4JJavaError), match="area=1/torn"):
        lw.delete_rows(table, col("id") == 1)
    assert table.parts == parts_before

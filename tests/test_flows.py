"""Tests for loading warehouse tables: load modes, column matching, rejects, identity and logging."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import loadwright as lw
from loadwright import (
    REPLACE,
    Flow,
    FrameSource,
    LoadRules,
    TableTarget,
    column,
    run_tasks,
)
from loadwright.control_tables import FEED_LINES_SCHEMA
from loadwright.jobs.files import feeds, folders
from loadwright.operators.conform import conform
from loadwright.operators.mapping import map_by_target
from loadwright.operators.rejects import split_rejects
from loadwright.sinks.delimited import REJECT_FILE_DIALECT
from tests import models
from tests.helpers import (
    assert_rows_equal,
    collect_log_events,
    get_scanned_folders,
    make_dataframe,
    collect_rows,
)

EXISTING_ROWS = [(1, "a"), (2, "b"), (None, "c")]


@pytest.fixture
def table(spark, warehouse):
    target = warehouse.table("t").ensure(
        StructType([column("id", "int"), column("code", "string", width=2)])
    )
    target.append(spark.createDataFrame(EXISTING_ROWS, target.schema))
    return target


def load(warehouse, sql, rules=lw.APPEND, target=TableTarget("t"), **variables):
    return run_tasks(
        warehouse,
        "P",
        Flow("F", lw.QuerySource(sql), target, rules),
        variables=variables,
    )


@pytest.mark.parametrize(
    ("rules", "kept"),
    [
        (LoadRules("none"), EXISTING_ROWS),
        (LoadRules("TRUNCATE", "id = 1"), []),
        (LoadRules("Delete", " "), []),
        (LoadRules("delete", "id >= @[From]"), [(1, "a"), (None, "c")]),
    ],
)
def test_load_modes(warehouse, table, rules, kept):
    load(warehouse, "SELECT 'z' AS code, 0 AS id", rules, From=2)
    assert_rows_equal(table.read(), [*kept, (0, "z")])
    delete_events = (
        [] if rules.appends else [(f"F_{rules.mode}", 1, 0), (f"F_{rules.mode}", 2, 0)]
    )
    run_start = ("P_PackageExecution", 1, 0)
    run_end = ("P_PackageExecution", 2, 0)
    assert collect_log_events(warehouse) == [
        run_start,
        ("F", 1, 1),
        *delete_events,
        ("F", 2, 1),
        run_end,
    ]


def test_unknown_load_mode_is_rejected():
    with pytest.raises(lw.LoadError, match="Merge"):
        LoadRules("Merge")


def test_replace_with_empty_source_empties_table_and_preserves_schema(warehouse, table):
    schema = table.schema
    load(warehouse, "SELECT * FROM t WHERE id > 9", REPLACE)
    assert (table.read().collect(), table.read().schema) == ([], schema)


@pytest.mark.parametrize(
    ("sql", "rules", "error", "message"),
    [
        ("SELECT 1 AS ID", REPLACE, lw.SchemaError, "source column: ID"),
        (
            "SELECT int(raise_error('broken')) AS id FROM t",
            REPLACE,
            PySparkException,
            "broken",
        ),
        (
            "SELECT 1 AS id",
            LoadRules("Delete", "no_such_column"),
            PySparkException,
            "no_such_column",
        ),
        (
            "VALUES ('1'), ('x') AS v(id)",
            LoadRules("Truncate", abort_on_rejects=True),
            lw.RejectedRowsError,
            "1 of 2",
        ),
    ],
)
def test_failed_load_is_logged_and_leaves_target_unchanged(
    warehouse, table, sql, rules, error, message
):
    with pytest.raises(error, match=message):
        load(warehouse, sql, rules)
    assert_rows_equal(table.read(), EXISTING_ROWS)
    *_, task_end, run_end = collect_log_events(warehouse, "status_id", "description")
    assert (task_end[0], run_end[0]) == (4, 4) and message in task_end[1]
    assert warehouse.rejects().count() == rules.abort_on_rejects


def test_task_retries_do_not_duplicate_rows_or_counts(spark, warehouse, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = spark.range(900).selectExpr("int(id)", "repeat('x', int(id % 3) + 1) AS code")
    run_tasks(
        warehouse,
        "P",
        Flow(
            "F",
            FrameSource(df.mapInArrow(fail_first_attempt, df.schema)),
            TableTarget("t"),
        ),
    )
    assert collect_log_events(warehouse)[1:3] == [("F", 1, 900), ("F", 4, 600)]
    assert (table.read().count(), warehouse.rejects().count()) == (
        600 + len(EXISTING_ROWS),
        300,
    )


def test_file_rejects_record_location_raw_text_and_first_reason(warehouse, tmp_path):
    fields = [
        column("id", "unsigned tinyint"),
        column("code", "nvarchar", width=2, default="--"),
    ]
    target = warehouse.table("t").ensure(
        StructType([*fields, column("FileName", "string")])
    )
    # Synthetic input covering each kind of valid and invalid line.
    lines = [
        "id,code",
        "255,📦📦",
        " 7 ,",
        "256,ab",
        "1,abc",
        "x,abc",
        "1",
        "1,a,b",
        '1,"a',
        '1,""""',
    ]
    (tmp_path / "in_7.csv").write_bytes("\r\n".join(lines).encode())
    source = lw.FileSource(str(tmp_path), "in_@[N].csv")
    run = run_tasks(
        warehouse, "P", Flow("F", source, TableTarget("t")), variables={"N": 7}
    )
    assert_rows_equal(
        target.read(),
        [(255, "📦📦", "in_7.csv"), (7, "--", "in_7.csv"), (1, '"', "in_7.csv")],
    )
    reasons = [
        ("conversion", "id", 1),
        ("width", "code", 1),
        ("conversion", "id", 2),
        *[("shape", None, 1)] * 3,
    ]
    expected = [
        (1, "F", "in_7.csv", line_no, lines[line_no - 1], *reason)
        for line_no, reason in enumerate(reasons, start=4)
    ]
    assert_rows_equal(warehouse.rejects(), expected)
    assert run.status is lw.Status.FAILED and collect_log_events(warehouse)[1:3] == [
        ("F", 1, 9),
        ("F", 4, 3),
    ]


def test_file_load_requires_existing_target_table(warehouse, tmp_path):
    with pytest.raises(lw.MissingTableError):
        run_tasks(
            warehouse,
            "P",
            Flow("F", lw.FileSource(str(tmp_path)), TableTarget("absent")),
        )


def test_partition_reload_does_not_rewrite_other_partitions(warehouse):
    table = warehouse.table("t").ensure(
        "period int, id int", layout=lw.Layout(["period"])
    )
    load(warehouse, "VALUES (1, '1'), (2, '2'), (NULL, '3'), (2, 'x') AS v(period, id)")
    other_partitions = {
        folder
        for folder in get_scanned_folders(table.read())
        if not folder.endswith("=2")
    }
    load(warehouse, "SELECT 1 AS period, 4 AS id", LoadRules("Delete", "period = 2"))
    assert_rows_equal(table.read(), [(1, 1), (None, 3), (1, 4)])
    assert len(other_partitions) == 2 and other_partitions < get_scanned_folders(
        table.read()
    )
    assert_rows_equal(
        warehouse.rejects().select("raw_text"), [('{"period":2,"id":"x"}',)]
    )


def test_schema_errors_name_missing_columns(spark, warehouse, table):
    with pytest.raises(lw.SchemaError, match="target column: code"):
        map_by_target(spark.range(1), table.schema)
    flow = Flow(
        "F",
        FrameSource(spark.range(1)),
        TableTarget("t"),
        mappings=[lw.Mapping("gone", "id", "int")],
    )
    with pytest.raises(lw.SchemaError, match="mapped column: gone"):
        run_tasks(warehouse, "P", flow)


def test_decimals_are_rounded_before_range_check(spark):
    df = spark.sql("VALUES (9999.994), (9999.995), (-0.005), (NULL) AS v(net)")
    valid_df, rejects_df = split_rejects(
        conform(df, StructType([column("net", "decimal(6,2)")]))
    )
    assert_rows_equal(valid_df, [(Decimal("9999.99"),), (Decimal("-0.01"),), (None,)])
    assert_rows_equal(
        rejects_df.select("reason", "error_column"), [("conversion", "net")]
    )


def test_export_overwrites_previous_export(warehouse):
    for number in (1, 2):
        load(
            warehouse,
            f"SELECT {number} AS id",
            target=lw.FileTarget("out_@[Day]"),
            Day=5,
        )
    [folder] = warehouse.export("out_5").parts
    files = Path(folder.removeprefix("file:")).glob("part*")
    assert [line for path in files for line in path.read_text().splitlines()[1:]] == [
        "2"
    ]


def test_reject_files_are_written_per_run_and_flow_with_raw_text(
    spark, small_data, warehouse, work_dir
):
    for _ in range(2):
        rejects_df = feeds.reject_quarantine(spark, small_data, work_dir)
    for [folder] in (
        warehouse.export(f"rejects_{queue_id}").parts for queue_id in (1, 2)
    ):
        written_rows = [
            (
                path.parent.name.removeprefix("flow="),
                models.split_fields(record, "\t")[-1],
            )
            for path in Path(folder.removeprefix("file:")).glob("*/part*")
            for record in models.records(
                path.read_bytes().decode(), REJECT_FILE_DIALECT
            )
        ]
        assert_rows_equal(rejects_df.select("file_name", "raw_line"), written_rows)


def test_file_flows_log_end_events_per_file_and_sender(
    spark, small_data, warehouse, work_dir
):
    audit_rows = feeds.reject_gate_counts(spark, small_data, work_dir).collect()
    file_end_events = {
        (row.file_name, row.status_id, row.loaded_rows) for row in audit_rows
    }
    run_end_events = {
        (f"{row.sender}_PackageExecution", row.run_status_id, 0) for row in audit_rows
    }
    assert sorted(
        event for event in collect_log_events(warehouse) if event[1] != 1
    ) == sorted(file_end_events | run_end_events)
    assert warehouse.log().select("queue_id").distinct().count() == len(run_end_events)
    assert warehouse.rejects().count() == sum(row.rejected_rows for row in audit_rows)


def test_rejected_row_aborts_only_its_own_file(spark, tmp_path, warehouse, work_dir):
    valid_line = "D" + "," * 10
    line_metadata = {
        "file_name": ["a", "a", "b", "c"],
        "sender": ["x", "y", "x", "x"],
        "line_no": [2, 3, 2, 1],
    }
    feed_df = make_dataframe(
        spark,
        FEED_LINES_SCHEMA,
        raw_line=[valid_line, "short", valid_line, "header"],
        **line_metadata,
    )
    feed_df.write.parquet(f"{tmp_path}/feed_lines.parquet")
    assert_rows_equal(
        feeds.abort_on_rejects(spark, str(tmp_path), work_dir).select("file_name"),
        [("b",)],
    )
    file_end_events = {
        event
        for event in collect_log_events(warehouse)
        if event[1] != 1 and len(event[0]) == 1
    }
    assert file_end_events == {("a", 4, 0), ("b", 2, 1), ("c", 2, 0)}


def test_flow_set_audit_includes_flows_without_files(spark, tmp_path):
    (tmp_path / "semi").mkdir()
    (tmp_path / "semi" / "west_1.txt").write_bytes(b"D1;;;;1.5;;;;;;\r\nshort")
    audit_df = folders.load_regions(spark, str(tmp_path))
    assert collect_rows(audit_df.orderBy("task")) == [
        ("Load_Files_East", 0, 0, 0, None, 2, 4),
        ("Load_Files_West", 2, 1, 1, Decimal("1.5"), 4, 4),
        ("Load_Files_WestCopy", 2, 1, 1, Decimal("1.5"), 4, 4),
    ]

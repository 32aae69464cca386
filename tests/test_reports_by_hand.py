"""Tests for reports and control jobs using small synthetic inputs and manually computed expected results."""

from datetime import datetime, timedelta

import pytest

from loadwright.jobs.catalog import discover_jobs
from loadwright.jobs.inputs import SCHEMAS, InputTables
from tests.helpers import (
    assert_rows_equal,
    collect_log_events,
    make_dataframe,
    collect_rows,
)

JOBS = discover_jobs()

DEFINITION = """<Definition><Process ID="7" Name="Sales">
  <Step ID="10" Name="A"><DataFlowSet Name="S" TargetType="Table">
    <DataFlow Name="X" TargetName="[Stg].[X]"/><DataFlow Name="Y" TargetName="stg.x"/></DataFlowSet></Step>
  <Step ID="20" Name="B"><SQLTaskSet Name="S"><SQLTask Name="Z"/></SQLTaskSet></Step>
  <Step ID="30" Name="C" TypeID="2" TypeName="WareHouse">
    <DataFlowSet Name="S" TargetType="Table"><DataFlow Name="W" TargetName="dw.W"/></DataFlowSet>
    <DataFlowSet Name="T" TargetType="FlatFile"><DataFlow Name="V" TargetName="out"/></DataFlowSet></Step>
  <Step ID="40" Name="D" TypeID="9"/>
</Process></Definition>"""
SETTINGS = '<Settings><GlobalConfiguration NotificationAlias="ops@example.org" SendNotification="1"/></Settings>'


def at(seconds):
    return datetime(2024, 3, 10, 2) + timedelta(seconds=seconds)


# Columns: log_id, queue_id, task, timestamp, status, row count, description.
EVENTS = [
    (1, 1, "A_S_X", at(0.9), 1, 5, "start"),
    (2, 1, "A_S_X", at(10.1), 4, 0, "broke"),
    (3, 1, "A_S_X", at(30.1), 2, 5, "mended"),
    (4, 1, "A_S_Y", at(40), 2, 6, "only an end"),
    (5, 1, "B_S_Z", at(50), 1, 0, "start"),
    (1, 2, "Unplanned", at(0), 4, 0, "broke"),
    (2, 2, "Unplanned", at(30), 9, 0, "odd code"),
    (7, 6, "B_S_Z", at(20), 1, 3, "start"),
    (8, 6, "A_S_X", at(25), 1, 4, "open"),
    (9, 6, "B_S_Z", at(15), 3, 2, "late stop"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    common_columns = {"process_id": 7, "calendar_year": 2024}
    table_data = {
        "process_defs": {
            "process_id": [7, 8],
            "process_name": ["Sales", "Settings"],
            "xml_body": [DEFINITION, SETTINGS],
            "doc_type": [0, 1],
        },
        "run_requests": common_columns
        | {
            "queue_id": [1, 2, 3, 4, 5, 6],
            "calendar_month": 3,
            "start_step_id": [10, 30, 40, 11, 10, 10],
            "request_status": [4, 3, 0, 0, 7, 1],
            "requested_by": "someone",
        },
        "control_calls": common_columns
        | {
            "call_id": [5, 5, 9, 2, 1],
            "call_kind": ["stop", "stop", "stop", "stop", "request"],
            "calendar_month": [3, 3, 3, None, 3],
            "start_step_id": [10, 10, 10, 40, 11],
        },
        "assembly_links": {
            "link_id": [1, 1, 2, 3, 4, 5, 6, 7, 8, 9],
            "assembly_id": [1, 1, 1, 2, 3, 1, 3, None, 8, 9],
            "component_id": [2, 2, 2, 3, 2, 4, 5, 1, 9, 8],
            "quantity": [2, 2, 3, None, 1, 1, 1, 1, 1, 1],
            "valid_from": [*[at(0)] * 6, datetime(2024, 6, 30), *[at(0)] * 3],
            "valid_to": [*[None] * 5, datetime(2024, 6, 30), *[None] * 4],
        },
        "list_fields": {
            "list_name": "L",
            "field_name": ["Site", "Tag"],
            "display_name": ["Place", "Label"],
            "field_type": ["LookupMulti", "Choice"],
            "max_length": [0, 9],
            "view_no": [1, None],
            "choices": [None, [";#a", None, "b"]],
        },
        "list_items": {
            "list_name": "L",
            "item_id": [1, 2],
            "field_values": [[("Site", "4;#x;#y;#z;#6")], [("Site", " ")]],
        },
    }
    for name, columns in table_data.items():
        make_dataframe(spark, SCHEMAS[name], **columns).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    spark.createDataFrame(EVENTS, SCHEMAS["run_log"]).coalesce(1).write.parquet(
        f"{folder}/run_log.parquet"
    )
    return str(folder)


EXPECTED_UNORDERED = {
    "run_verdicts": [(1, 5, 4, "Failed"), (2, 2, 9, "Passed"), (6, 3, 3, "Passed")],
    "label_run_codes": [
        (1, 7, "Failed", "Staging", "Process"),
        (2, 7, "Stopped", "Warehouse", "Process"),
        (6, 7, "Started", "Staging", "Process"),
    ],
    "restart_points": [(1, 7, 3, 2, 20), (2, 7, 2, 0, 30)],
    "table_freshness": [
        ("stg.x", 2, 1, at(40), 1, 6),
        ("dw.w", 0, 0, None, None, None),
    ],
    "list_field_catalog": [
        ("L", "Site", "raw", "Site", "Place", True, False, False, 4000, None),
        (
            "L",
            "Site",
            "values",
            "Site_$$LookupValue",
            "Place Lookup Values",
            True,
            True,
            False,
            4000,
            None,
        ),
        (
            "L",
            "Site",
            "ids",
            "Site_$$LookupID",
            "Place Lookup IDs",
            True,
            False,
            False,
            4000,
            None,
        ),
        ("L", "Tag", "raw", "Tag", "Label", False, False, False, 9, "a\nb"),
        (
            "L",
            "Tag",
            "choices",
            "Tag_$$LookupChoices",
            "Label Lookup Choices",
            False,
            False,
            False,
            9,
            "a\nb",
        ),
    ],
    "lookup_bridge": [
        ("L", 1, "Site", 1, 4, "x"),
        ("L", 1, "Site", 2, None, "z"),
        ("L", 1, "Site", 3, 6, None),
    ],
    "run_status_notices": [
        (
            1,
            "Sales for 2024-03: Failed",
            "Failures: 1. The first was in A_S_X: broke",
            "ops@example.org",
        ),
        (
            2,
            "Sales for 2024-03: Stopped",
            "Failures: 1. The first was in Unplanned: broke",
            "ops@example.org",
        ),
    ],
}
EXPECTED_ORDERED = {
    "task_durations": [
        (1, "A_S_X", "Sales", at(0.9), 30),
        (2, "Unplanned", "Sales", at(0), 30),
        (6, "B_S_Z", "Sales", at(20), -5),
        (1, "A_S_Y", "Sales", at(40), None),
        (1, "B_S_Z", "Sales", at(50), None),
        (6, "A_S_X", "Sales", at(25), None),
    ],
    "latest_run_status": [
        (6, 1, "B_S_Z", "Sales", at(20), at(15), "Stopped", 3, 2, "late stop"),
        (6, 2, "A_S_X", "Sales", at(25), None, "Started", 4, 4, "open"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_UNORDERED)
def test_report_returns_expected_rows(spark, tables, name):
    assert_rows_equal(JOBS[name](spark, tables), EXPECTED_UNORDERED[name])


@pytest.mark.parametrize("name", EXPECTED_ORDERED)
def test_report_returns_expected_rows_in_order(spark, tables, name):
    assert collect_rows(JOBS[name](spark, tables)) == EXPECTED_ORDERED[name]


def test_stop_requests_update_only_status_of_active_runs(
    spark, tables, warehouse, work_dir
):
    result_df = JOBS["stop_requested_runs"](spark, tables, work_dir)
    assert_rows_equal(
        result_df,
        [
            (1, 4, None),
            (2, 3, None),
            (3, 0, None),
            (4, 0, None),
            (5, 7, None),
            (6, 3, 5),
        ],
    )
    original_df = InputTables(spark, tables).read("run_requests").drop("request_status")
    assert_rows_equal(
        warehouse.table("run_requests").read().drop("request_status"),
        original_df.collect(),
    )


def test_bill_of_materials_handles_duplicates_cycles_and_expired_links(
    spark, tables, warehouse, work_dir
):
    result_df = JOBS["bill_of_materials_routine"](spark, tables, work_dir)
    assert_rows_equal(
        result_df,
        [(1, 1, 2, 5, 1), (1, 2, 3, None, 2), (1, 3, 2, 1, 3), (1, 3, 5, 1, 3)],
    )
    assert collect_log_events(warehouse)[1:3] == [("Explode", 1, 0), ("Explode", 2, 0)]

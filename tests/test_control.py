"""Tests for the request queue, log archiving and report arguments."""

import random
from datetime import datetime

import pytest

from loadwright import run_tasks
from loadwright.control_tables import (
    CONTROL_CALLS_SCHEMA,
    DEFINITIONS_SCHEMA,
    RUN_LOG_SCHEMA,
    RUN_REQUESTS_SCHEMA,
)
from loadwright.jobs.control.log import first_failure_events
from loadwright.jobs.reports.runs import current_previous_run
from loadwright.jobs.reports.tasks import load_status_report, process_log_report
from loadwright.operators.definition_checks import validate_definitions
from loadwright.operators.failure_causes import rank_failure_causes
from loadwright.operators.forecasts import predict_durations, predict_failures
from loadwright.operators.log_events import auto_queue_events, find_chain_roots
from loadwright.operators.requests import admit_requests, admit_successors
from loadwright.plans.control import archive_log
from tests.helpers import assert_rows_equal, make_dataframe, collect_rows

NOW = datetime(2025, 1, 1)


@pytest.fixture
def definitions(spark):
    """Return four definitions: processes 1 and 2 have steps, 3 has none, and 4 is not a process."""
    steps_xml = (
        '<Definition><Process><Step ID="20"/><Step ID="10"/></Process></Definition>'
    )
    xml_bodies = [steps_xml, steps_xml, "<Definition>", steps_xml]
    return make_dataframe(
        spark,
        DEFINITIONS_SCHEMA,
        process_id=[1, 2, 3, 4],
        xml_body=xml_bodies,
        doc_type=[0, 0, 0, 1],
    )


@pytest.mark.usefixtures("large_scale")
def test_bulk_admission_matches_sequential_admission(spark, definitions):
    rng = random.Random(6)
    choices = {
        "process_id": [1, 1, 2, 3, 4, None],
        "start_step_id": [None, 20],
        "calendar_month": [None, 0, 2],
    }
    choices["status_id"] = [None, 1, 2, 2, 4]
    columns = {name: rng.choices(values, k=200) for name, values in choices.items()}
    calls_df = make_dataframe(
        spark, CONTROL_CALLS_SCHEMA, call_id=[*range(200)], called_at=NOW, **columns
    )
    key_columns = {
        "process_id": 1,
        "start_step_id": 10,
        "calendar_year": 2025,
        "calendar_month": [1, 2],
    }
    existing_df = make_dataframe(
        spark,
        RUN_REQUESTS_SCHEMA,
        queue_id=[5, 9],
        request_status=[1, 3],
        **key_columns,
    )

    active_keys = {(1, 10, 1)}
    last_id = 9
    expected = []
    for call_id, (process, step, month, status) in enumerate(zip(*columns.values())):
        request_key = (process, step or (10 if process in (1, 2) else None), month or 1)
        rejection_checks = {
            "unknown_process": process not in (1, 2, 3),
            "no_step": not request_key[1],
            "duplicate": request_key in active_keys,
        }
        outcome = next(
            (reason for reason, applies in rejection_checks.items() if applies), "added"
        )
        last_id += outcome == "added"
        if outcome == "added" and status in (None, 1):
            active_keys.add(request_key)
        expected.append((call_id, outcome, last_id if outcome == "added" else None))
    decisions_df = admit_requests(calls_df, existing_df, definitions)
    assert_rows_equal(decisions_df.select("call_id", "outcome", "queue_id"), expected)
    assert decisions_df.select("lineage_id").dropna().distinct().count() == 200


def test_successor_inherits_remaining_chain_and_traces_to_root(spark, definitions):
    remaining_xml = (
        '<Process ID="2"><Steps UsageType="END"><StepID>10</StepID></Steps></Process>'
    )
    period = {"calendar_year": 2024, "calendar_month": 0}
    option_xml = f'<Request><Process ID="1"/>{remaining_xml}<Process ID="1"/></Request>'
    started_runs = {"queue_id": [1, 2], "process_id": 1, "request_status": 1}
    runs_df = make_dataframe(
        spark, RUN_REQUESTS_SCHEMA, process_option=option_xml, **started_runs, **period
    )
    decisions_df = admit_successors(runs_df, definitions, NOW)
    added_df = decisions_df.filter("outcome = 'added'").select(runs_df.columns)
    assert_rows_equal(
        added_df.select("queue_id", "request_status", "process_option"),
        [(3, 0, f"<Request>{remaining_xml}</Request>")],
    )
    events_df = auto_queue_events(decisions_df)
    assert_rows_equal(
        events_df.select("queue_id", "status_id"), [(1, 1), (1, 2), (2, 1), (2, 4)]
    )
    assert_rows_equal(
        find_chain_roots(events_df, runs_df.union(added_df)),
        [(1, None, 1, 0, 2), (2, None, 2, 0, 1), (3, 1, 1, 1, 2)],
    )


def test_definition_validation_reports_each_error_type(spark):
    # Synthetic definition containing one error of each type.
    invalid_xml = """<Definition><Process><ConnectionSet><SQLConnection key="db"/></ConnectionSet>
        <Step ID="x" TypeID="9">
          <SetVariables><SetVariable><ResultSet VariableName="known"/></SetVariable></SetVariables></Step>
        <Step ID="1" Name="A" TypeID="2" TypeName="WAREHOUSE">
          <DataFlowSet Name="S" SourceType="table" TruncateOrDeleteBeforeInsert="Merge" TargetConnection="db">
            <DataFlow/></DataFlowSet>
          <DataFlowSet Name="S" SourceType="Table" TargetType="Table" TruncateOrDeleteBeforeInsert="DELETE"
                       SourceConnection="db" TargetConnection="db" DeleteFilterClause="@[Known] @[Period] @[New]">
            <DataFlow Name="T" SourceName="a" TargetName="b"/></DataFlowSet>
          <SQLTaskSet Name="S" TargetConnection="DB"><SQLTask Name="T"/></SQLTaskSet>
          <Variables><Variable Name="Known"/></Variables>
        </Step>
        <Step ID="01" TypeName="ReportMart"/></Process></Definition>"""
    xml_bodies = [invalid_xml, invalid_xml[:-1], "<Definition/>"]
    definitions_df = make_dataframe(
        spark,
        DEFINITIONS_SCHEMA,
        process_id=[1, 2, 3],
        process_name="P",
        xml_body=xml_bodies,
        doc_type=0,
    )
    assert_rows_equal(
        validate_definitions(definitions_df),
        [
            (1, 1, "invalid_step_id", "x"),
            (1, 1, "unknown_stage", "9"),
            *[
                (1, 2, f"missing_{attribute}", "A_S_")
                for attribute in ("name", "source", "target")
            ],
            (1, 2, "unknown_source_type", "table"),
            (1, 2, "unknown_target_type", ""),
            (1, 2, "unknown_load_mode", "Merge"),
            (1, None, "undeclared_variable", "New, known"),
            (1, 2, "missing_attribute", "SourceConnection"),
            (1, 2, "unknown_connection", "DB"),
            (1, 2, "missing_statement", "A_S_T"),
            (1, 2, "shared_task_name", "A_S_T"),
            (1, 3, "repeated_step_id", "01"),
            (1, 3, "other_stage_name", "ReportMart"),
            (2, None, "unreadable", "P"),
            (3, None, "no_steps", "P"),
        ],
    )


def test_archiving_recovers_from_interruption_and_expires_whole_runs(
    spark, warehouse, monkeypatch
):
    dates = [datetime(year, 1, 1) for year in (2001, 2014, 2014, 2015, 2024)]
    events_df = make_dataframe(
        spark,
        RUN_LOG_SCHEMA,
        log_id=[1, 1, 1, 2, 1],
        queue_id=[1, 2, 3, 3, 4],
        process_date=dates,
    )
    requests_df = make_dataframe(
        spark, RUN_REQUESTS_SCHEMA, queue_id=[1, 2], request_status=[1, 2]
    )
    log = warehouse.table("run_log")
    archive = warehouse.table("archive")
    log.append(events_df)
    assert {
        row.place
        for row in archive_log(log, archive, requests_df, NOW, row_limit=5).collect()
    } == {"log"}

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(log, "change", None)
        archive_log(log, archive, requests_df, NOW, row_limit=4)
    locations_df = archive_log(log, archive, requests_df, NOW, row_limit=4).drop(
        "last_date"
    )
    assert_rows_equal(
        locations_df,
        [(1, "log", 1), (2, "dropped", 1), (3, "archive", 2), (4, "archive", 1)],
    )
    assert_rows_equal(log.read(), events_df.filter("queue_id = 1").collect())
    assert_rows_equal(archive.read(), events_df.filter("queue_id > 2").collect())

    archive_log(log, archive, requests_df, datetime(2026, 1, 1), row_limit=0)
    assert_rows_equal(archive.read(), events_df.filter("queue_id = 4").collect())
    assert run_tasks(warehouse, "Next").queue_id == 5


def test_failures_are_logged_once(spark, small_data, work_dir):
    assert not first_failure_events(spark, small_data, work_dir).isEmpty()
    assert first_failure_events(spark, small_data, work_dir).isEmpty()


def test_report_arguments(spark, small_data):
    unfiltered_df = load_status_report(spark, small_data)
    assert_rows_equal(
        load_status_report(spark, small_data, month=11),
        unfiltered_df.filter("calendar_month = 11").collect(),
    )
    assert_rows_equal(
        load_status_report(spark, small_data, queue_id=1),
        unfiltered_df.filter("queue_id = 1").collect(),
    )
    assert (
        process_log_report(spark, small_data, None, None, None, None).count()
        == unfiltered_df.count()
    )
    assert process_log_report(spark, small_data, None, None, 1010, None).isEmpty()
    january_df = current_previous_run(spark, small_data, 2013, 1)
    assert_rows_equal(
        current_previous_run(spark, small_data, 2013, 0), january_df.collect()
    )


def test_failure_messages_are_grouped_by_template(spark):
    # Synthetic failure messages.
    messages = [
        f"Description: User {name} may not write to [dw].[{name}]."
        for name in ("ana", "bo", "cy")
    ]
    messages += [
        "File C:\\in\\a.csv has 3 bad rows.\nTrace: one",
        "File /in/b has 12 bad rows.",
    ]
    messages += ["Disk full", "Disk lost", ""]
    queue_ids = [1, 2, 3, 1, 1, 1, 2, 3]
    log_df = make_dataframe(
        spark,
        RUN_LOG_SCHEMA,
        queue_id=queue_ids,
        process_step="Load",
        status_id=4,
        description=messages,
    )
    assert collect_rows(
        rank_failure_causes(log_df).select("cause", "run_count", "event_count")
    ) == [
        ("User <*> may not write to <name>.", 3, 3),
        ("File <path> has <number> bad rows.", 1, 2),
        *[(cause, 1, 1) for cause in ("", "Disk full", "Disk lost")],
    ]


def test_forecasts_return_defaults_without_history(spark):
    schema = "process_step string, source_rows bigint, actual_seconds bigint"
    tasks_df = make_dataframe(
        spark, schema, process_step="a", source_rows=[-5, 2**63 - 1]
    )
    assert_rows_equal(
        predict_durations(tasks_df.limit(0), tasks_df).select("predicted_seconds"),
        [(0.0,), (0.0,)],
    )
    runs_df = spark.sql("SELECT 1 AS process_id, true AS failed")
    assert_rows_equal(
        predict_failures(runs_df.limit(0), runs_df).select("risk"), [(0.5,)]
    )

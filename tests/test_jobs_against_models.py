"""Test jobs that have no SQL equivalent against brute-force reference implementations or accuracy thresholds."""

import math
import re
import statistics
from collections import defaultdict
from datetime import datetime
from pathlib import Path
from xml.etree import ElementTree

import pytest

from loadwright.jobs.catalog import discover_jobs
from tests import models
from tests.helpers import assert_rows_equal, connect_duckdb, read_table_rows

JOBS = discover_jobs()


@pytest.fixture
def job(spark, data_dir):
    return lambda name, *args: JOBS[name](spark, data_dir, *args)


@pytest.fixture(scope="module")
def entities(data_dir):
    rows = read_table_rows(data_dir, "entity_payloads")
    properties_by_key = {
        tuple(row.values())[:3]: models.properties(row["payload"]) for row in rows
    }
    return {
        key: properties
        for key, properties in properties_by_key.items()
        if properties is not None
    }


@pytest.fixture(scope="module")
def feed(data_dir):
    return [
        row["raw_line"]
        for row in read_table_rows(data_dir, "feed_lines")
        if row["line_no"] > 1 and row["raw_line"]
    ]


@pytest.fixture(scope="module")
def task_events(data_dir):
    events = defaultdict(list)
    for event in sorted(
        read_table_rows(data_dir, "run_log"), key=lambda row: row["log_id"]
    ):
        events[event["queue_id"], event["process_step"]].append(event)
    return events


def get_property_text(properties, name):
    return properties[name][1] if name in properties else None


def dropped(data_dir, folder):
    return [
        row
        for row in read_table_rows(data_dir, "drop_files")
        if row["folder"] == folder
    ]


def iter_page_rows(data_dir):
    for page in dropped(data_dir, "pages"):
        for row_no, row in enumerate(
            models.elements(page["file_bytes"], "listitems/rs:data/z:row"), start=1
        ):
            non_blank_fields = {
                name[4:]: text
                for name, text in row.items()
                if name[:4] == "ows_" and text.strip(" \t\r\n")
            }
            yield page["file_path"], row_no, non_blank_fields


def elapsed_seconds(events):
    start_time, end_time = (
        event["process_date"].replace(microsecond=0)
        for event in (events[0], events[-1])
    )
    return int((end_time - start_time).total_seconds())


def test_entity_property_decode(job, entities):
    expected = [
        (*key, name, *value)
        for key, properties in entities.items()
        for name, value in properties.items()
    ]
    assert_rows_equal(job("entity_property_decode"), expected)


def test_entity_schema_discovery(job, entities):
    column_types = {
        "Int32": "int",
        "Int64": "bigint",
        "DateTime": "timestamp_ntz",
        "Guid": "string",
    }
    values_by_property = defaultdict(list)
    for key, properties in entities.items():
        for name, value in properties.items():
            values_by_property[key[0], name].append(value)
    expected = []
    for key, values in values_by_property.items():
        types, text_values = zip(*values)
        column_type = (
            column_types.get(types[0], types[0].lower())
            if len(set(types)) == 1
            else "string"
        )
        expected.append(
            (*key, column_type, len(set(types)), len(values), text_values.count(None))
        )
    assert_rows_equal(job("entity_schema_discovery"), expected)


def test_entity_store_to_table_load(job, entities, warehouse, work_dir):
    parsers = {
        "Label": lambda text: text,
        "Reading": models.double,
        "Pulses": models.integer,
        "Channel": lambda text: models.integer(text, 32),
        "Active": models.boolean,
        "ReadAt": models.time,
        "DeviceId": models.guid,
        "Frame": lambda text: (frame := models.base64_bytes(text)) and frame.hex(),
        "Grade": lambda text: text,
    }
    meters = {
        key[2]: properties
        for key, properties in entities.items()
        if key[:2] == ("meters", "grid-north")
    }
    expected = [
        (
            key,
            *(
                parse(get_property_text(properties, name))
                for name, parse in parsers.items()
            ),
        )
        for key, properties in meters.items()
    ]
    assert_rows_equal(job("entity_store_to_table_load", work_dir), expected)
    assert {name for properties in meters.values() for name in properties} <= set(
        warehouse.table("meters").schema.names
    )


def test_stream_entity_ingest(job, entities):
    expected = [
        (
            *key,
            len(properties),
            [text for _, text in properties.values()].count(None),
            models.time(get_property_text(properties, "Timestamp")),
        )
        for key, properties in entities.items()
    ]
    assert_rows_equal(job("stream_entity_ingest"), expected)


def test_list_page_scan(job, data_dir):
    expected = [
        (path, row_no, name, Path(path).name.rpartition("_")[0], text)
        for path, row_no, item in iter_page_rows(data_dir)
        for name, text in item.items()
        if name in ("ID", "Title", "Cost", "Tags", "Owners", "Notes", "FileRef")
    ]
    assert_rows_equal(job("list_page_scan"), expected)


def test_list_to_table_load(job, data_dir):
    parsers = {
        "ID": (models.integer, None),
        "Title": (str, ""),
        "Active": (
            lambda text: (
                None if models.integer(text) is None else models.integer(text) == 1
            ),
            False,
        ),
        "Cost": (lambda text: models.double(text.replace(",", "")), None),
        "Units": (models.integer, None),
        "Due": (models.time, None),
        "UniqueId": (models.guid, None),
        "Site": (str, ""),
        "Notes": (str, ""),
    }
    expected = [
        [
            parse(item[name]) if name in item else default
            for name, (parse, default) in parsers.items()
        ]
        for path, _, item in iter_page_rows(data_dir)
        if re.fullmatch(r"pages/Assets_.*\.xml", path)
        and item.get("ContentType") != "Folder"
        and item.get("FileRef", "").split("#", 1)[-1].count("/") <= 1
        and all(
            parse(item[name]) is not None
            for name, (parse, _) in parsers.items()
            if name in item
        )
    ]
    assert_rows_equal(job("list_to_table_load"), expected)


def test_register_definitions(job, data_dir, work_dir):
    expected_by_id = {
        row["process_id"]: tuple(row.values())
        for row in read_table_rows(data_dir, "process_defs")
    }
    audit_values = ("loader", datetime(2025, 1, 1))
    for file in sorted(
        dropped(data_dir, "defs"),
        key=lambda row: (row["modified_at"], row["file_path"]),
    ):
        for process in models.elements(file["file_bytes"], "Definition/Process")[:1]:
            process_id = models.integer(process.get("ID"))
            name = process.get("Name")
            if process_id is not None and name is not None:
                expected_by_id[process_id] = (
                    process_id,
                    name,
                    file["file_bytes"].decode(),
                    0,
                    *audit_values,
                    *audit_values,
                )
    for _ in range(2):
        assert_rows_equal(
            job("register_definitions", work_dir), expected_by_id.values()
        )


def test_definition_attributes(job, data_dir):
    def get_first_attribute(body, path, name):
        return next(
            (
                node.get(name)
                for node in models.elements(body, path)
                if name in node.attrib
            ),
            None,
        )

    expected = [
        (
            row["process_id"],
            (
                None
                if models.xml(body) is None
                else models.xml(body).get("ApplicationName")
            ),
            get_first_attribute(
                body, "Definition/Process/ConnectionSet/SQLConnection", "DatabaseName"
            ),
            models.integer(
                get_first_attribute(body, "Definition/Process/Step", "ID"), 32
            ),
            models.boolean(
                get_first_attribute(body, "Definition/Process", "VerboseLogging")
            ),
            get_first_attribute(
                body, "Settings/GlobalConfiguration", "NotificationAlias"
            ),
            models.boolean(
                get_first_attribute(
                    body, "Settings/GlobalConfiguration", "SendNotification"
                )
            ),
        )
        for row in read_table_rows(data_dir, "process_defs")
        for body in [row["xml_body"]]
    ]
    assert_rows_equal(job("definition_attributes"), expected)


def test_active_run(job, data_dir):
    [run] = job("active_run").collect()
    started_requests = [
        row
        for row in read_table_rows(data_dir, "run_requests")
        if row["request_status"] == 1
    ]
    request = min(started_requests, key=lambda row: row["queue_id"])
    [body] = [
        row["xml_body"]
        for row in read_table_rows(data_dir, "process_defs")
        if row["process_id"] == run.process_id
    ]
    [step_filter] = models.elements(request["process_option"], "Request/Process/Steps")
    assert step_filter.get("UsageType") == "EXCLUDE"
    steps = models.elements(body, "Definition/Process/Step")
    expected_steps = [
        step
        for step in steps
        if step.get("ID") not in [excluded.text for excluded in step_filter]
    ]
    assert (run.queue_id, run.lineage_id) == (
        request["queue_id"],
        request["lineage_id"],
    )
    assert run.step_ids == ",".join(step.get("ID") for step in expected_steps)
    actual_steps = models.elements(run.definition_xml, "Definition/Process/Step")
    assert list(map(ElementTree.tostring, actual_steps)) == list(
        map(ElementTree.tostring, expected_steps)
    )


def test_feed_column_profile(job, feed):
    well_formed_rows = [
        fields
        for record in feed
        if (fields := models.split_fields(record, ",")) and len(fields) == 11
    ]
    profile = job("feed_column_profile").orderBy("column_no").collect()
    assert len(profile) == 11
    for index, (row, column) in enumerate(zip(profile, zip(*well_formed_rows))):
        values = [text for text in column if text is not None]
        single_value_records = [
            "," * index + '"' + text.replace('"', '""') + '"' + "," * (10 - index)
            for text in values
        ]
        invalid_count = sum(
            models.parse_ledger_entry(record, ",") is None
            for record in single_value_records
        )
        assert row[2:5] == (
            column.count(None),
            invalid_count,
            max(map(len, values), default=0),
        )
        assert abs(row.distinct_estimate - len(set(values))) <= max(
            2, 0.05 * len(set(values))
        )


def test_table_to_workbooks_export(job, data_dir):
    by_territory = defaultdict(list)
    for entry in sorted(
        read_table_rows(data_dir, "ledger_entries"), key=lambda row: row["entry_key"]
    ):
        by_territory[entry["territory"]].append(entry)
    manifest = job("table_to_workbooks_export").collect()
    assert len(manifest) == len(by_territory)
    for workbook in manifest:
        entries = by_territory[workbook.territory]
        assert workbook[1:5] == (
            1,
            len(entries),
            entries[0]["entry_key"],
            entries[-1]["entry_key"],
        )
        header, *rows = models.sheet(
            Path(workbook.file_path.removeprefix("file:")).read_bytes(), "Entries"
        ).values()
        assert list(header.values()) == [
            "entry_key",
            "doc_no",
            "posted_at",
            "amount",
            "memo",
        ]
        for row, entry in zip(rows, entries, strict=True):
            assert [row.get(letter) for letter in "ABDE"] == [
                entry[header[letter]] for letter in "ABDE"
            ]
            assert ("C" in row) == (entry["posted_at"] is not None)
            assert (
                "C" not in row
                or abs(
                    (
                        models.excel_serial_to_datetime(row["C"]) - entry["posted_at"]
                    ).total_seconds()
                )
                <= 0.5
            )


def test_close_open_tasks(job, data_dir, task_events, work_dir):
    stopped_queue_ids = {
        row["queue_id"]
        for row in read_table_rows(data_dir, "run_requests")
        if row["request_status"] == 3
    }
    expected = [
        (queue_id, task, 3, 0, datetime(2025, 1, 1), f"{task} Stopped. ")
        for (queue_id, task), events in task_events.items()
        if queue_id in stopped_queue_ids and events[-1]["status_id"] == 1
    ]
    inserted_df = job("close_open_tasks", work_dir)
    assert_rows_equal(inserted_df.drop("log_id"), expected)
    max_log_id = max(events[-1]["log_id"] for events in task_events.values())
    assert len(
        {row.log_id for row in inserted_df.collect() if row.log_id > max_log_id}
    ) == len(expected)
    assert job("close_open_tasks", work_dir).isEmpty()


def test_task_duration_percentiles(job, task_events):
    durations = defaultdict(list)
    for (_, task), events in task_events.items():
        if (
            len(events) > 1
            and events[-1]["status_id"] == 2
            and elapsed_seconds(events) >= 0
        ):
            durations[task].append(elapsed_seconds(events))
    result = job("task_duration_percentiles").collect()
    assert len(result) == len(durations)
    for row in result:
        seconds = sorted(durations[row.process_step])
        count = len(seconds)
        assert (row.task_count, row.max_seconds) == (count, seconds[-1])
        assert sorted(row[3:]) == list(row[3:])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            values_within_tolerance = [
                value
                for rank, value in enumerate(seconds, 1)
                if abs(rank - quantile * count) <= 0.01 * count + 1
            ]
            assert estimate in values_within_tolerance


def test_task_duration_model_halves_median_baseline_error(job, task_events):
    examples = {
        key: events
        for key, events in task_events.items()
        if [event["status_id"] for event in events] == [1, 2]
        and elapsed_seconds(events) >= 0
    }
    holdout = {
        key: events
        for key, events in examples.items()
        if events[0]["process_date"] >= datetime(2024, 11, 1)
    }
    train_median = statistics.median(
        elapsed_seconds(events)
        for key, events in examples.items()
        if key not in holdout
    )
    predictions_df = job("task_duration_model")
    expected = [
        (*key, events[0]["rows_affected"], elapsed_seconds(events))
        for key, events in holdout.items()
    ]
    assert_rows_equal(predictions_df.drop("predicted_seconds"), expected)
    rows = predictions_df.collect()
    assert all(0 <= row.predicted_seconds < math.inf for row in rows)
    error = sum(
        abs(math.log1p(row.predicted_seconds) - math.log1p(row.actual_seconds))
        for row in rows
    )
    assert error <= 0.5 * sum(
        abs(math.log1p(train_median) - math.log1p(row.actual_seconds)) for row in rows
    )


def test_run_failure_risk_meets_auc_and_calibration_thresholds(spark, data_root):
    rows = JOBS["run_failure_risk"](spark, f"{data_root}/sf0.1").collect()
    holdout_sql = """SELECT queue_id, request_status = 4 FROM run_requests
               WHERE request_status IN (2, 4) AND requested_date >= ?"""
    expected = (
        connect_duckdb(f"{data_root}/sf0.1")
        .execute(holdout_sql, [datetime(2024, 11, 1)])
        .fetchall()
    )
    assert sorted((row.queue_id, row.failed) for row in rows) == sorted(expected)
    failure_scores, success_scores = (
        [row.risk for row in rows if row.failed is label] for label in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + 0.5 * (pos == neg)
        for pos in failure_scores
        for neg in success_scores
    )
    assert u_statistic / (len(failure_scores) * len(success_scores)) >= 0.7
    assert (
        abs(
            statistics.mean(failure_scores + success_scores)
            - len(failure_scores) / len(rows)
        )
        <= 0.05
    )


def test_failure_message_groups_clusters_all_failures_into_few_groups(job, task_events):
    failures = [
        event
        for events in task_events.values()
        for event in events
        if event["status_id"] == 4
    ]
    groups = job("failure_message_groups").collect()
    assert sum(group.event_count for group in groups) == len(failures)
    assert len(groups) < len({event["description"] for event in failures}) / 5
    assert [group.run_count for group in groups] == sorted(
        (group.run_count for group in groups), reverse=True
    )

"""Tests for the jobs that load a folder of files, using a few synthetic records."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from loadwright import Status
from loadwright.jobs.files import feeds, folders
from loadwright.jobs.inputs import SCHEMAS
from loadwright.plans import replay
from tests.helpers import (
    assert_rows_equal,
    collect_log_events,
    get_scanned_folders,
    make_dataframe,
    write_files,
)
from tests.models import LEDGER_FIELDS

GUID = "0a1b2c3d-0000-4000-8000-00000000000f"


def record(separator=",", **fields):
    return separator.join(fields.get(name, "") for name in LEDGER_FIELDS)


def make_file_bytes(*records, end="\r\n", encoding="utf-8"):
    return end.join(["header", *records]).encode(encoding)


def test_every_record_of_every_file_is_loaded_or_rejected(
    spark, tmp_path, warehouse, work_dir
):
    full_record = f'D1,-7,255,2024-03-10T02:30:00Z,1.00005,1e3,TRUE,eur," a,""b"" ",{{{GUID.upper()}}},0AFF'
    file_names = ["_b.csv", ".c.csv", "d 10:30.csv", "e.csv._COPYING_"]
    files = {name: make_file_bytes(record(doc_no="D2")) for name in file_names}
    files |= {
        "_late/a.csv": make_file_bytes(
            full_record, *[""] * 20_000, record(territory="256"), full_record
        ),
        "empty.csv": b"",
    }
    loaded_df = folders.load_feed_folder(
        spark, write_files(tmp_path / "feed", files), work_dir
    )
    posted_at = datetime(2024, 3, 10, 2, 30)
    full_row = (
        "D1",
        -7,
        255,
        posted_at,
        Decimal("1.0001"),
        1000.0,
        True,
        "eur",
        ' a,"b" ',
        GUID,
        "0aff",
    )
    default_row = ("D2", *[None] * 5, False, "XXX", None, None, None)
    assert_rows_equal(
        loaded_df,
        [(*full_row, "a.csv")] * 2 + [(*default_row, name) for name in file_names],
    )
    assert_rows_equal(
        warehouse.rejects().select("source", "line_no", "reason"),
        [("_late/a.csv", 20_003, "conversion")],
    )
    assert {("Load", Status.STARTED, 7), ("Load", Status.FAILED, 6)} <= set(
        collect_log_events(warehouse)
    )


def test_reload_overwrites_its_month_without_touching_other_partitions(
    spark, tmp_path, warehouse, work_dir
):
    timestamps = [
        datetime(2024, 5, 31, 23, 59, 59),
        datetime(2024, 6, 1),
        datetime(2024, 7, 1),
        None,
    ]
    existing_df = make_dataframe(
        spark,
        SCHEMAS["ledger_entries"],
        doc_no=["May", "June", "July", "Never"],
        posted_at=timestamps,
    )
    existing_df.write.parquet(f"{tmp_path}/ledger_entries.parquet")
    files = {
        "_a_202406_1.csv": make_file_bytes(
            record(doc_no="New", posted_at="2024-06-30 00:00:00"),
            record(doc_no="Undated"),
        ),
        "a_202405_1.csv": make_file_bytes(record(doc_no="Not selected")),
    }
    feed_dir = write_files(tmp_path / "feed", files)
    after_june_df = folders.reload_period(
        spark, str(tmp_path), feed_dir, work_dir
    ).select("doc_no", "currency")
    non_july_rows = [("May", None), ("Never", None), ("New", "XXX"), ("Undated", "XXX")]
    assert_rows_equal(after_june_df, [*non_july_rows, ("July", None)])
    folders_before = get_scanned_folders(after_june_df)
    after_july_df = folders.reload_period(
        spark, str(tmp_path), feed_dir, work_dir, 202407
    )
    assert_rows_equal(after_july_df.select("doc_no", "currency"), non_july_rows)
    assert (
        get_scanned_folders(after_july_df)
        == {folder for folder in folders_before if not folder.endswith("=202407")}
        < folders_before
    )
    # Deliberately corrupt May's file: reloading another month must not read it.
    [may_file] = Path(work_dir).glob("tables/ledger/**/period=202405/*.parquet")
    may_file.write_bytes(b"no Parquet")
    reloaded_df = folders.reload_period(spark, str(tmp_path), feed_dir, work_dir)
    assert_rows_equal(
        reloaded_df.filter("period = 202406").select("doc_no"), [("New",)]
    )


def test_dialect_scan_preserves_field_text(spark, tmp_path, warehouse, work_dir):
    files = {
        "tab/_a.txt": make_file_bytes(
            record("\t", doc_no="T", amount="no number", memo='"a\n\tb"'),
            "short",
            end="\n",
        ),
        "bar/.b.txt": f"{record('|', doc_no='B', seal='zz')}\r".encode(),
        "bar/c.txt.bak": record("|", doc_no="Backup").encode(),
    }
    scanned_df = folders.scan_dialects(
        spark, write_files(tmp_path / "drop", files), work_dir
    )
    expected = [
        ("tab/_a.txt", "T", None, "no number", "a\n\tb", None),
        ("bar/.b.txt", "B", None, None, None, "zz"),
    ]
    assert_rows_equal(scanned_df, expected)
    assert_rows_equal(
        warehouse.rejects().select("line_no", "raw_text", "reason"),
        [(4, "short", "shape")],
    )


def test_non_ascii_characters_are_preserved_across_encodings(spark, tmp_path):
    files = {
        "wide/_a.txt": make_file_bytes(record(memo="📦 ß"), encoding="utf-16"),
        "ansi/b:c.txt": make_file_bytes(
            record(memo="€ ß"), record(currency="EURO"), encoding="cp1252"
        ),
    }
    loaded_df = folders.load_encoded_files(spark, write_files(tmp_path, files)).select(
        "file_path", "memo"
    )
    assert_rows_equal(loaded_df, [("wide/_a.txt", "📦 ß"), ("ansi/b:c.txt", "€ ß")])


def test_replay_recovers_each_record_exactly_once_after_crash(
    spark, tmp_path, warehouse, work_dir
):
    out_of_range = record(doc_no="W", territory="-300")
    unrecoverable = record(doc_no="x" * 17, rate="fast")
    lines = [
        "header",
        record(doc_no="Fits"),
        out_of_range,
        out_of_range,
        unrecoverable,
        "",
        "short",
    ]
    feed_df = make_dataframe(
        spark,
        SCHEMAS["feed_lines"],
        file_name="f",
        line_no=[*range(1, 8)],
        raw_line=lines,
    )
    feed_df.write.parquet(f"{tmp_path}/feed_lines.parquet")

    def crash_after_load(_, target):
        if replay.LAST_REPLAY_PROPERTY in target.properties:
            raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made-up crash"
    ):
        patch.setattr(replay, "_settle", crash_after_load)
        feeds.quarantine_replay(spark, str(tmp_path), work_dir)
    result_df = feeds.quarantine_replay(spark, "the feed is not read again", work_dir)
    recovered = [(line_no, "loaded", 2, -300) for line_no in (3, 4)]
    expected = [
        (2, "loaded", 1, None),
        *recovered,
        (5, "rejected", None, None),
        (7, "rejected", None, None),
    ]
    assert_rows_equal(
        result_df.select("line_no", "state", "load_no", "territory"), expected
    )
    remaining_rejects = [
        (1, "Load", "f", 5, unrecoverable, "conversion", "rate", 1),
        (1, "Load", "f", 7, "short", "shape", None, 1),
    ]
    assert_rows_equal(warehouse.rejects(), remaining_rejects)


def test_file_conversion_preserves_fields_and_overwrites_on_rerun(
    spark, tmp_path, warehouse, work_dir
):
    files = {
        "wide/a.txt": make_file_bytes(
            record(doc_no=" 📦\t", amount="no number"), "short", encoding="utf-16"
        ),
        "inbox/b.txt": make_file_bytes(record("|", doc_no='"a|""\r\nb"', seal='""')),
    }
    for _ in range(2):
        converted_df = folders.convert_files(
            spark, write_files(tmp_path / "drop", files), work_dir
        )
    expected_records = {
        "wide": record("\t", doc_no='" 📦\t"', amount="no number"),
        "inbox": record("\t", doc_no='"a|""\r\nb"'),
    }
    expected = zip(
        expected_records,
        [" 📦\t", 'a|"\r\nb'],
        (text.encode("utf-16-le").hex() for text in expected_records.values()),
    )
    assert_rows_equal(converted_df.select("folder", "doc_no", "record_hex"), expected)
    assert collect_log_events(warehouse)[1:5] == [
        ("wide", 1, 2),
        ("wide", 4, 1),
        ("inbox", 1, 1),
        ("inbox", 2, 1),
    ]

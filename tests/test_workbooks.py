"""Tests for reading and writing Excel workbooks."""

import io
import zipfile
from datetime import datetime
from decimal import Decimal

from loadwright.jobs.files.folders import load_workbooks
from loadwright.sinks.workbooks import write_workbooks
from loadwright.sources.files import read_files
from loadwright.sources.workbooks import read_sheets
from tests.helpers import assert_rows_equal, collect_log_events


def make_workbook(rows_xml, sheet_name="Entries"):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        relationships = '<Relationship Id="a" Type="x/worksheet" Target="/xl/s.xml"/>'
        relationships += '<Relationship Id="b" Type="x/sharedStrings" Target="t.xml"/>'
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns:r="r"><sheet name="{sheet_name}" r:id="a"/></workbook>',
        )
        archive.writestr(
            "xl/t.xml",
            "<sst><si><r><t>two </t></r><r><t>runs</t></r><rPh><t>hint</t></rPh></si></sst>",
        )
        archive.writestr(
            "xl/s.xml",
            f'<worksheet xmlns="m"><sheetData>{rows_xml}</sheetData></worksheet>',
        )
    return buffer.getvalue()


def header(*names):
    return (
        "<row>"
        + "".join(f'<c t="inlineStr"><is><t>{name}</t></is></c>' for name in names)
        + "</row>"
    )


def test_invalid_cells_are_null_and_invalid_workbooks_are_rejected(
    spark, tmp_path, warehouse, work_dir
):
    header_row = header(
        "memo", "extra", "account_id", "posted_at", "amount", "is_final", "doc_no"
    )
    valid_cells = '<c t="s"><v>0</v></c><c r="C5"><v>1E2</v></c><c><v>1.50000579</v></c><c><v>-5E-5</v></c>'
    valid_cells += '<c t="b"><v>1</v></c>'
    invalid_cells = "<c><v>7</v></c><c/><c><v>1.5</v></c><c><v>9E9</v></c><c><v>1E15</v></c><c><v>1</v></c>"
    invalid_cells += '<c t="e"><v>#</v></c>'
    # Synthetic data: one valid workbook and four invalid ones.
    workbooks = {
        "good": make_workbook(
            f'{header_row}<row r="3"><c/></row><row r="5">{valid_cells}</row><row>{invalid_cells}</row>'
        ),
        "other sheet": make_workbook(header_row, "entries"),
        "few columns": make_workbook(header("memo")),
        "cut": make_workbook(header_row)[:200],
        "empty": b"",
    }
    (tmp_path / "books").mkdir()
    for name, content in workbooks.items():
        (tmp_path / "books" / name).write_bytes(content)
    assert_rows_equal(
        load_workbooks(spark, str(tmp_path), work_dir),
        [
            (
                "books/good",
                5,
                None,
                100,
                datetime(1899, 12, 31, 12, 0, 1),
                Decimal("-0.0001"),
                True,
                "two runs",
            ),
            ("books/good", 6, *[None] * 6),
        ],
    )
    assert_rows_equal(
        warehouse.rejects().select("source"),
        [(f"books/{name}",) for name in workbooks if name != "good"],
    )
    assert ("Load", 4, 2) in collect_log_events(warehouse)


def test_large_groups_split_across_workbooks_and_round_trip(spark, tmp_path):
    memos = [" a\r\n\tb ", "<&>'\"", "bell\x07", "_x0041_", "📦", "", None]
    timestamp = datetime(2024, 3, 10, 2, 30, 1)
    rows = [
        (key, None if key == 3 else "a/b", memo, timestamp, key % 2 == 0, key / 3)
        for key, memo in enumerate(memos)
    ]
    schema = (
        "id int, team string, memo string, at timestamp_ntz, even boolean, third double"
    )
    df = spark.createDataFrame(rows, schema)
    manifest = write_workbooks(
        df, str(tmp_path), "A & B", df.columns, "id", "team", rows_per_book=4
    )
    assert_rows_equal(
        manifest.drop("file_path"),
        [("a/b", 1, 4, 0, 4), ("a/b", 2, 2, 5, 6), (None, 1, 1, 3, 3)],
    )
    assert_rows_equal(
        read_sheets(read_files(spark, str(tmp_path)), "A & B", df.schema).select(
            df.columns
        ),
        rows,
    )

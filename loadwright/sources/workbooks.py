"""Read one sheet from multiple .xlsx workbooks as typed rows.

Spark has no built-in .xlsx reader. Python only unzips each workbook and emits its cells as strings, in batches;
Spark does all the type casting.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    get,
    isnotnull,
    lit,
    make_dt_interval,
    substr,
    when,
    year,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from loadwright.functions.typed import parse_double
from loadwright.operators.rejects import (
    ERROR_COLUMN,
    RAW_RECORD_COLUMN,
    error_struct,
    origin,
)
from loadwright.schema import get_source_fields, build_audit_columns
from loadwright.storage.task_files import register_pickle_by_value

# Excel stores datetimes as days since this date.
EXCEL_EPOCH = "1899-12-30"

_BATCH_ROWS = 10_000
_CELLS_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)
_WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)

# Each cell is serialized as a one-character type tag followed by its text.
_TEXT = "s"
_NUMBER = "n"
_BOOLEAN = "b"
_OTHER = "?"


def read_sheets(files_df: DataFrame, sheet_name: str, schema: StructType) -> DataFrame:
    """Read a sheet's data rows, matching schema columns by name against the header in row 1.

    A cell that has the wrong type or does not fit its column becomes null. A workbook that is unreadable or lacks
    the sheet or a column produces a single error row. file_path and row_no can populate the schema's audit columns.
    """
    fields = get_source_fields(schema)
    column_names = [field.name for field in fields]

    def extract_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = zip(batch["file_path"], batch["file_bytes"])
            rows = (
                row
                for path, content in files
                for row in _read_workbook_rows(
                    path.as_py(), content.as_py(), sheet_name, column_names
                )
            )
            for chunk in batched(rows, _BATCH_ROWS):
                yield pa.record_batch(
                    list(map(list, zip(*chunk))), schema=_CELLS_SCHEMA
                )

    cells_df = files_df.select("file_path", "file_bytes").mapInArrow(
        extract_cells,
        "file_path string, row_no int, cells array<string>, problem string",
    )
    return cells_df.select(
        *build_audit_columns(schema, ["file_path", "row_no"]),
        *(
            _cast_cell(get("cells", index), field.dataType).alias(field.name)
            for index, field in enumerate(fields)
        ),
        when(isnotnull("problem"), error_struct("unreadable")).alias(ERROR_COLUMN),
        origin(col("file_path"), col("row_no"), col("problem")).alias(
            RAW_RECORD_COLUMN
        ),
    )


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    def extract_value(type_tag: str) -> Column:
        return when(cell.startswith(type_tag), substr(cell, lit(2)))

    decimal_value = extract_value(_NUMBER).try_cast("decimal(38,18)")
    match data_type:
        case StringType():
            return extract_value(_TEXT)
        case BooleanType():
            return extract_value(_BOOLEAN).try_cast(data_type)
        case IntegralType():
            return when(
                decimal_value == floor(decimal_value), decimal_value.try_cast(data_type)
            )
        case DecimalType():
            return extract_value(_NUMBER).try_cast(data_type)
        case DoubleType() | FloatType():
            return parse_double(extract_value(_NUMBER), data_type)
        case TimestampNTZType() | DateType():
            seconds = F.round(
                extract_value(_NUMBER).try_cast("decimal(27,20)") * 86400
            ).cast("decimal(18,6)")
            timestamp = lit(EXCEL_EPOCH).cast("timestamp_ntz") + make_dt_interval(
                secs=seconds
            )
            return when(year(timestamp).between(1, 9999), timestamp.cast(data_type))
    raise TypeError(f"a cell cannot be read as {data_type.simpleString()}")


def _read_workbook_rows(
    path: str, content: bytes, sheet_name: str, column_names: list[str]
) -> list[tuple]:
    """Read the entire sheet (at most 1,048,576 rows) up front, so a corrupt file never yields partial output."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            rows = _iter_sheet_rows(archive, sheet_name)
            row_no, header = next(rows, (0, {}))
            col_no_by_name = (
                {cell[1:]: col_no for col_no, cell in reversed(header.items())}
                if row_no == 1
                else {}
            )
            if missing := [name for name in column_names if name not in col_no_by_name]:
                raise LookupError(f"no column {', '.join(missing)}")
            col_numbers = [col_no_by_name[name] for name in column_names]
            return [
                (path, row_no, [cells.get(col_no) for col_no in col_numbers], None)
                for row_no, cells in rows
                if cells
            ]
    except _WORKBOOK_READ_ERRORS as error:
        return [(path, None, None, f"{type(error).__name__}: {error}")]


def _iter_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(member) as stream:
        for _, node in ElementTree.iterparse(stream):
            node.tag = node.tag.rpartition("}")[2]
            if node.tag == tag:
                yield node
                node.clear()


def _iter_sheet_rows(
    archive: zipfile.ZipFile, sheet_name: str
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each row's number and its non-empty cells, keyed by column number."""
    members, shared_strings = {}, []
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        member = members[rel.get("Id")] = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        )[1:]
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _parse_rich_text(item) for item in _iter_elements(archive, member, "si")
            ]
    rel_id_by_sheet = {
        node.get("name"): rel_id
        for node in _iter_elements(archive, "xl/workbook.xml", "sheet")
        for key, rel_id in node.items()
        if key.endswith("}id")
    }
    if sheet_name not in rel_id_by_sheet:
        raise LookupError(f"no sheet {sheet_name}")
    row_no = 0
    for row in _iter_elements(archive, members[rel_id_by_sheet[sheet_name]], "row"):
        row_no = int(row.get("r", row_no + 1))
        col_no = 0
        cells = {}
        for cell in row.findall("c"):
            col_no = _column_number(cell.get("r", "")) or col_no + 1
            if text := _parse_cell(cell, shared_strings):
                cells[col_no] = text
        yield row_no, cells


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t", _NUMBER)
    value = cell.findtext("v")
    inline_string = cell.find("is")
    if inline_string is not None:
        return _TEXT + _parse_rich_text(inline_string)
    if not value:
        return None
    if cell_type in ("s", "str"):
        return _TEXT + (shared_strings[int(value)] if cell_type == "s" else value)
    return (cell_type if cell_type in (_NUMBER, _BOOLEAN) else _OTHER) + value


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Concatenate all text runs and decode escapes such as ``_x0007_``, used for characters that are illegal in XML."""
    text = item.findtext("t", "") + "".join(
        run.findtext("t", "") for run in item.findall("r")
    )
    return re.sub(
        r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_",
        lambda match: chr(int(match[1], 16)),
        text,
    )


register_pickle_by_value(__name__)

"""Slow, pure Python reference implementations of the text formats, used to verify the Spark expressions."""

import base64
import io
import math
import re
import zipfile
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import accumulate
from xml.dom import minidom
from xml.etree.ElementTree import TreeBuilder
from xml.parsers import expat


def _match_format(text, pattern):
    return (
        text.strip(" ")
        if text is not None and re.fullmatch(pattern, text.strip(" "), re.ASCII)
        else None
    )


def integer(text, bits=64):
    matched = _match_format(text, r"-?\d+")
    return (
        int(matched)
        if matched and -(2 ** (bits - 1)) <= int(matched) < 2 ** (bits - 1)
        else None
    )


def money(text):
    matched = _match_format(text, r"-?\d+(\.\d+)?")
    if not matched:
        return None
    number = Decimal(matched).quantize(
        Decimal("0.0001"), ROUND_HALF_UP, Context(prec=500)
    )
    return number + 0 if abs(number) < 10**15 else None


def double(text):
    matched = _match_format(text, r"-?\d+(\.\d+)?([eE][-+]?\d+)?")
    return float(matched) if matched and math.isfinite(float(matched)) else None


def boolean(text):
    return {"0": False, "1": True, "false": False, "true": True}.get(
        (text or "").strip(" ").lower()
    )


def time(text):
    matched = _match_format(
        text, r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z?"
    )
    try:
        return datetime.fromisoformat(matched.rstrip("Z")) if matched else None
    except ValueError:
        return None


def guid(text):
    matched = _match_format(
        text, r"(?i)(\{)?[\da-f]{8}(-[\da-f]{4}){3}-[\da-f]{12}(?(1)\})"
    )
    return matched and matched.strip("{}").lower()


def hex_bytes(text):
    matched = _match_format(text, r"(?i)([\da-f]{2})+")
    return matched and bytes.fromhex(matched)


def base64_bytes(text):
    matched = _match_format(
        text, r"(?i)(?=.)([a-z\d+/]{4})*([a-z\d+/]{2}==|[a-z\d+/]{3}=)?"
    )
    return matched and base64.b64decode(matched)


def records(text, dialect):
    return [record for _, record in parse_numbered_records(text, dialect)]


def parse_numbered_records(text, dialect):
    """Parse a file's text character by character and return (starting line number, record) pairs."""
    raw_records = []
    start = 0
    pos = 0
    state = "field start"
    while pos < len(text):
        step = 1
        if text.startswith(dialect.record_end, pos) and not (
            dialect.multiline and state == "quoted"
        ):
            raw_records.append(text[start:pos])
            step = len(dialect.record_end)
            state = "field start"
            start = pos + step
        elif state == "quoted":
            if text.startswith('""', pos):
                step = 2
            elif text[pos] == '"':
                state = "plain"
        elif text.startswith(dialect.separator, pos):
            step = len(dialect.separator)
            state = "field start"
        else:
            state = "quoted" if state == "field start" and text[pos] == '"' else "plain"
        pos += step
    is_unclosed = dialect.multiline and state == "quoted"
    raw_records.append(
        text[start:].rstrip(dialect.record_end) if is_unclosed else text[start:]
    )
    start_lines = accumulate(
        (record.count(dialect.record_end) + 1 for record in raw_records), initial=1
    )
    return [
        (line_no, record)
        for line_no, record in [*zip(start_lines, raw_records)][dialect.header :]
        if record
    ]


def split_fields(record, separator):
    """Split a record into unquoted fields, or return None if a quoted field is not closed properly."""
    fields, remaining = [], record
    while True:
        if remaining.startswith('"'):
            end = 1
            while end < len(remaining) and (
                remaining[end] != '"' or remaining.startswith('""', end)
            ):
                end += 2 if remaining[end] == '"' else 1
            text = remaining[1:end].replace('""', '"')
            after_quote = remaining[end + 1 :]
            if end >= len(remaining) or (
                after_quote and not after_quote.startswith(separator)
            ):
                return None
            has_more = after_quote
            remaining = after_quote[len(separator) :]
        else:
            text, has_more, remaining = remaining.partition(separator)
        fields.append(text or None)
        if not has_more:
            return fields


def _with_max_length(max_length, parse=str):
    return lambda text: (
        value
        if (value := parse(text)) is not None and len(value) <= max_length
        else None
    )


LEDGER_FIELDS = {
    "doc_no": _with_max_length(16),
    "account_id": integer,
    "territory": lambda text: integer(text) if integer(text) in range(256) else None,
    "posted_at": time,
    "amount": money,
    "rate": double,
    "is_final": boolean,
    "currency": _with_max_length(3),
    "memo": _with_max_length(40),
    "row_guid": guid,
    "seal": _with_max_length(8, hex_bytes),
}


def parse_ledger_entry(record, separator, truncate=False):
    """Return a ledger entry with defaults applied, or None if invalid. ``truncate`` shortens overlong values."""
    raw_values = split_fields(record, separator)
    if raw_values is None or len(raw_values) != len(LEDGER_FIELDS):
        return None
    if truncate:
        widths = {
            "doc_no": 16,
            "currency": 3,
            "memo": 40,
            "seal": 16 if hex_bytes(raw_values[-1]) else None,
        }
        raw_values = [
            text and text[: widths.get(name)]
            for name, text in zip(LEDGER_FIELDS, raw_values)
        ]
    parsed = {
        name: parse(text)
        for (name, parse), text in zip(LEDGER_FIELDS.items(), raw_values)
        if text is not None
    }
    if None in parsed.values():
        return None
    return (
        dict.fromkeys(LEDGER_FIELDS) | {"is_final": False, "currency": "XXX"} | parsed
    )


def xml(text):
    """Return the root element without resolving namespaces, or None if the XML is not well-formed."""
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(text or "", True)
    except expat.ExpatError:
        return None
    return builder.close()


def elements(text, path):
    """Return the elements matching a path that starts with the root tag."""
    root = xml(text)
    nodes = [[root]] if root is not None else []
    for name in path.split("/"):
        nodes = [child for node in nodes for child in node if child.tag == name]
    return nodes


def properties(payload):
    """Return an entity's properties as {name: (type, text)}, or None if the payload cannot be parsed."""
    if not elements(payload, "entry"):
        return None
    edm_types = {
        f"Edm.{name}": name
        for name in (
            "Binary",
            "Int32",
            "Int64",
            "Boolean",
            "DateTime",
            "Guid",
            "Double",
        )
    }
    return {
        node.tag[2:]: (
            edm_types.get(node.get("m:type"), "String"),
            None if node.get("m:null", "").lower() == "true" else node.text or "",
        )
        for group in elements(payload, "entry/content/m:properties")
        for node in group
        if re.fullmatch("d:.+", node.tag)
    }


def sheet(content, name):
    """Return a worksheet as {row number: {column letters: value}}, or None if it does not exist."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    workbook = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(member, tag):
        return (
            minidom.parseString(workbook.read(member)).getElementsByTagName(tag)
            if member in workbook.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw = get_text(cell, "v")
        if cell_type == "inlineStr":
            return get_text(cell, "t")
        return (
            shared_strings[int(raw)]
            if cell_type == "s"
            else raw == "1" if cell_type == "b" else Decimal(raw)
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rel_ids = {
        node.getAttribute("name"): node.getAttribute("r:id")
        for node in find_elements("xl/workbook.xml", "sheet")
    }
    for relationship in find_elements("xl/_rels/workbook.xml.rels", "Relationship"):
        if relationship.getAttribute("Id") == rel_ids.get(name):
            return {
                int(row.getAttribute("r")): {
                    cell.getAttribute("r").rstrip("0123456789"): parse_cell(cell)
                    for cell in row.childNodes
                    if cell.childNodes
                }
                for row in find_elements(
                    f"xl/{relationship.getAttribute('Target')}", "row"
                )
            }
    return None


def excel_serial_to_datetime(days):
    return datetime(1899, 12, 30) + timedelta(
        seconds=int((days * 86400).to_integral_value(ROUND_HALF_UP))
    )

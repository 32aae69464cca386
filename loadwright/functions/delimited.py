"""Parsing and formatting of delimited text.

A field that starts with a double quote is quoted: separators inside it are literal, a doubled quote is an escaped
quote, and the closing quote must directly precede a separator or the end of the record. Elsewhere, quotes and
backslashes are literal. Spark's CSV reader repairs malformed records, skips whitespace-only records and rewrites
line breaks inside values, so these rules are implemented with regular expressions instead.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from loadwright.functions.text import literal_pattern

# Aliases used in definitions for field separators and record terminators.
DELIMITER_NAMES = {
    "\\t": "\t",
    "Tab {t}": "\t",
    "Comma {,}": ",",
    "Semicolon {;}": ";",
    "Vertical Bar {|}": "|",
    "{LF}": "\n",
    "{CR}": "\r",
    "{CR}{LF}": "\r\n",
}

_OPEN_QUOTE_PATTERN = '"(?:[^"]++|"")*+'


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited file. ``multiline`` allows quoted fields to contain the record terminator."""

    separator: str = ","
    record_end: str = "\r\n"
    header: bool = True
    encoding: str = "utf-8"
    multiline: bool = False

    def __post_init__(self) -> None:
        for name in ("separator", "record_end"):
            delimiter = DELIMITER_NAMES.get(getattr(self, name), getattr(self, name))
            if not delimiter or '"' in delimiter:
                raise ValueError(f"{delimiter!r} cannot be a {name}")
            object.__setattr__(self, name, delimiter)

    @property
    def is_splittable(self) -> bool:
        """False if the record terminator can overlap itself (e.g. ``||``), which requires reading from the start."""
        return not any(
            self.record_end.startswith(self.record_end[i:])
            for i in range(1, len(self.record_end))
        )


def _build_text_until_pattern(*delimiters: str) -> str:
    patterns = [literal_pattern(delimiter) for delimiter in delimiters]
    if all(len(delimiter) == 1 for delimiter in delimiters):
        return f"[^{''.join(patterns)}]*+"
    return f"(?:(?!{'|'.join(patterns)}).)*+"


def split_records(text: Column, dialect: Dialect) -> Column:
    """Split file contents into records, including the header and empty records."""
    terminator_pattern = literal_pattern(dialect.record_end)
    if not dialect.multiline:
        return split(text, terminator_pattern)
    field_pattern = f'(?:{_OPEN_QUOTE_PATTERN}"?+)?+{_build_text_until_pattern(dialect.separator, dialect.record_end)}'
    record_pattern = rf"(?s)\G{terminator_pattern}({field_pattern}(?:{literal_pattern(dialect.separator)}{field_pattern})*+)"
    return regexp_extract_all(
        concat(lit(dialect.record_end), text), lit(record_pattern)
    )


def has_unclosed_quote(text: Column, separator: str) -> Column:
    """Check whether text that starts at a field boundary ends inside a quoted field."""
    closed_field_pattern = (
        f'(?>{_OPEN_QUOTE_PATTERN}"|(?!")){_build_text_until_pattern(separator)}'
    )
    return text.rlike(
        rf"(?s)\A(?:{closed_field_pattern}{literal_pattern(separator)})*+{_OPEN_QUOTE_PATTERN}\z"
    )


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into unquoted fields. Return null if a quoted field is not properly closed."""

    def unquote(text: Column) -> Column:
        unescaped = replace(substr(text, lit(2), length(text) - 2), lit('""'), lit('"'))
        return when(text.startswith('"'), unescaped).otherwise(text)

    sep_pattern = literal_pattern(separator)
    field_pattern = (
        f'(?>{_OPEN_QUOTE_PATTERN}"|(?!"){_build_text_until_pattern(separator)})'
    )
    is_well_formed = record.rlike(
        rf"(?s)\A{field_pattern}(?:{sep_pattern}{field_pattern})*+\z"
    )
    fields = regexp_extract_all(
        concat(lit(separator), record), lit(rf"(?s)\G{sep_pattern}({field_pattern})")
    )
    return when(~record.contains('"'), split(record, sep_pattern)).when(
        is_well_formed, transform(fields, unquote)
    )


def join_fields(fields: list[Column], dialect: Dialect) -> Column:
    """Join fields into a record without its terminator, quoting only where needed. Nulls become empty fields."""
    special_chars = "".join(
        literal_pattern(char)
        for char in f'"\r\n{dialect.separator}{dialect.record_end}'
    )

    def format_field(text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(f"[{special_chars}]"), quoted).otherwise(
            coalesce(text, lit(""))
        )

    return concat_ws(dialect.separator, *map(format_field, fields))

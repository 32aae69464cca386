"""String and path expressions."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    instr,
    lit,
    lower,
    substr,
    substring_index,
    translate,
    when,
)


def literal_pattern(text: str) -> str:
    """Escape text so that it matches literally in a Java regular expression."""
    return re.sub(r"[^\w\s]", r"\\\g<0>", text)


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def blank_to_null(text: Column) -> Column:
    """Convert text that is empty or contains only spaces, tabs and line breaks to null."""
    return when(btrim(text, lit(" \t\r\n")) != "", text)


def base_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def substring_after(text: Column, delimiter: str) -> Column:
    """Return the text after the first occurrence of a single-character delimiter, or the full text if not found."""
    return substr(text, instr(text, delimiter) + 1)


def matches_glob(name: Column, pattern: str) -> Column:
    """Check for a case-sensitive match against a glob pattern with ``*`` and ``?`` wildcards."""
    wildcards = {"*": "[^/]*", "?": "[^/]"}
    return name.rlike(
        r"\A"
        + "".join(wildcards.get(char) or literal_pattern(char) for char in pattern)
        + r"\z"
    )


def table_name(name: Column) -> Column:
    """Normalize a table name for comparison by lowercasing it and removing square brackets."""
    return lower(translate(name, "[]", ""))

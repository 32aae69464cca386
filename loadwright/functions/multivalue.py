"""Parse and encode multi-value list fields: ``;#a;#b;#`` for choices, ``1;#a;#2;#b`` for lookups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    get,
    lit,
    regexp_replace,
    size,
    split,
    when,
)

from loadwright.functions.arrays import let

VALUE_DELIMITER = ";#"
# Lists resolve lookups by id alone on write, so a placeholder is used for the value between two ids.
LOOKUP_FILLER = ";#TEXT;#"


def tokens(text: Column) -> Column:
    """Strip one leading and one trailing delimiter, then split on the rest. Empty tokens are preserved."""
    return split(
        regexp_replace(text, rf"\A{VALUE_DELIMITER}|{VALUE_DELIMITER}\z", ""),
        VALUE_DELIMITER,
    )


def _get_alternate_tokens(text: Column, start: int) -> Column:
    def join_alternate_tokens(parts: Column) -> Column:
        joined = array_join(F.filter(parts, lambda _, index: index % 2 == start), "\n")
        return when(size(parts) >= 2, joined).otherwise(text)

    return let(tokens(text), join_alternate_tokens)


def lookup_ids(text: Column) -> Column:
    """Return a lookup field's ids, newline-separated. Text with no id/value pair is returned unchanged."""
    return _get_alternate_tokens(text, 0)


def lookup_values(text: Column) -> Column:
    """Return a lookup field's values, newline-separated. Text with no id/value pair is returned unchanged."""
    return _get_alternate_tokens(text, 1)


def choice_values(text: Column) -> Column:
    """Return a choice field's selected values, newline-separated."""
    return array_join(tokens(text), "\n")


def encode_choices(values: Column) -> Column:
    """Encode multiple values as ``;#a;#b;#``. A single value is returned unchanged and an empty array yields null."""
    delimited = concat(
        lit(VALUE_DELIMITER), array_join(values, VALUE_DELIMITER), lit(VALUE_DELIMITER)
    )
    return when(size(values) > 1, delimited).otherwise(get(values, 0))


def encode_lookup_ids(ids: Column) -> Column:
    """Encode ids as ``1;#TEXT;#2``. An empty array yields null."""
    return when(size(ids) > 0, array_join(ids.cast("array<string>"), LOOKUP_FILLER))

"""Parse and encode list item fields: sparse ``array<struct<name, value>>`` string pairs typed by a catalog."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnotnull,
    isnull,
    lit,
    replace,
    struct,
    translate,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from loadwright.functions.arrays import deduplicate_keep_last, null_to_empty_array
from loadwright.functions.cultures import parse_local_number, parse_local_time
from loadwright.functions.multivalue import encode_choices, encode_lookup_ids
from loadwright.functions.text import substring_after, blank_to_null
from loadwright.functions.typed import (
    parse_double,
    parse_guid,
    parse_integer,
    parse_time,
    to_store_text,
)

# Field types grouped by value kind. Unlisted types are treated as text.
FIELD_TYPES_BY_KIND = {
    "boolean": [
        "Boolean",
        "AllDayEvent",
        "Attachments",
        "CrossProjectLink",
        "Recurrence",
    ],
    "integer": ["Counter", "Integer"],
    "number": ["Number", "Currency"],
    "time": ["DateTime"],
    "guid": ["Guid"],
}

# Defaults for missing or blank values. Other kinds default to null.
MISSING_VALUE_DEFAULTS = {"boolean": False, "text": ""}

# Default text length per field type, used when the catalog does not specify one. -1 means unbounded.
DEFAULT_LENGTHS = {
    5: FIELD_TYPES_BY_KIND["boolean"],
    10: ["ModStat"],
    20: ["DateTime"],
    25: FIELD_TYPES_BY_KIND["integer"] + FIELD_TYPES_BY_KIND["number"],
    50: ["Guid", "PageSeparator"],
    100: ["User", "WorkflowEventType", "WorkflowStatus"],
    255: ["Text", "Choice", "Lookup", "Calculated"],
    256: ["File"],
    1024: ["ContentTypeId", "ThreadIndex"],
    -1: ["Note", "MultiChoice", "MultiColumn", "GrdChoice"],
}
FALLBACK_LENGTH = 4000

# Catalog cultures that use a decimal comma (1.234,5). All others use a decimal point (1,234.5).
DECIMAL_COMMA_CULTURES = ["de-DE"]


def _map_field_type(
    field_type: Column, groups: Mapping[object, list[str]], default: object
) -> Column:
    return coalesce(
        *(when(field_type.isin(types), value) for value, types in groups.items()),
        lit(default),
    )


def get_field_kind(field_type: Column) -> Column:
    return _map_field_type(field_type, FIELD_TYPES_BY_KIND, "text")


def get_default_length(field_type: Column) -> Column:
    return _map_field_type(field_type, DEFAULT_LENGTHS, FALLBACK_LENGTH)


def make_field_pair(name: Column | str, value: Column | str) -> Column:
    return struct(lit(name).alias("name"), lit(value).alias("value"))


def normalize_fields(pairs: Column) -> Column:
    """Drop pairs with a null name or value, then deduplicate by name, keeping the last occurrence."""
    valid_pairs = F.filter(
        null_to_empty_array(pairs),
        lambda item: isnotnull(item["name"]) & isnotnull(item["value"]),
    )
    return deduplicate_keep_last(valid_pairs, "name")


def field_value(name: str) -> Column:
    """Return the named field's value from the ``field_values`` column, or null if it is missing."""
    matches = F.filter(
        "field_values", lambda item: (item["name"] == name) & isnotnull(item["value"])
    )
    return try_element_at(matches, lit(-1))["value"]


def item_path() -> Column:
    """Return the item's path, e.g. ``Assets/old/x.txt``."""
    return substring_after(field_value("FileRef"), "#")


def is_folder() -> Column:
    return field_value("ContentType").eqNullSafe("Folder")


def parse_field(text: Column, kind: str, culture: Column) -> Column:
    """Parse text as a value of the given kind. Return null if it is invalid."""
    match kind:
        case "boolean":
            return parse_integer(text) == 1
        case "integer":
            return parse_integer(text)
        case "number":
            normalized = when(
                culture.isin(DECIMAL_COMMA_CULTURES), translate(text, ",.", ".")
            )
            return parse_double(normalized.otherwise(replace(text, lit(","))))
        case "time":
            return parse_time(text)
        case "guid":
            return parse_guid(text)
    return text


def parse_regional_field(text: Column, kind: str, region: Column) -> Column:
    """Like :func:`parse_field`, but parse numbers and dates using the formats of a ``Culture`` struct."""
    locale_parser = {"number": parse_local_number, "time": parse_local_time}.get(kind)
    return (
        locale_parser(text, region)
        if locale_parser
        else parse_field(text, kind, lit(None))
    )


def read_field(
    text: Column, kind: str, culture: Column, region: Column | None = None
) -> Column:
    """Parse a field using ``region`` if given, otherwise the catalog culture.

    Null text yields the default for its kind. Callers should convert blank text to null first.
    """
    has_region = region is not None
    value = (
        parse_regional_field(text, kind, region)
        if has_region
        else parse_field(text, kind, culture)
    )
    return (
        when(isnull(text), MISSING_VALUE_DEFAULTS[kind]).otherwise(value)
        if kind in MISSING_VALUE_DEFAULTS
        else value
    )


def is_invalid(text: Column, kind: Column, culture: Column) -> Column:
    """Check whether non-blank text fails to parse as ``kind``, which can vary per row."""
    parse_failures = [
        when(kind == name, isnull(parse_field(text, name, culture)))
        for name in FIELD_TYPES_BY_KIND
    ]
    return isnotnull(blank_to_null(text)) & coalesce(*parse_failures, lit(False))


def encode_field(
    value: Column,
    data_type: DataType,
    kind: Column,
    culture: Column,
    region: Column | None = None,
) -> Column:
    """Serialize a value to text that round-trips through :func:`read_field` for the given kind and culture.

    Strings are written unchanged. Integer arrays are encoded as lookup ids and other arrays as choices.
    """
    match data_type:
        case BooleanType():
            as_integer = value.cast("int").cast("string")
            return when(kind == "text", to_store_text(value, data_type)).otherwise(
                as_integer
            )
        case FractionalType():
            text = value.cast("string")
            as_bigint = value.try_cast("bigint")
            catalog_separator = when(
                culture.isin(DECIMAL_COMMA_CULTURES), ","
            ).otherwise(".")
            decimal_separator = (
                catalog_separator if region is None else region["decimal_mark"]
            )
            return (
                when(kind == "number", replace(text, lit("."), decimal_separator))
                .when(
                    (kind == "integer") & (as_bigint == value), as_bigint.cast("string")
                )
                .otherwise(text)
            )
        case ArrayType(elementType=IntegralType()):
            return encode_lookup_ids(value)
        case ArrayType():
            return encode_choices(value.cast("array<string>"))
        case TimestampNTZType() | TimestampType() | DateType():
            return concat(to_store_text(value, data_type), lit("Z"))
    return to_store_text(value, data_type)

"""The field catalog across lists. It grows with the number of lists, so it is joined rather than collected."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    expr,
    format_string,
    get,
    instr,
    isnotnull,
    lit,
    nullifzero,
    size,
    split,
    transform,
    when,
)

from loadwright.functions.arrays import null_to_empty_array
from loadwright.functions.list_fields import get_default_length, get_field_kind
from loadwright.functions.multivalue import VALUE_DELIMITER
from loadwright.operators.joins import lookup_join
from loadwright.operators.numbering import number_rows

FIELD_KEY = ["list_name", "field_name"]

# The column variants a field can produce, mapped to their (internal name, display name) suffixes.
FIELD_VARIANTS = {
    "raw": ("", ""),
    "choices": ("_$$LookupChoices", " Lookup Choices"),
    "values": ("_$$LookupValue", " Lookup Values"),
    "ids": ("_$$LookupID", " Lookup IDs"),
}


def _is_flag_set(flag_col: str) -> Column:
    return coalesce(flag_col, lit(False))


def _choices() -> Column:
    return array_compact(null_to_empty_array(col("choices")))


def is_lookup() -> Column:
    return col("field_type").startswith("Lookup")


def has_choice_ids() -> Column:
    return exists(_choices(), lambda choice: instr(choice, VALUE_DELIMITER) > 1)


def has_plain_choices() -> Column:
    return (size(_choices()) > 0) & ~has_choice_ids()


def field_catalog(fields: DataFrame) -> DataFrame:
    """Return one row per field and variant: the raw text, plus virtual columns for decoded choices and lookups."""
    conditions = {
        "raw": lit(True),
        "choices": has_plain_choices(),
        "values": is_lookup(),
        "ids": is_lookup() | has_choice_ids(),
    }
    variants = [
        when(conditions[name], lit([name, *suffixes]))
        for name, suffixes in FIELD_VARIANTS.items()
    ]
    choice_names = transform(
        _choices(),
        lambda choice: coalesce(get(split(choice, VALUE_DELIMITER), 1), choice),
    )
    variant, column_suffix, display_suffix = (
        get("variant", index) for index in range(3)
    )
    return fields.withColumn(
        "variant", explode(array_compact(array(*variants)))
    ).select(
        *FIELD_KEY,
        variant.alias("variant"),
        concat("field_name", column_suffix).alias("column_name"),
        concat("display_name", display_suffix).alias("display_name"),
        isnotnull("view_no").alias("in_view"),
        (_is_flag_set("is_read_only") | (variant == "values")).alias("is_read_only"),
        _is_flag_set("is_hidden").alias("is_hidden"),
        coalesce(nullifzero("max_length"), get_default_length(col("field_type"))).alias(
            "max_length"
        ),
        when(size(_choices()) > 0, array_join(choice_names, "\n")).alias(
            "choice_names"
        ),
    )


def view_fields(fields: DataFrame, include_hidden: bool = False) -> DataFrame:
    """Return the ID field and the fields in each list's view."""
    is_visible = isnotnull("view_no") & (
        lit(include_hidden) | ~_is_flag_set("is_hidden")
    )
    return fields.filter((col("field_name") == "ID") | is_visible)


def numbered_view_fields(fields: DataFrame, include_hidden: bool = False) -> DataFrame:
    """Return the view's non-ID fields with a column_no starting at 2, since ID is always column 1."""
    non_id_fields = view_fields(fields, include_hidden).filter("field_name <> 'ID'")
    numbered = number_rows(
        non_id_fields, ["view_no", "field_name"], "column_no", within=["list_name"]
    )
    return numbered.withColumn("column_no", expr("int(column_no) + 1"))


def detect_schema_drift(expected: DataFrame, fields: DataFrame) -> DataFrame:
    """Return the expected (list_name, field_name) pairs that are missing from the catalog."""
    return expected.select(*FIELD_KEY).distinct().join(fields, FIELD_KEY, "left_anti")


def output_names(
    fields: DataFrame,
    renames: Mapping[str, str] | None = None,
    include_hidden: bool = False,
) -> DataFrame:
    """Name view columns by display name, or ``Display (Internal)`` for duplicates. ``renames`` take precedence."""
    visible_fields = view_fields(fields, include_hidden).select(
        *FIELD_KEY, "display_name"
    )
    display_key = ["list_name", "display_name"]
    duplicates = (
        visible_fields.groupBy(*display_key)
        .agg(count("*").alias("bearers"))
        .filter("bearers > 1")
    )
    overrides = [
        when(col("field_name") == old, new) for old, new in (renames or {}).items()
    ]
    disambiguated = when(
        isnotnull("bearers"), format_string("%s (%s)", "display_name", "field_name")
    )
    output_name = coalesce(*overrides, disambiguated, "display_name")
    return lookup_join(visible_fields, duplicates, display_key, "left").select(
        *FIELD_KEY, output_name.alias("output_name")
    )


def is_writable() -> Column:
    return ~_is_flag_set("is_hidden") & ~_is_flag_set("is_read_only")


def writable_fields(fields: DataFrame) -> DataFrame:
    """Return the fields that are neither hidden nor read-only, with their kind and culture."""
    return fields.filter(is_writable()).select(
        *FIELD_KEY, get_field_kind(col("field_type")).alias("kind"), "culture"
    )

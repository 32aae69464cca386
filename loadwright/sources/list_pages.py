"""Parse paginated list exports, named ``<list>_<number>.xml``, into list items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    isnull,
    posexplode_outer,
    regexp_replace,
    try_validate_utf8,
    when,
)

from loadwright.functions.arrays import prevent_pushdown
from loadwright.functions.list_fields import make_field_pair
from loadwright.functions.text import base_name, blank_to_null
from loadwright.functions.xml import children, element_schema, parse_xml
from loadwright.operators.rejects import (
    ERROR_COLUMN,
    RAW_RECORD_COLUMN,
    error_struct,
    origin,
)
from loadwright.sizing import spread

# Each field is exported as an XML attribute with this prefix.
FIELD_PREFIX = "ows_"


def parse_list_pages(files_df: DataFrame, field_names: list[str]) -> DataFrame:
    """Return one row per item with file_path, list_name, row_no and the non-blank values of the requested fields.

    A malformed page produces a single error row.
    """
    row_schema = element_schema(*(FIELD_PREFIX + name for name in field_names))
    text = try_validate_utf8(col("file_bytes").cast("string"))
    page = parse_xml(
        text,
        "listitems",
        element_schema(**{"rs:data": element_schema(**{"z:row": row_schema})}),
    )
    rows = children(col("page")["rs:data"], "z:row")

    def has_value(field: Column) -> Column:
        return isnotnull(blank_to_null(field["value"]))

    def extract_field(name: str) -> Column:
        return make_field_pair(name, col("row")[f"@{FIELD_PREFIX}{name}"])

    return (
        spread(files_df)
        .select("file_path", prevent_pushdown(page).alias("page"))
        .withColumn("unreadable", isnull("page"))
        .select("file_path", "unreadable", posexplode_outer(rows).alias("index", "row"))
        .filter("unreadable OR index IS NOT NULL")
        .select(
            "file_path",
            regexp_replace(base_name(col("file_path")), r"_[^_]*\z", "").alias(
                "list_name"
            ),
            (col("index") + 1).alias("row_no"),
            F.filter(array(*map(extract_field, field_names)), has_value).alias(
                "field_values"
            ),
            when(col("unreadable"), error_struct("unreadable")).alias(ERROR_COLUMN),
            origin(col("file_path"), col("index") + 1, None).alias(RAW_RECORD_COLUMN),
        )
    )

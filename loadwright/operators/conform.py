"""Conform rows to a target schema: positional column mapping, type conversion, width limits and defaults."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    raise_error,
    regexp_replace,
    size,
    substring,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from loadwright.functions.delimited import split_fields
from loadwright.functions.typed import parse_guid, parse_text, to_text
from loadwright.operators.rejects import (
    ERROR_COLUMN,
    RAW_RECORD_COLUMN,
    error_struct,
    updated_marker_columns,
    origin,
)
from loadwright.schema import (
    named,
    quoted,
    get_source_fields,
    get_audit_attribute,
    build_audit_columns,
)

_SURROGATE_PAIR_PATTERN = r"[\x{10000}-\x{10FFFF}]"


def bind_fields(
    records: DataFrame, schema: StructType, separator: str = ","
) -> DataFrame:
    """Split delimited records into string columns, mapped to the target schema's field names by position.

    ``records`` has file_name, line_no and raw_line; any of its columns can populate an audit column of the schema.
    Records with an unclosed quote or the wrong number of fields are flagged with the reject reason ``shape``.
    """
    fields = get_source_fields(schema)
    source_col = "file_path" if "file_path" in records.columns else "file_name"
    split_df = records.withColumn("_fields", split_fields(col("raw_line"), separator))
    return split_df.select(
        *(
            expr(f"nullif(get(_fields, {index}), '') AS {quoted(field.name)}")
            for index, field in enumerate(fields)
        ),
        *build_audit_columns(schema, records.columns),
        origin(col(source_col), col("line_no"), col("raw_line")).alias(
            RAW_RECORD_COLUMN
        ),
        when(
            ~array_size("_fields").eqNullSafe(len(fields)), error_struct("shape")
        ).alias(ERROR_COLUMN),
    )


def needs_conversion(source_type: DataType, field: StructField) -> bool:
    types_differ = source_type.simpleString() != field.dataType.simpleString()
    return types_differ or "guid" in field.metadata or "range" in field.metadata


def convert(value: Column, source_type: DataType, field: StructField) -> Column:
    """Convert a value to the target field's type, returning null if it is invalid or out of range."""
    if field.metadata.get("guid"):
        return parse_guid(value.cast("string"))
    if isinstance(source_type, StringType):
        value = parse_text(value, field.dataType)
    elif isinstance(field.dataType, StringType):
        value = to_text(value, source_type)
    elif source_type != field.dataType:
        value = value.try_cast(field.dataType)
    if bounds := field.metadata.get("range"):
        value = when(value.between(*bounds), value)
    return value


def _expand_to_utf16_units(value: Column, field: StructField) -> Column:
    """If the field's width is in UTF-16 code units, repeat each surrogate-pair character so that it counts as two."""
    return (
        regexp_replace(value, _SURROGATE_PAIR_PATTERN, "$0$0")
        if field.metadata.get("utf16")
        else value
    )


def exceeds_width(value: Column, field: StructField) -> Column:
    width = field.metadata.get("width")
    return (
        lit(False)
        if width is None
        else length(_expand_to_utf16_units(value, field)) > width
    )


def _truncate_to_width(value: Column, field: StructField) -> Column:
    truncated = substring(
        _expand_to_utf16_units(value, field), 1, field.metadata["width"]
    )
    return (
        regexp_replace(truncated, rf"({_SURROGATE_PAIR_PATTERN})(\1?)", "$2")
        if field.metadata.get("utf16")
        else truncated
    )


def convert_or_fail(value: Column, source_type: DataType, field: StructField) -> Column:
    """Convert a value, raising an error if it is invalid, out of range or too long, regardless of ANSI mode.

    Used for SQL statements, which have no reject output.
    """
    if not needs_conversion(source_type, field) and "width" not in field.metadata:
        return value
    converted = convert(value, source_type, field)
    is_invalid = (value.isNotNull() & converted.isNull()) | exceeds_width(
        converted, field
    )
    message = concat(lit(f"column {field.name} cannot hold "), value.cast("string"))
    return when(is_invalid, raise_error(message)).otherwise(converted)


def conform(
    df: DataFrame, schema: StructType, allow_truncate: bool = False
) -> DataFrame:
    """Apply the schema's types and widths to the matching columns, and flag rows that fail validation.

    The reject reason is ``conversion`` for invalid or out-of-range values and ``width`` for values that are too long,
    unless truncation is allowed. A ``was_cut`` audit column records whether any value in the row was truncated.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    converted_columns: dict[str, Column] = {}
    output_columns: dict[str, Column] = {}
    checks: list[tuple[Column, str, str]] = []
    truncation_flags = [lit(False)]
    for field in (field for field in schema if field.name in source_types):
        value = source_value = named(field.name)
        if needs_conversion(source_types[field.name], field):
            temp_name = f"_converted{len(converted_columns)}"
            converted_columns[temp_name] = convert(
                source_value, source_types[field.name], field
            )
            output_columns[field.name] = value = col(temp_name)
            checks.append(
                (isnotnull(source_value) & isnull(value), "conversion", field.name)
            )
        if "width" not in field.metadata:
            continue
        if field.metadata.get("truncate", allow_truncate):
            output_columns[field.name] = _truncate_to_width(value, field)
            truncation_flags.append(exceeds_width(value, field))
        else:
            checks.append((exceeds_width(value, field), "width", field.name))

    for field in schema:
        if get_audit_attribute(field) == "was_cut":
            output_columns[field.name] = array_max(array(*truncation_flags))
    checked_df = df.withColumns(converted_columns)
    if checks:
        failure_flags, reasons, column_names = zip(*checks)
        checked_df = checked_df.withColumn("_failed", array(*failure_flags))
        output_columns |= updated_marker_columns(
            df, _first_error(col("_failed"), list(reasons), list(column_names))
        )
    return checked_df.withColumns(output_columns).drop("_failed", *converted_columns)


def _first_error(
    failure_flags: Column, reasons: list[str], column_names: list[str]
) -> Column:
    position = array_position(failure_flags, True).cast("int")
    error_count = size(failure_flags) - size(array_remove(failure_flags, True))
    return when(
        position > 0,
        error_struct(
            element_at(lit(reasons), position),
            element_at(lit(column_names), position),
            error_count,
        ),
    )


def fill_defaults(df: DataFrame, schema: StructType) -> DataFrame:
    return df.withColumns(
        {
            field.name: coalesce(
                named(field.name), lit(field.metadata["default"]).cast(field.dataType)
            )
            for field in schema
            if "default" in field.metadata and field.name in df.columns
        }
    )


def conform_records(
    records: DataFrame, schema: StructType, separator: str = ","
) -> DataFrame:
    """Parse delimited records into typed rows, filling in defaults and flagging invalid rows."""
    return fill_defaults(
        conform(bind_fields(records, schema, separator), schema), schema
    )

"""Strict conversion between strings and typed values.

Spark's casts are lenient: ``'yes'`` casts to a boolean and ``'2024'`` to a timestamp. To avoid loading ambiguous
values, each parser validates the format before casting. Surrounding spaces are ignored; invalid input returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    btrim,
    length,
    lit,
    lower,
    replace,
    trim,
    unbase64,
    unhex,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from loadwright.functions.times import iso_seconds

_INTEGER_PATTERN = r"-?[0-9]++"
_DECIMAL_PATTERN = _INTEGER_PATTERN + r"(?:\.[0-9]++)?"
_DOUBLE_PATTERN = _DECIMAL_PATTERN + r"(?:[eE][-+]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?Z?"
)
_GUID_PATTERN = (
    r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"
)


def _trim_if_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A *+(?:{pattern}) *+\z"), trim(text))


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    return _trim_if_matches(text, _INTEGER_PATTERN).try_cast(data_type)


def parse_decimal(text: Column, data_type: DataType | str) -> Column:
    """Parse a decimal, rounding half up to the target scale."""
    return _trim_if_matches(text, _DECIMAL_PATTERN).try_cast(data_type)


def parse_double(text: Column, data_type: DataType | str = "double") -> Column:
    """Parse a floating-point number, returning null for non-finite values."""
    number = _trim_if_matches(text, _DOUBLE_PATTERN).try_cast(data_type)
    return when(F.abs(number) < float("inf"), number)


def parse_boolean(text: Column) -> Column:
    """Parse 0, 1, true or false (case-insensitive) as a boolean."""
    return _trim_if_matches(text, "0|1|(?i:true|false)").try_cast("boolean")


def parse_time(text: Column, data_type: DataType | str = "timestamp_ntz") -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, allowing a ``T`` separator, up to six fractional digits and a ``Z`` suffix."""
    return _trim_if_matches(text, _TIMESTAMP_PATTERN).try_cast(data_type)


def parse_guid(text: Column) -> Column:
    """Parse a GUID and normalize it to lowercase without braces."""
    return lower(
        btrim(
            _trim_if_matches(text, rf"{_GUID_PATTERN}|\{{{_GUID_PATTERN}\}}"), lit("{}")
        )
    )


def parse_hex(text: Column) -> Column:
    return unhex(_trim_if_matches(text, r"(?:\p{XDigit}{2})++"))


def parse_base64(text: Column) -> Column:
    """Decode a non-empty, padded base64 string that uses the standard alphabet."""
    is_padded = length(trim(text)) % 4 == 0
    return when(is_padded, unbase64(_trim_if_matches(text, "[A-Za-z0-9+/]++={0,2}")))


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse a string as the given scalar type. Binary values must be hex-encoded."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return parse_integer(text, data_type)
        case DecimalType():
            return parse_decimal(text, data_type)
        case DoubleType() | FloatType():
            return parse_double(text, data_type)
        case BooleanType():
            return parse_boolean(text)
        case TimestampNTZType() | TimestampType():
            return parse_time(text, data_type)
        case DateType():
            return _trim_if_matches(text, _DATE_PATTERN).try_cast(data_type)
        case BinaryType():
            return parse_hex(text)
    raise TypeError(f"text cannot be read as {data_type.simpleString()}")


def to_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a string that round-trips through :func:`parse_text`."""
    return to_hex(value) if isinstance(data_type, BinaryType) else value.cast("string")


def to_store_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value for entity stores and lists: True/False, second-precision timestamps and base64 binary."""
    match data_type:
        case BooleanType():
            return when(value, "True").when(~value, "False")
        case TimestampNTZType() | TimestampType() | DateType():
            return iso_seconds(value.cast("timestamp_ntz"))
        case BinaryType():
            return replace(base64(value), lit("\r\n"))
    return value.cast("string")


def to_hex(value: Column) -> Column:
    return lower(F.hex(value))

"""Target schema helpers. Widths, ranges, defaults and identity flags are stored in ``StructField.metadata``."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from loadwright.errors import SchemaError

# Maps database column types that Spark lacks to the equivalent Spark type and its implied constraints.
DATABASE_TYPES = {
    "bit": ("boolean", {}),
    "unsigned tinyint": ("smallint", {"range": [0, 255]}),
    "money": ("decimal(19,4)", {}),
    "smallmoney": ("decimal(10,4)", {}),
    "datetime": ("timestamp_ntz", {}),
    "smalldatetime": ("timestamp_ntz", {}),
    "guid": ("string", {"guid": True}),
    "uniqueidentifier": ("string", {"guid": True}),
    "char": ("string", {}),
    "varchar": ("string", {}),
    "nchar": ("string", {}),
    "nvarchar": ("string", {}),
    "text": ("string", {}),
    "ntext": ("string", {}),
    "xml": ("string", {}),
    "sql_variant": ("string", {}),
    "varbinary": ("binary", {}),
    "image": ("binary", {}),
    "rowversion": ("binary", {"width": 8}),
}

# Type names whose meaning in a database catalog or process definition differs from their meaning in Spark.
CATALOG_TYPES = {"tinyint": "unsigned tinyint", "float": "double"}

# Lossless type widening chains, each ordered from narrowest to widest.
_WIDENINGS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


def normalize_catalog_type(type_name: str) -> str:
    """Convert a type name from a catalog or process definition to the name expected by :func:`column`."""
    return CATALOG_TYPES.get(type_name.lower(), type_name)


def column(
    name: str,
    type_name: str,
    *,
    width: int | None = None,
    truncate: bool | None = None,
    default: str | int | float | bool | None = None,
    identity: bool | None = None,
    stamp: str | None = None,
) -> StructField:
    """Declare a target column.

    :param type_name: a Spark DDL type string, or a key of ``DATABASE_TYPES``.
    :param width: maximum length, in code points for strings or bytes for binary values.
    :param truncate: truncate values that exceed ``width`` instead of rejecting their rows.
    :param default: the value that replaces nulls during a load.
    :param identity: generate sequential values for new rows and ignore incoming values.
    :param stamp: make this an audit column, populated from the named record attribute instead of a file field,
        such as ``file_name``, ``file_path``, ``line_no`` or ``was_cut``.
    """
    spark_type, implied_metadata = DATABASE_TYPES.get(
        type_name.lower(), (type_name, {})
    )
    options = {
        "width": width,
        "truncate": truncate,
        "default": default,
        "identity": identity,
        "stamp": stamp,
    }
    metadata = implied_metadata | {
        key: value for key, value in options.items() if value is not None
    }
    return StructField(name, DataType.fromDDL(spark_type), metadata=metadata)


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a schema, or return an existing schema unchanged."""
    return DataType.fromDDL(schema) if isinstance(schema, str) else schema


def is_wider(new_type: DataType, old_type: DataType) -> bool:
    """Return whether ``new_type`` can represent every value of ``old_type`` within the same numeric type family."""
    if isinstance(new_type, DecimalType) and isinstance(old_type, DecimalType):
        return (
            new_type.precision - old_type.precision
            >= new_type.scale - old_type.scale
            >= 0
        )
    old_name = old_type.simpleString()
    new_name = new_type.simpleString()
    return any(
        old_name in chain and new_name in chain[chain.index(old_name) :]
        for chain in _WIDENINGS
    )


def identity_field(schema: StructType) -> StructField | None:
    return next((field for field in schema if field.metadata.get("identity")), None)


def get_audit_attribute(field: StructField) -> str | None:
    """Return the record attribute that populates an audit column. A FileName column defaults to ``file_name``."""
    return field.metadata.get(
        "stamp", "file_name" if field.name == "FileName" else None
    )


def get_source_fields(schema: StructType) -> list[StructField]:
    """Return the fields that a source must supply, which excludes identity and audit columns."""
    return [
        field
        for field in schema
        if not (field.metadata.get("identity") or get_audit_attribute(field))
    ]


def build_audit_columns(
    schema: StructType, available_attributes: Iterable[str]
) -> list[Column]:
    """Build expressions for the schema's audit columns that can be populated from the available attributes."""
    attributes = set(available_attributes)
    return [
        named(get_audit_attribute(field)).alias(field.name)
        for field in schema
        if get_audit_attribute(field) in attributes
    ]


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or spaces."""
    return col(quoted(name))


def disambiguate_names(
    names: Iterable[str], reserved_names: Iterable[str] = ()
) -> list[str]:
    """Append underscores to make names unique, ignoring case because Spark column names are case-insensitive."""
    seen_names = {name.lower() for name in reserved_names}
    unique_names = []
    for name in names:
        while name.lower() in seen_names:
            name += "_"
        seen_names.add(name.lower())
        unique_names.append(name)
    return unique_names


def require_columns(
    required_columns: Iterable[str], available_columns: Iterable[str], message: str
) -> None:
    """Raise a ``SchemaError`` listing any missing required columns. Matching is case-sensitive."""
    available = set(available_columns)
    if missing := [name for name in required_columns if name not in available]:
        raise SchemaError(f"{message}: {', '.join(missing)}")

"""Convert an entity's property bag, ``array<struct<name, type_name, text_value>>``, to and from the store's XML."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    to_variant_object,
    transform,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from loadwright.functions import xml
from loadwright.functions.arrays import deduplicate_keep_last, let
from loadwright.functions.text import empty_to_null
from loadwright.functions.typed import (
    parse_base64,
    parse_guid,
    parse_text,
    to_store_text,
)
from loadwright.functions.xml import TEXT, element_schema
from loadwright.schema import named

# The store's property types mapped to Spark types. In XML, type names are prefixed with TYPE_PREFIX.
TYPE_PREFIX = "Edm."
PROPERTY_TYPES = {
    "String": StringType(),
    "Binary": BinaryType(),
    "Int32": IntegerType(),
    "Int64": LongType(),
    "Boolean": BooleanType(),
    "DateTime": TimestampNTZType(),
    "Guid": StringType(),
    "Double": DoubleType(),
}

# from_xml requires element names up front, so each properly closed <d:Name> element is first rewritten as a generic
# element whose text is its name, type tag, null flag and content, separated by DEL. An ASCII separator keeps Java
# strings at one byte per character, which makes decoding about 25% faster.
_FIELD_SEPARATOR = "\x7f"
_TYPE_OR_NULL_PATTERN = (
    r"""m:type\s*+=\s*+["']([^"'\x7F]*+)["']|m:null\s*+=\s*+["']([^"'\x7F]*+)["']"""
)
_CONTENT_PATTERN = (
    rf"(?:[^<]++|(?>{xml.CDATA_PATTERN})|(?>{xml.COMMENT_PATTERN})|<(?!/?d:\1[\s/>]))*+"
)
_PROPERTY_ELEMENT_PATTERN = rf"(?s)<d:([\w.\-\P{{ASCII}}]++)((?:\s++(?:{_TYPE_OR_NULL_PATTERN}|{xml.ATTRIBUTE_PATTERN}))*)\s*+(?:/>|>({_CONTENT_PATTERN})</d:\1\s*+>)"
_GENERIC_ELEMENT_REPLACEMENT = (
    f"<d.any$2>{_FIELD_SEPARATOR.join(['$1', '$3', '$4', '$5'])}</d.any>"
)
_ENTRY_SCHEMA = element_schema(
    content=element_schema(**{"m:properties": element_schema(**{"d.any": TEXT})})
)


def _make_property(name: Column, type_name: Column, text: Column) -> Column:
    return struct(
        name.alias("name"), type_name.alias("type_name"), text.alias("text_value")
    )


def decode_properties(payload: Column) -> Column:
    """Parse entity XML into a property bag, keeping the last value per name. Null or malformed XML yields null."""

    def decode_property(parts: Column) -> Column:
        name, type_tag, null_flag, text = (get(parts, index) for index in range(4))
        is_known_type = type_tag.isin(
            [TYPE_PREFIX + known_type for known_type in PROPERTY_TYPES]
        )
        type_name = when(is_known_type, substring_index(type_tag, ".", -1)).otherwise(
            "String"
        )
        return _make_property(name, type_name, when(lower(null_flag) != "true", text))

    def extract_properties(entry: Column) -> Column:
        raw_properties = xml.children(entry["content"], "m:properties", "d.any")
        properties = transform(
            transform(raw_properties, lambda text: split(text, _FIELD_SEPARATOR, 4)),
            decode_property,
        )
        return when(entry.isNotNull(), deduplicate_keep_last(properties, "name"))

    return let(
        xml.parse_xml(
            regexp_replace(
                payload, _PROPERTY_ELEMENT_PATTERN, _GENERIC_ELEMENT_REPLACEMENT
            ),
            "entry",
            _ENTRY_SCHEMA,
        ),
        extract_properties,
    )


def properties_to_map(properties: Column) -> Column:
    """Convert a property bag to a map from property name to text value."""
    return map_from_arrays(properties["name"], properties["text_value"])


def parse_property(text: Column, type_name: str) -> Column:
    """Parse a property's text as the given type. Return null if it is invalid."""
    if type_name == "Guid":
        return parse_guid(text)
    return (
        parse_base64(text)
        if type_name == "Binary"
        else parse_text(text, PROPERTY_TYPES[type_name])
    )


def properties_variant(properties: Column) -> Column:
    """Convert a property bag to a VARIANT object. Each value is parsed as its tagged type, falling back to text."""

    def to_variant(item: Column) -> Column:
        text = item["text_value"]
        candidates = [
            when(item["type_name"] == name, parse_property(text, name))
            for name in PROPERTY_TYPES
        ]
        return coalesce(*(value.cast("variant") for value in [*candidates, text]))

    return to_variant_object(
        map_from_arrays(properties["name"], transform(properties, to_variant))
    )


def get_property_type(field: StructField) -> str:
    """Return the property type for a column. Decimals are stored as strings because Double would lose precision."""
    match field.dataType:
        case LongType():
            return "Int64"
        case IntegralType():
            return "Int32"
        case DoubleType() | FloatType():
            return "Double"
        case BooleanType():
            return "Boolean"
        case TimestampNTZType() | TimestampType() | DateType():
            return "DateTime"
        case BinaryType():
            return "Binary"
    return "Guid" if field.metadata.get("guid") else "String"


def _serialize_field(field: StructField) -> Column:
    return empty_to_null(to_store_text(named(field.name), field.dataType))


def encode_properties(fields: list[StructField]) -> Column:
    """Encode columns as a property bag, preserving fractional seconds. The store treats empty strings as null."""

    def serialize(field: StructField) -> Column:
        if get_property_type(field) != "DateTime":
            return _serialize_field(field)
        return replace(
            named(field.name).cast("timestamp_ntz").cast("string"), lit(" "), lit("T")
        )

    return array(
        *(
            _make_property(
                lit(field.name), lit(get_property_type(field)), serialize(field)
            )
            for field in fields
        )
    )


def properties_xml(
    partition_key: Column, row_key: Column, fields: list[StructField]
) -> Column:
    """Serialize the keys (untagged) and columns (type-tagged) as the XML elements the store expects."""

    def format_key(name: str, value: Column) -> Column:
        return concat_ws(
            "",
            lit(f"<d:{name}>"),
            xml.escape_xml(value.cast("string")),
            lit(f"</d:{name}>"),
        )

    def format_property(field: StructField) -> Column:
        start_tag = f'<d:{field.name} m:type="{TYPE_PREFIX}{get_property_type(field)}"'
        text = _serialize_field(field)
        text = xml.escape_xml(text) if isinstance(field.dataType, StringType) else text
        element = concat(lit(f"{start_tag}>"), text, lit(f"</d:{field.name}>"))
        return coalesce(element, lit(f'{start_tag} m:null="true"/>'))

    return concat(
        format_key("PartitionKey", partition_key),
        format_key("RowKey", row_key),
        *map(format_property, fields),
    )

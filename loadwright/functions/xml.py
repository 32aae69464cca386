"""Parse XML documents into nested columns.

Parsing is delegated to ``from_xml``, which ignores the root element's name and any content after the root, matches
names case-insensitively, and rejects very long attribute values. :func:`parse_xml` preprocesses the text to work
around these limitations.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    concat,
    expr,
    flatten,
    from_xml,
    lit,
    regexp_replace,
    replace,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from loadwright.functions.arrays import let, null_to_empty_array
from loadwright.functions.text import literal_pattern

TEXT = StringType()

# XML's five predefined entities. The ampersand comes first to avoid double escaping.
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&apos;"}

_NAME_PATTERN = r"[^\s=<>/]++"
_VALUE_PATTERN = r"""\s*+=\s*+(?:"[^"]*+"|'[^']*+')"""
ATTRIBUTE_PATTERN = _NAME_PATTERN + _VALUE_PATTERN
COMMENT_PATTERN = r"<!--.*?-->"
CDATA_PATTERN = r"<!\[CDATA\[.*?\]\]>"

# Unicode reserves this code point for internal use, which makes it suitable as a sentinel.
NONCHARACTER = "\ufdd0"

# The parser allows 524,288 UTF-16 code units per attribute, and one character can take two.
_LONG_VALUE_THRESHOLD = 250_000
# Text content is tokenized with the preceding markup, so a token that starts with a quote is an attribute value.
_TOKEN_PATTERN = rf'(?s)(?>{COMMENT_PATTERN}|{CDATA_PATTERN}|<\?.*?\?>|>)[^<]*+|"[^"<]*+"|\x27[^\x27<]*+\x27|[^"\x27][^"\x27<>]*+|.'
_PROLOG_PATTERN = (
    r"(?s)\A\x{FEFF}?(?:<\?xml\s++version[^>]*+>)?"
    rf"(?:(?:\s++|(?>{COMMENT_PATTERN}))*+<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*+)?>)?"
)
_WRAPPER_TAG = "whole.document"
_PARSER_OPTIONS = {
    "attributePrefix": "@",
    "valueTag": "#text",
    "wildcardColName": "#other",
    "columnNameOfCorruptRecord": "#error",
    "ignoreSurroundingSpaces": "false",
}


def element_schema(*attributes: str, **children: DataType) -> StructType:
    """Build the read schema for an element. Attributes become ``@name`` strings and children become arrays.

    Each child is a nested :func:`element_schema`, or ``TEXT`` to read its text content.
    """
    return StructType(
        [StructField(f"@{name}", TEXT) for name in attributes]
        + [
            StructField(name, ArrayType(child_type))
            for name, child_type in children.items()
        ]
    )


def children(elements: Column, *path: str) -> Column:
    """Return all descendants at ``path`` from an array of parsed elements, in document order."""
    for name in path:
        elements = flatten(array_compact(elements[name]))
    return null_to_empty_array(elements)


def parse_xml(text: Column, root: str, schema: StructType) -> Column:
    """Parse the root element into a struct. Return null if the XML is malformed or has a different root."""

    def extract_root(parsed: Column) -> Column:
        has_single_root = (
            _is_clean(parsed) & parsed["#other"].isNull() & (size(parsed[root]) == 1)
        )
        return when(has_single_root, parsed[root][0])

    def parse(preprocessed: Column) -> Column:
        document = _parse_wrapped(
            _mask_case_variants(
                preprocessed["text"], {root} | _collect_schema_names(schema)
            ),
            {root: schema},
        )
        return _restore_long_values(
            let(document, extract_root), preprocessed["taken"], schema
        )

    return let(_extract_long_values(strip_prolog(text)), parse)


def is_well_formed(text: Column) -> Column:
    document = _parse_wrapped(_extract_long_values(strip_prolog(text))["text"], {})
    return let(
        document,
        lambda parsed: _is_clean(parsed) & size(parsed["#other"]).eqNullSafe(1),
    )


def strip_prolog(text: Column) -> Column:
    """Remove the byte order mark, XML declaration and DOCTYPE. Custom entities are never expanded."""
    return regexp_replace(text, _PROLOG_PATTERN, "")


def _extract_long_values(text: Column) -> Column:
    """Replace attribute values that are too long for the parser with placeholders.

    Returns a struct of the rewritten ``text`` and the extracted values (``taken``). Values that cannot be decoded
    are left in place so that the document is still detected as malformed. This is written in SQL because building
    the expression through the Column API takes longer than most queries spend on parsing.
    """
    normalized_sql = (
        r"regexp_replace(regexp_replace(piece, r'\A.|.\z', ''), r'\r\n|[\t\r\n]', ' ')"
    )
    element_sql = (
        f"concat('<a><v>', replace({normalized_sql}, '>', '&gt;'), '</v></a>')"
    )
    decoded_sql = f"from_xml({element_sql}, 'v string', map('ignoreSurroundingSpaces', 'false')).v"
    tokens_sql = rf"""transform(regexp_extract_all(text, r'{_TOKEN_PATTERN}', 0), (piece, number) -> transform(
        array(if(piece RLIKE r'(?s)\A["\x27].{{{_LONG_VALUE_THRESHOLD}}}', {decoded_sql}, NULL)),
        value -> struct(if(value IS NULL, piece, concat('"{NONCHARACTER}', number, '"')) AS text, value))[0])"""
    reassemble_sql = "pieces -> struct(array_join(pieces.text, '') AS text, filter(pieces, p -> p.value IS NOT NULL) AS taken)"
    extracted_sql = f"transform(array({tokens_sql}), {reassemble_sql})[0]"
    unchanged_sql = "struct(text, array() AS taken)"
    extract_if_long = expr(
        f"text -> if(octet_length(text) > {_LONG_VALUE_THRESHOLD}, {extracted_sql}, {unchanged_sql})"
    )
    return call_function("transform", array(text), extract_if_long)[0]


def _restore_long_values(
    parsed: Column, long_values: Column, schema: StructType
) -> Column:
    """Replace the placeholders in a parsed struct with their original values.

    Placeholders are identical in JSON and XML, so a JSON round trip can replace them at any nesting depth.
    """
    restored_json_sql = r"replace(to_json(parsed), one.text, regexp_replace(to_json(array(one.value)), r'\A.|.\z', ''))"
    schema_json = schema.json().replace("'", r"\u0027")
    merge_sql = f"(parsed, one) -> from_json({restored_json_sql}, r'{schema_json}', map('maxStringLen', '{2**31 - 1}'))"
    return call_function("aggregate", long_values, parsed, expr(merge_sql))


def escape_xml(text: Column) -> Column:
    for char, entity in ESCAPES.items():
        text = replace(text, lit(char), lit(entity))
    return text


def _parse_wrapped(text: Column, root_schemas: dict[str, DataType]) -> Column:
    """Parse the text inside a wrapper element so that the root and any siblings are read as ordinary children."""
    schema = element_schema(**root_schemas, **{"#other": TEXT, "#text": TEXT}).add(
        "#error", TEXT
    )
    return from_xml(
        concat(lit(f"<{_WRAPPER_TAG}>"), text, lit(f"</{_WRAPPER_TAG}>")),
        schema,
        _PARSER_OPTIONS,
    )


def _is_clean(parsed: Column) -> Column:
    return parsed["#error"].isNull() & parsed["#text"].isNull()


def _collect_schema_names(data_type: DataType) -> set[str]:
    if isinstance(data_type, ArrayType):
        return _collect_schema_names(data_type.elementType)
    if isinstance(data_type, StructType):
        return {
            name
            for field in data_type
            for name in {field.name} | _collect_schema_names(field.dataType)
        }
    return set()


def _build_case_variant_pattern(names: list[str]) -> str:
    """Build a regex that matches case variants of ``names`` but not their exact spellings."""
    if len({name.lower() for name in names}) < len(names):
        raise ValueError("names that differ only in case cannot be read in one pass")
    names_pattern = "|".join(map(literal_pattern, names))
    return rf"(?!(?:{names_pattern})[\s=/>])(?{'i' if names_pattern.isascii() else 'iu'}:{names_pattern})(?=[\s=/>])"


def _mask_case_variants(text: Column, names: set[str]) -> Column:
    """Mask element and attribute names that differ from ``names`` only in case.

    Each such name is repeated (``step`` becomes ``stepstep``) so that it no longer matches the schema.
    """
    tag_variants = _build_case_variant_pattern(
        [name for name in sorted(names) if not name.startswith("@")]
    )
    pattern = rf"(?s)<(?:{CDATA_PATTERN[1:]}|/?({tag_variants}))"
    if not (attributes := [name[1:] for name in sorted(names) if name.startswith("@")]):
        return regexp_replace(text, pattern, "$0$1")
    attribute_variants = _build_case_variant_pattern(attributes)
    tag_prefix = rf"(?:<[^\s<>/!?]++|\G{_VALUE_PATTERN})"
    pattern += rf"|{tag_prefix}(?:\s++(?!{attribute_variants}){_NAME_PATTERN}{_VALUE_PATTERN})*+\s++({attribute_variants})"
    return regexp_replace(text, pattern, "$0$1$2")

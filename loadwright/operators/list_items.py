"""Read list items: filter by folder scope, and project, parse and decode their sparse text fields."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    raise_error,
    shiftright,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from loadwright.errors import SchemaDriftError, SchemaError
from loadwright.functions import multivalue
from loadwright.functions.arrays import has_duplicates, let, prevent_pushdown
from loadwright.functions.cultures import Culture, normalize_culture_name, find_culture
from loadwright.functions.list_fields import (
    encode_field,
    get_field_kind,
    field_value,
    is_folder,
    item_path,
    make_field_pair,
    parse_regional_field,
    normalize_fields,
    read_field,
)
from loadwright.functions.text import blank_to_null
from loadwright.functions.typed import parse_integer
from loadwright.operators import list_catalog
from loadwright.operators.joins import lookup_join
from loadwright.operators.list_catalog import FIELD_KEY
from loadwright.operators.rejects import (
    ERROR_COLUMN,
    RAW_RECORD_COLUMN,
    error_struct,
    updated_marker_columns,
    filter_valid_rows,
    origin,
)
from loadwright.schema import disambiguate_names, named
from loadwright.storage.scratch import materialize_with_metric

ITEM_KEY = ["list_name", "item_id"]

_DUPLICATE_WRITE_MESSAGE = "two columns would write field: "

# Maps each value column of typed_values to the field kinds it holds.
_VALUE_COLUMNS = {
    "bool_value": ["boolean"],
    "int_value": ["integer"],
    "number_value": ["number"],
    "time_value": ["time"],
    "text_value": ["guid", "text"],
}


def with_path_columns(items: DataFrame) -> DataFrame:
    """Add item_path, is_top_level and is_folder. An item without a path is top-level."""
    with_paths = items.withColumns({"item_path": item_path(), "is_folder": is_folder()})
    return with_paths.withColumn(
        "is_top_level", expr("item_path IS NULL OR item_path NOT LIKE '%/%/%'")
    )


def in_scope(recursive: Column, include_folders: Column) -> Column:
    """Return whether an item is in the folder scope. Requires the columns added by :func:`with_path_columns`."""
    return (recursive | col("is_top_level")) & (include_folders | ~col("is_folder"))


def filter_by_folder_scope(
    items: DataFrame, recursive: bool = False, include_folders: bool = False
) -> DataFrame:
    """Return the top-level items, or the whole tree if ``recursive``, optionally including folders."""
    return (
        with_path_columns(items)
        .filter(in_scope(lit(recursive), lit(include_folders)))
        .select(items.columns)
    )


def _item_field_values(items: DataFrame, fields: DataFrame) -> DataFrame:
    """Return one row per item and given field of its list; text is null if the value is missing or blank."""
    value_maps = items.select(
        *ITEM_KEY,
        map_from_entries(normalize_fields(col("field_values"))).alias("texts"),
    )
    item_fields = lookup_join(value_maps, fields, ["list_name"]).withColumn(
        "text", try_element_at("texts", "field_name")
    )
    return item_fields.withColumn("text", blank_to_null(col("text"))).drop("texts")


def explode_field_values(items: DataFrame) -> DataFrame:
    """Explode field_values into one row per item and field, with field_name and field_value."""
    values = items.select(*ITEM_KEY, inline(normalize_fields(col("field_values"))))
    return values.withColumnsRenamed({"name": "field_name", "value": "field_value"})


def _id_rows(items: DataFrame) -> DataFrame:
    return items.selectExpr(
        *ITEM_KEY, "'ID' AS field_name", "string(item_id) AS field_value"
    )


def _non_blank_field_values(items: DataFrame, fields: DataFrame) -> DataFrame:
    """Return the non-blank values of the given fields, as text."""
    values = (
        explode_field_values(items)
        .withColumn("text", blank_to_null(col("field_value")))
        .drop("field_value")
    )
    return lookup_join(
        values.filter(isnotnull("text")),
        fields.select(*FIELD_KEY),
        FIELD_KEY,
        "left_semi",
    )


def _encoding_flags() -> dict[str, Column]:
    return {
        "is_lookup": list_catalog.is_lookup(),
        "is_choice": list_catalog.has_plain_choices(),
    }


def _check_schema_drift(expected: DataFrame, fields: DataFrame) -> None:
    missing, count = materialize_with_metric(
        list_catalog.detect_schema_drift(expected, fields), F.count("*")
    )
    if count:
        examples = ", ".join(map(".".join, missing.orderBy(*FIELD_KEY).take(5)))
        raise SchemaDriftError(
            f"schema drift, the catalog has lost {count} expected columns, such as {examples}",
            missing,
        )


def project_view(
    items: DataFrame,
    fields: DataFrame,
    include_hidden: bool = False,
    decode_lookups: bool = False,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Return one row per item and column of its list's view, with ID as column 1.

    :param decode_lookups: return lookup and choice values newline-separated instead of as raw text.
    :param expected: the (list_name, field_name) columns a consumer relies on; a missing one raises SchemaDriftError.
    """
    if expected is not None:
        _check_schema_drift(expected, fields)
    view = list_catalog.numbered_view_fields(fields, include_hidden).withColumns(
        _encoding_flags()
    )
    columns = view.select(*FIELD_KEY, "column_no", "is_lookup", "is_choice")
    value = text = col("text")
    if decode_lookups:
        decoded = when(col("is_lookup"), multivalue.lookup_values(text))
        value = decoded.when(
            col("is_choice"), multivalue.choice_values(text)
        ).otherwise(text)
    non_id_rows = _item_field_values(items, columns).select(
        *ITEM_KEY, "column_no", "field_name", value.alias("field_value")
    )
    return non_id_rows.unionByName(_id_rows(items).withColumn("column_no", lit(1)))


def project_writable(items: DataFrame, fields: DataFrame) -> DataFrame:
    """Return one row per value that a list accepts: ID, FsObjType and the writable fields."""
    values = lookup_join(
        explode_field_values(items),
        list_catalog.writable_fields(fields),
        FIELD_KEY,
        "left",
    )
    accepted = values.filter(
        "field_name <> 'ID' AND (kind IS NOT NULL OR field_name = 'FsObjType')"
    )
    id_rows = _id_rows(items)
    return id_rows.union(accepted.select(id_rows.columns))


def _field_kinds(fields: DataFrame) -> DataFrame:
    return fields.select(
        *FIELD_KEY, "culture", get_field_kind(col("field_type")).alias("kind")
    )


def _typed_value_columns() -> dict[str, Column]:
    text = col("text")
    kind = col("kind")
    culture = col("culture")
    return {
        name: coalesce(
            *(
                when(kind == kind_name, read_field(text, kind_name, culture))
                for kind_name in kind_names
            )
        )
        for name, kind_names in _VALUE_COLUMNS.items()
    }


def typed_values(items: DataFrame, fields: DataFrame) -> DataFrame:
    """Return one row per item and non-ID catalog field, with the parsed value in the column for the field's kind."""
    is_valid = expr(
        " OR ".join(
            ["text IS NULL", *(f"{name} IS NOT NULL" for name in _VALUE_COLUMNS)]
        )
    )
    typed = _item_field_values(
        items, _field_kinds(fields.filter("field_name <> 'ID'"))
    ).withColumns(_typed_value_columns())
    return typed.select(
        *ITEM_KEY, "field_name", "kind", *_VALUE_COLUMNS, is_valid.alias("is_valid")
    )


def non_blank_typed_values(items: DataFrame, fields: DataFrame) -> DataFrame:
    """Like :func:`typed_values`, but for non-blank fields only, and including their text and culture."""
    non_blank = (
        explode_field_values(items)
        .withColumn("text", blank_to_null(col("field_value")))
        .filter(isnotnull("text"))
    )
    return lookup_join(
        non_blank.drop("field_value"), _field_kinds(fields), FIELD_KEY
    ).withColumns(_typed_value_columns())


def values_to_changes(values: DataFrame) -> DataFrame:
    """Convert :func:`non_blank_typed_values` rows to one modify per item, encoded by field kind and culture.

    Only the value columns present in ``values`` are used, and rows where they are all null are skipped.
    """
    value_types = {
        field.name: field.dataType
        for field in values.schema
        if field.name in _VALUE_COLUMNS
    }
    text = coalesce(
        *(
            encode_field(col(name), data_type, col("kind"), col("culture"))
            for name, data_type in value_types.items()
        )
    )
    encoded = values.select(
        *ITEM_KEY, "field_name", prevent_pushdown(text).alias("text")
    ).filter(isnotnull("text"))
    changes = encoded.groupBy(*ITEM_KEY).agg(
        collect_list(make_field_pair(col("field_name"), col("text"))).alias(
            "field_values"
        )
    )
    return changes.withColumns(
        {"change_id": col("item_id"), "change_kind": lit("modify")}
    )


class ListColumn(NamedTuple):
    """Describes how to read one column of a list's table. ``decode`` transforms the raw text before it is parsed.

    ``culture`` is the culture named in the catalog. ``region`` overrides it when set.
    """

    field: str
    kind: str = "text"
    culture: str = "en-US"
    decode: Callable[[Column], Column] | None = None
    region: Culture | None = None

    def cultures(self) -> tuple[Column, Column | None]:
        return lit(self.culture), self.region and self.region.column()


def view_columns(
    fields: DataFrame,
    list_name: str,
    include_hidden: bool = False,
    decode_lookups: bool = False,
) -> dict[str, ListColumn]:
    """Return one list's view columns keyed by display name, ID first, for :func:`with_typed_columns`."""
    list_fields = fields.filter(col("list_name") == list_name)
    named_fields = list_fields.join(
        list_catalog.output_names(list_fields, include_hidden=include_hidden), FIELD_KEY
    )
    ordered_fields = named_fields.filter("field_name <> 'ID'").orderBy(
        "view_no", "field_name"
    )
    field_rows = ordered_fields.withColumns(
        {"kind": get_field_kind(col("field_type")), **_encoding_flags()}
    ).collect()
    columns = {"ID": ListColumn("ID", "integer")}
    for name, row in zip(
        disambiguate_names(
            [row.output_name for row in field_rows], ["ID", *ITEM_KEY, "field_values"]
        ),
        field_rows,
    ):
        decode = (
            multivalue.lookup_values
            if row.is_lookup
            else multivalue.choice_values if row.is_choice else None
        )
        should_decode = decode_lookups and row.kind == "text"
        columns[name] = ListColumn(
            row.field_name, row.kind, row.culture, decode if should_decode else None
        )
    return columns


def with_typed_columns(
    items: DataFrame, columns: Mapping[str, ListColumn]
) -> DataFrame:
    """Replace field_values with typed columns for one list's items. Invalid values flag a conversion error."""
    text_cols, value_cols, invalid_checks = {}, {}, []
    for name, column in columns.items():
        text_name = f"_text{len(text_cols)}"
        text = let(field_value(column.field), blank_to_null)
        text_cols[text_name] = column.decode(text) if column.decode else text
        value_cols[name] = read_field(col(text_name), column.kind, *column.cultures())
        invalid_checks.append(when(isnotnull(text_name) & isnull(named(name)), name))
    typed = (
        items.withColumns(text_cols)
        .withColumns(value_cols)
        .withColumn("_invalid", array_compact(array(*invalid_checks)))
    )
    first_error = when(
        size("_invalid") > 0,
        error_struct("conversion", get("_invalid", 0), size("_invalid")),
    )
    return typed.withColumns(updated_marker_columns(items, first_error)).drop(
        "field_values", "_invalid", *text_cols
    )


def with_localized_columns(
    items: DataFrame, columns: Mapping[str, ListColumn], cultures: Mapping[str, str]
) -> DataFrame:
    """Return the items of the lists in ``cultures`` with a ``culture`` column and typed columns parsed in that culture.

    Missing and blank fields are null. An item with invalid values is flagged with its first invalid field and text.
    """
    culture_names = {
        list_name: normalize_culture_name(culture)
        for list_name, culture in cultures.items()
    }
    culture_map = create_map(
        *(lit(text) for entry in culture_names.items() for text in entry)
    )
    region_map = create_map(
        *(
            part
            for name in {*culture_names.values()}
            for part in (lit(name), find_culture(name).column())
        )
    )
    text_cols = {
        f"_text{index}": let(field_value(column.field), blank_to_null)
        for index, column in enumerate(columns.values())
    }
    value_cols, invalid_checks = {}, []
    for (name, column), text in zip(columns.items(), map(col, text_cols)):
        value_cols[name] = parse_regional_field(text, column.kind, col("_region"))
        error_detail = struct(lit(column.field).alias("field"), text.alias("text"))
        invalid_checks.append(when(isnotnull(text) & isnull(named(name)), error_detail))
    first_invalid = get("_invalid", 0)
    has_invalid = size("_invalid") > 0
    item = col("_item")
    return (
        items.filter(col("list_name").isin(list(culture_names)))
        .withColumns(
            {"culture": culture_map[col("list_name")], "_item": struct(*ITEM_KEY)}
        )
        .withColumns(text_cols | {"_region": region_map[col("culture")]})
        .withColumns(value_cols)
        .withColumn("_invalid", array_compact(array(*invalid_checks)))
        .withColumn(
            ERROR_COLUMN,
            when(
                has_invalid,
                error_struct("conversion", first_invalid["field"], size("_invalid")),
            ),
        )
        .withColumn(
            RAW_RECORD_COLUMN,
            when(
                has_invalid,
                origin(item["list_name"], item["item_id"], first_invalid["text"]),
            ),
        )
        .drop("field_values", "_item", "_region", "_invalid", *text_cols)
    )


def filter_items(
    items: DataFrame, columns: Mapping[str, ListColumn], predicate: Column | str
) -> DataFrame:
    """Return the items whose typed columns are all valid and satisfy the predicate."""
    return filter_valid_rows(with_typed_columns(items, columns), predicate)


def decode_lookups(items: DataFrame, fields: DataFrame) -> DataFrame:
    """Return the newline-separated IDs and values of every non-blank lookup field."""
    text = col("text")
    return _non_blank_field_values(
        items, fields.filter(list_catalog.is_lookup())
    ).select(
        *ITEM_KEY,
        "field_name",
        multivalue.lookup_ids(text).alias("lookup_ids"),
        multivalue.lookup_values(text).alias("lookup_values"),
        shiftright(size(multivalue.tokens(text)), 1).alias("pair_count"),
    )


def explode_lookups(items: DataFrame, fields: DataFrame) -> DataFrame:
    """Build a bridge table with one row per ID in each lookup field; lookup_id is null if not a valid integer."""
    values = _non_blank_field_values(items, fields.filter(list_catalog.is_lookup()))
    tokenized = values.withColumn(
        "tokens", prevent_pushdown(multivalue.tokens(col("text")))
    ).filter(size("tokens") >= 2)
    return tokenized.withColumn(
        "at", expr("explode(sequence(0, size(tokens) - 1, 2))")
    ).select(
        *ITEM_KEY,
        "field_name",
        expr("int(at DIV 2) + 1").alias("pair_no"),
        parse_integer(get("tokens", "at")).alias("lookup_id"),
        get("tokens", col("at") + 1).alias("lookup_value"),
    )


def decode_choices(items: DataFrame, fields: DataFrame) -> DataFrame:
    """Build a bridge table with one row per selected choice."""
    return (
        _non_blank_field_values(items, fields.filter(list_catalog.has_plain_choices()))
        .select(
            *ITEM_KEY,
            "field_name",
            posexplode(multivalue.tokens(col("text"))).alias("index", "choice"),
        )
        .selectExpr(*ITEM_KEY, "field_name", "index + 1 AS choice_no", "choice")
    )


def _check_duplicate_writes(field_mapping: Mapping[str, str]) -> None:
    if duplicates := [
        name for name, count in Counter(field_mapping.values()).items() if count > 1
    ]:
        raise SchemaError(_DUPLICATE_WRITE_MESSAGE + ", ".join(duplicates))


def rename_fields(df: DataFrame, field_mapping: Mapping[str, str] | None) -> DataFrame:
    """Rename fields in the field_values of items or changes. Raises an error if two end up with the same name."""
    if not field_mapping:
        return df
    _check_duplicate_writes(field_mapping)

    def rename_field(field: Column) -> Column:
        new_names = [
            when(field["name"] == old, new) for old, new in field_mapping.items()
        ]
        return make_field_pair(coalesce(*new_names, field["name"]), field["value"])

    def check_unique_names(fields: Column) -> Column:
        duplicates = F.filter(
            fields["name"],
            lambda name, index: array_position(fields["name"], name) <= index,
        )
        error = raise_error(
            concat(lit(_DUPLICATE_WRITE_MESSAGE), array_join(duplicates, ", "))
        )
        return when(has_duplicates(fields["name"]), error).otherwise(fields)

    return df.withColumn(
        "field_values",
        let(
            transform(normalize_fields(col("field_values")), rename_field),
            check_unique_names,
        ),
    )


def describe_fields(
    fields: DataFrame, list_name: str, field_names: Iterable[str]
) -> dict[str, ListColumn]:
    """Return the kind and culture of each requested field that exists in the list's catalog."""
    matched_fields = _field_kinds(fields).filter(
        (col("list_name") == list_name) & col("field_name").isin(list(field_names))
    )
    return {
        row.field_name: ListColumn(row.field_name, row.kind, row.culture)
        for row in matched_fields.collect()
    }


def encode_fields(
    df: DataFrame,
    field_mapping: Mapping[str, str],
    field_specs: Mapping[str, ListColumn],
) -> Column:
    """Encode table columns as field_values, omitting nulls. ``field_mapping`` maps columns to their target fields.

    Fields in ``field_specs`` are encoded according to their kind and culture.
    """
    _check_duplicate_writes(field_mapping)

    def encode_column(name: str, spec: ListColumn) -> Column:
        text = encode_field(
            named(name), df.schema[name].dataType, lit(spec.kind), *spec.cultures()
        )
        return make_field_pair(spec.field, text)

    pairs = [
        encode_column(name, field_specs.get(field, ListColumn(field)))
        for name, field in field_mapping.items()
    ]
    return F.filter(array(*pairs), lambda pair: isnotnull(pair["value"]))

"""Convert between table rows and entities, which are keyed, schemaless collections of typed properties."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    get,
    inline,
    isnull,
    lit,
    size,
    try_element_at,
    when,
)

from loadwright.functions.arrays import let, prevent_pushdown
from loadwright.functions.properties import (
    PROPERTY_TYPES,
    decode_properties,
    encode_properties,
    parse_property,
    properties_variant,
    properties_to_map,
)
from loadwright.operators.rejects import (
    ERROR_COLUMN,
    RAW_RECORD_COLUMN,
    data_columns,
    error_struct,
    origin,
    reject_where,
)
from loadwright.schema import disambiguate_names
from loadwright.sizing import spread

ENTITY_KEY = ["store_table", "partition_key", "row_key"]


def decode_entities(entities: DataFrame) -> DataFrame:
    """Deduplicate entities by key and decode their properties, flagging those with a null or malformed payload."""
    properties = decode_properties(col("payload"))
    if "properties" in entities.columns:
        properties = coalesce("properties", properties)
    return (
        spread(entities.dropDuplicates(ENTITY_KEY))
        .withColumn("properties", prevent_pushdown(properties))
        .select(
            *ENTITY_KEY,
            "properties",
            when(isnull("properties"), error_struct("unreadable")).alias(ERROR_COLUMN),
            origin(concat_ws("/", *ENTITY_KEY), None, col("payload")).alias(
                RAW_RECORD_COLUMN
            ),
        )
    )


def explode_properties(decoded_df: DataFrame) -> DataFrame:
    """Return one row per entity and property."""
    return decoded_df.select(*ENTITY_KEY, inline("properties")).withColumnRenamed(
        "name", "property"
    )


def discover_columns(decoded_df: DataFrame) -> DataFrame:
    """Infer each store table's schema from all of its entities. Properties with mixed types fall back to String."""
    inferred_type = when(size("types") == 1, get("types", 0)).otherwise("String")
    spark_types = [
        when(inferred_type == name, data_type.simpleString())
        for name, data_type in PROPERTY_TYPES.items()
    ]
    return (
        explode_properties(decoded_df)
        .groupBy("store_table", "property", "type_name")
        .agg(
            count("*").alias("entities"), count_if(isnull("text_value")).alias("nulls")
        )
        .groupBy("store_table", "property")
        .agg(
            collect_set("type_name").alias("types"),
            F.sum("entities").alias("entity_count"),
            F.sum("nulls").alias("null_count"),
        )
        .select(
            "store_table",
            "property",
            inferred_type.alias("type_name"),
            coalesce(*spark_types).alias("column_type"),
            size("types").alias("type_count"),
            "entity_count",
            "null_count",
        )
    )


def pivot_entities(
    decoded_df: DataFrame,
    declared_types: Mapping[str, str] | None = None,
    discover: bool | int = True,
    rest: str | None = None,
) -> DataFrame:
    """Pivot the properties of one store table's entities into typed columns; missing or invalid values become null.

    :param declared_types: property types by name. These columns always exist with that type, regardless of the data.
    :param discover: whether undeclared properties also get columns, or how many of the most frequent ones do.
        Discovery takes an extra pass over the data, so ``decoded_df`` should be materialized first.
    :param rest: the name of a VARIANT column for all properties without a dedicated column. Their names are never
        collected to the driver, and the query plan is the same however many there are.
    """
    property_types = dict(declared_types or {})
    if discover:
        undeclared_df = discover_columns(decoded_df).filter(
            ~col("property").isin(list(property_types))
        )
        selected_df = (
            undeclared_df
            if discover is True
            else undeclared_df.orderBy(desc("entity_count"), "property").limit(discover)
        )
        property_types |= dict(
            sorted(selected_df.select("property", "type_name").collect())
        )
    column_names = disambiguate_names(
        property_types, [*decoded_df.columns, *filter(None, [rest])]
    )
    columns = {
        column_name: parse_property(try_element_at("properties", lit(name)), type_name)
        for column_name, (name, type_name) in zip(column_names, property_types.items())
    }
    if rest:
        remaining_properties = F.filter(
            "properties", lambda prop: ~prop["name"].isin(list(property_types))
        )
        decoded_df = decoded_df.withColumn(
            rest, let(remaining_properties, properties_variant)
        )
    property_map_df = decoded_df.withColumn(
        "properties", properties_to_map(col("properties"))
    )
    return property_map_df.withColumns(columns).drop("store_table", "properties")


def add_entity_key(
    df: DataFrame, store_table: str, partition_key: Column, row_key: Column
) -> DataFrame:
    """Add the entity key columns to table rows, flagging rows with a null partition key or row key."""
    keyed_df = df.withColumns(
        {
            "store_table": lit(store_table),
            "partition_key": partition_key.cast("string"),
            "row_key": row_key.cast("string"),
        }
    )
    return reject_where(
        keyed_df, isnull("partition_key") | isnull("row_key"), "missing_key"
    )


def encode_entities(keyed_df: DataFrame, excluded_columns: list[str]) -> DataFrame:
    """Encode keyed table rows as entities. Non-key data columns become properties, except ``excluded_columns``."""
    property_names = [
        name
        for name in data_columns(keyed_df)
        if name not in (*ENTITY_KEY, *excluded_columns)
    ]
    return keyed_df.select(
        *ENTITY_KEY,
        encode_properties([keyed_df.schema[name] for name in property_names]).alias(
            "properties"
        ),
    )

"""Jobs that move data between an entity store export and warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, try_element_at, when

from loadwright import (
    REPLACE,
    EntitySource,
    EntityTarget,
    Flow,
    FrameSource,
    TableTarget,
    Warehouse,
    run_tasks,
)
from loadwright.control_tables import ENTITY_LAYOUT, ENTITY_STORE_SCHEMA
from loadwright.functions.properties import properties_xml, properties_to_map
from loadwright.functions.typed import to_hex
from loadwright.jobs.inputs import InputTables
from loadwright.operators.entities import (
    ENTITY_KEY,
    decode_entities,
    discover_columns,
    explode_properties,
)
from loadwright.plans.merges import stage_insert_if_absent
from loadwright.sizing import estimated_bytes
from loadwright.storage.probes import lookup_rows
from loadwright.storage.table import Table

# Meter properties required by downstream reports, with their expected types.
METER_PROPERTIES = {
    "Label": "String",
    "Reading": "Double",
    "Pulses": "Int64",
    "Channel": "Int32",
    "Active": "Boolean",
    "ReadAt": "DateTime",
    "DeviceId": "Guid",
    "Frame": "Binary",
    "Grade": "String",
}


def _insert_missing_entities(
    warehouse: Warehouse, exported_entities: DataFrame
) -> Table:
    """Insert exported entities that are not yet in the warehouse's entity store, and return the store table."""
    store = warehouse.table("entities").ensure(
        ENTITY_STORE_SCHEMA,
        layout=ENTITY_LAYOUT.sized_for(estimated_bytes(exported_entities)),
    )
    with store.change() as change:
        stage_insert_if_absent(
            store,
            change,
            exported_entities.dropDuplicates(ENTITY_KEY).to(store.schema),
            ENTITY_KEY,
        )
    return store


def entity_property_decode(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return one row per entity and property, with its type and text value. Malformed payloads are quarantined."""
    decoded = decode_entities(InputTables(spark, data_dir).read("entity_payloads"))
    return explode_properties(
        Warehouse(spark, work_dir).set_aside(decoded, "Decode entities")
    )


def entity_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the columns of each entity table from all of its entities."""
    return discover_columns(
        decode_entities(InputTables(spark, data_dir).read("entity_payloads"))
    ).drop("type_name")


def entity_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each ledger entry to the store's property XML format, keyed by document and entry."""
    ledger = InputTables(spark, data_dir).read("ledger_entries")
    fields = [
        ledger.schema[name]
        for name in ("account_id", "territory", "posted_at", "is_final", "memo")
    ]
    encoded = properties_xml(col("doc_no"), col("entry_key"), fields)
    return ledger.select("entry_key", encoded.alias("properties_xml"))


def entity_store_to_table_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    grid: str = "grid-north",
) -> DataFrame:
    """Overwrite a table with one grid's meters, using a typed column for every property found on any of them."""
    warehouse = Warehouse(spark, work_dir)
    InputTables(spark, data_dir).adopt(warehouse, "entity_payloads", "entities")
    source = EntitySource("meters", grid, METER_PROPERTIES)
    target = TableTarget("meters", takes_source_schema=True)
    run_tasks(warehouse, "Meters", Flow("Load", source, target, REPLACE))
    meters = warehouse.table("meters").read().select("row_key", *METER_PROPERTIES)
    return meters.withColumn("Frame", to_hex(col("Frame"))).toDF(
        "row_key",
        "label",
        "reading",
        "pulses",
        "channel",
        "active",
        "read_at",
        "device_id",
        "frame_hex",
        "grade",
    )


def table_to_entity_store_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert the first ledger entry per territory and document, skipping keys that already exist in the store."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, work_dir)
    store = _insert_missing_entities(
        warehouse, inputs.read("entity_payloads").filter("store_table = 'entries'")
    )
    target = EntityTarget(
        "entries", keys=("territory", "doc_no"), order_by=["entry_key"]
    )
    run_tasks(
        warehouse,
        "Entries",
        Flow("Insert", FrameSource(inputs.read("ledger_entries")), target),
    )
    property_map = properties_to_map(col("properties"))
    entries = lookup_rows(store, store_table="entries")
    return entries.select(
        "partition_key",
        "row_key",
        when(isnull("inserted_by"), "stored").otherwise("inserted").alias("origin"),
        try_element_at(property_map, lit("entry_key"))
        .cast("bigint")
        .alias("entry_key"),
        try_element_at(property_map, lit("memo")).alias("memo"),
    )


def entity_long_tail_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    store_table: str = "profiles",
    frequent: int = 8,
) -> DataFrame:
    """Ingest the full export into the partitioned store, then load a store table with unbounded property names.

    The most frequent properties become typed columns; the rest keep their names and types in a single VARIANT
    column. Returns the stored VARIANT column exploded to one row per entity and property.
    """
    warehouse = Warehouse(spark, work_dir)
    _insert_missing_entities(
        warehouse, InputTables(spark, data_dir).read("entity_payloads")
    )
    source = EntitySource(store_table, rest="other_properties", frequent=frequent)
    run_tasks(
        warehouse,
        "LongTail",
        Flow("Load", source, TableTarget("widened", takes_source_schema=True), REPLACE),
    )
    return warehouse.query(
        """SELECT partition_key, row_key, tail.key AS property, schema_of_variant(tail.value) AS value_type,
                  CAST(tail.value AS string) AS value_text
           FROM widened, LATERAL variant_explode(other_properties) AS tail"""
    )

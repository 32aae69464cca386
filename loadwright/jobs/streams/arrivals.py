"""Streaming ingestion and monitoring jobs over the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, size, try_element_at

from loadwright import Warehouse, column
from loadwright.control_tables import ENTITY_LAYOUT, ENTITY_STORE_SCHEMA
from loadwright.functions.properties import properties_to_map
from loadwright.functions.typed import parse_time
from loadwright.jobs.inputs import InputTables, ledger_schema
from loadwright.operators.entities import ENTITY_KEY
from loadwright.operators.list_items import explode_field_values
from loadwright.operators.tasks import STATUS_COLUMNS, TASK_KEY
from loadwright.streaming.ingest import (
    TRACKED_ITEMS_SCHEMA,
    ingest_entities,
    ingest_feed,
    mirror_lists,
    read_mirrored_items,
)
from loadwright.streaming.monitor import (
    track_hourly_counts,
    track_task_status,
    read_hourly_counts,
    read_task_status,
)


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate and ingest new feed lines, then return all records loaded or quarantined so far."""
    warehouse = Warehouse(spark, work_dir)
    target = warehouse.table("entries").ensure(
        ledger_schema(column("line_no", "bigint", stamp="line_no"))
    )
    ingest_feed(
        warehouse, InputTables(spark, data_dir).stream("feed_lines"), target, "feed"
    ).awaitTermination()
    loaded = target.read().selectExpr(
        "file_name",
        "line_no",
        "'loaded' AS outcome",
        "doc_no",
        "posted_at",
        "amount",
        "currency",
        "memo",
    )
    quarantined = warehouse.rejects().filter("task = 'feed'")
    rejected = quarantined.selectExpr(
        "source AS file_name", "line_no", "'rejected' AS outcome"
    )
    return loaded.unionByName(rejected, allowMissingColumns=True)


def stream_entity_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert incoming entities, skipping duplicates, and return a summary of every stored entity."""
    warehouse = Warehouse(spark, work_dir)
    store = warehouse.table("entities").ensure(
        ENTITY_STORE_SCHEMA, layout=ENTITY_LAYOUT
    )
    ingest_entities(
        warehouse, InputTables(spark, data_dir).stream("entity_payloads"), store
    ).awaitTermination()
    timestamp = try_element_at(properties_to_map(col("properties")), lit("Timestamp"))
    return store.read().select(
        *ENTITY_KEY,
        size("properties").alias("property_count"),
        size(F.filter("properties.text_value", lambda text: isnull(text))).alias(
            "null_count"
        ),
        parse_time(timestamp).alias("updated_at"),
    )


def stream_list_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply incoming changes to a replica of the lists and return each field with the change that wrote it."""
    inputs = InputTables(spark, data_dir)
    replica = inputs.adopt(
        Warehouse(spark, work_dir), "list_items", "list_copy", TRACKED_ITEMS_SCHEMA
    )
    mirror_lists(
        inputs.stream("list_changes"), replica, inputs.read("list_fields")
    ).awaitTermination()
    return explode_field_values(read_mirrored_items(replica))


def stream_task_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update and return the current status of each task in each run."""
    status_table = Warehouse(spark, work_dir).table("task_status")
    track_task_status(
        InputTables(spark, data_dir).stream("run_log"), status_table
    ).awaitTermination()
    return read_task_status(status_table).select(
        *TASK_KEY, *STATUS_COLUMNS, "event_count"
    )


def stream_hourly_load_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update and return hourly counts of starts, finishes, failures and loaded rows per process."""
    inputs = InputTables(spark, data_dir)
    counts_table = Warehouse(spark, work_dir).table("hourly_counts")
    track_hourly_counts(
        inputs.stream("run_log"), inputs.read("run_requests"), counts_table
    ).awaitTermination()
    return read_hourly_counts(counts_table)

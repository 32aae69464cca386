"""Streaming ingestion of feeds, entities and list changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    col,
    collect_list,
    concat,
    flatten,
    isnotnull,
    isnull,
    sort_array,
)
from pyspark.sql.streaming import StreamingQuery

from loadwright.functions.arrays import deduplicate_keep_last, null_to_empty_array
from loadwright.functions.list_fields import normalize_fields
from loadwright.operators.conform import conform_records
from loadwright.operators.entities import ENTITY_KEY, decode_entities
from loadwright.operators.list_changes import validate_writes, latest_writes
from loadwright.operators.list_items import ITEM_KEY
from loadwright.plans.merges import stage_insert_if_absent
from loadwright.plans.screening import screen
from loadwright.plans.warehouse import Warehouse
from loadwright.sizing import spread
from loadwright.sources.delimited import filter_data_records
from loadwright.storage.publication import PendingVersion
from loadwright.storage.scratch import materialize
from loadwright.storage.table import Table
from loadwright.streaming.batches import (
    BatchProgress,
    quarantine_batch_rejects,
    stream_into,
)

# Each field value records the ID of the change that wrote it, so that a late change cannot overwrite a newer one.
# is_deleted is null for the table's initial items and non-null for appended change rows.
TRACKED_ITEMS_SCHEMA = """
    list_name string, item_id bigint, field_values array<struct<name: string, value: string, change_id: bigint>>,
    is_deleted boolean
"""


def ingest_feed(
    warehouse: Warehouse,
    lines_df: DataFrame,
    target: Table,
    name: str = "feed",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Parse a stream of lines, append the valid records to a table, and quarantine the rest."""

    def stage_batch(
        batch_df: DataFrame, change: PendingVersion, progress: BatchProgress
    ) -> None:
        records_df = conform_records(
            spread(filter_data_records(batch_df)), target.schema
        )
        validated = screen(records_df, name, None, change.new_folder(), target.layout)
        quarantine_batch_rejects(warehouse.quarantine, validated, name, progress)
        validated.add_to(change)

    return stream_into(target, lines_df, name, stage_batch, trigger_interval)


def ingest_entities(
    warehouse: Warehouse,
    payloads_df: DataFrame,
    target: Table,
    name: str = "entities",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Decode a stream of entities and insert those whose key is not already in the target table.

    A target that uses ``ENTITY_LAYOUT`` is not shuffled, and only the keys in the batch's partitions are read.
    """

    def stage_batch(
        batch_df: DataFrame, change: PendingVersion, progress: BatchProgress
    ) -> None:
        validated = screen(decode_entities(batch_df), name)
        quarantine_batch_rejects(warehouse.quarantine, validated, name, progress)
        stage_insert_if_absent(
            target, change, validated.fitting().to(target.schema), ENTITY_KEY
        )

    return stream_into(target, payloads_df, name, stage_batch, trigger_interval)


def mirror_lists(
    changes_df: DataFrame,
    mirror: Table,
    fields_df: DataFrame,
    name: str = "lists",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Record a stream of possibly out-of-order updates and deletes in a table with ``TRACKED_ITEMS_SCHEMA``.

    Each batch appends one row per changed item without reading existing data. :func:`read_mirrored_items` merges
    those rows into the items on read.
    """

    def stage_batch(
        batch_df: DataFrame, change: PendingVersion, _: BatchProgress
    ) -> None:
        item_changes_df = batch_df.filter(
            "change_kind IN ('modify', 'delete') AND item_id IS NOT NULL"
        )
        checked_df = validate_writes(
            item_changes_df.select(
                "change_id", "change_kind", *ITEM_KEY, "field_values"
            ),
            fields_df,
        )
        valid_df = materialize(checked_df.filter(isnull("error_class")))
        updates_df = latest_writes(valid_df).selectExpr(
            *ITEM_KEY, "writes AS field_values", "false AS is_deleted"
        )
        deletes_df = (
            valid_df.filter("change_kind = 'delete'")
            .selectExpr(*ITEM_KEY, "true AS is_deleted")
            .distinct()
        )
        mirror.stage(
            change, updates_df.unionByName(deletes_df, allowMissingColumns=True)
        )

    def compact_changes(df: DataFrame) -> DataFrame:
        return df.filter(isnull("is_deleted")).unionByName(_merge_item_changes(df))

    return stream_into(
        mirror, changes_df, name, stage_batch, trigger_interval, compact_changes
    )


def _merge_item_changes(df: DataFrame) -> DataFrame:
    """Merge change rows into one per item. Each item has at most two rows per part, and the part count is bounded."""
    writes = flatten(collect_list("field_values"))
    oldest_first = sort_array(
        arrays_zip(writes["change_id"].alias("order"), writes.alias("write"))
    )["write"]
    return (
        df.filter(isnotnull("is_deleted"))
        .groupBy(*ITEM_KEY)
        .agg(
            deduplicate_keep_last(oldest_first, "name").alias("field_values"),
            bool_or("is_deleted").alias("is_deleted"),
        )
    )


def read_mirrored_items(mirror: Table) -> DataFrame:
    """Return the current state of the items maintained by :func:`mirror_lists`, ignoring changes to unknown items."""
    df = mirror.read()
    changes_df = _merge_item_changes(df).withColumnRenamed("field_values", "writes")
    items_df = (
        df.filter(isnull("is_deleted"))
        .drop("is_deleted")
        .join(changes_df, ITEM_KEY, "left")
    )
    merged_values = normalize_fields(
        concat(
            null_to_empty_array(col("field_values")), null_to_empty_array(col("writes"))
        )
    )
    return items_df.filter("is_deleted IS NOT TRUE").select(
        *ITEM_KEY, merged_values.alias("field_values")
    )

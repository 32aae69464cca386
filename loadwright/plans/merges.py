"""Update, delete and upsert operations on tables, lists and document libraries. Only affected folders are rewritten."""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from loadwright.functions.list_fields import item_path
from loadwright.operators import list_changes
from loadwright.operators.conform import convert_or_fail
from loadwright.operators.documents import add_file_metadata, upload_outcomes
from loadwright.operators.list_items import ITEM_KEY
from loadwright.operators.mutations import (
    delete_by_key,
    delete_where,
    select_keys,
    find_existing_keys,
    update_where,
)
from loadwright.operators.rejects import (
    ERROR_COLUMN,
    RAW_RECORD_COLUMN,
    error_struct,
    origin,
    reject_where,
)
from loadwright.plans.run import Task
from loadwright.schema import as_schema, named, require_columns
from loadwright.sizing import estimated_bytes, fits_broadcast, coalesce_if_small
from loadwright.storage.layout import Layout
from loadwright.storage.probes import bucketed_scan, partition_filter
from loadwright.storage.publication import PendingVersion
from loadwright.storage.scratch import materialize
from loadwright.storage.table import FOLDER_COLUMN, Table, Transform


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def update_rows(
    table: Table,
    assignments: Mapping[str, Column],
    predicate: Column,
    prepare: Transform = _identity,
) -> None:
    """Apply :func:`update_where` and commit, moving rows between partitions as needed.

    ``prepare`` may add helper columns for use in the predicate and assignments.
    """
    table.rewrite(
        lambda rows: update_where(prepare(rows), assignments, predicate),
        lambda rows: prepare(rows).filter(predicate),
    )


def stage_delete(
    table: Table,
    change: PendingVersion,
    predicate: Column,
    prepare: Transform = _identity,
) -> None:
    """Stage the deletion of rows matching ``predicate`` in a pending version."""
    affected_parts = table.parts_holding(lambda rows: prepare(rows).filter(predicate))
    table.restage(
        change, lambda rows: delete_where(prepare(rows), predicate), affected_parts
    )


def delete_rows(table: Table, predicate: Column) -> None:
    """Apply :func:`delete_where` and commit."""
    with table.change() as change:
        stage_delete(table, change, predicate)


def delete_keys(table: Table, deletes_df: DataFrame, keys: list[str]) -> None:
    """Apply :func:`delete_by_key` and commit."""
    with table.change() as change:
        stage_delete_by_key(table, change, deletes_df, keys)


def compact_table(table: Table, least_folders: int = 2) -> None:
    """Compact each partition spanning at least ``least_folders`` folders into one. Other partitions are unchanged."""

    def find_fragmented_folders(rows: DataFrame) -> DataFrame:
        folders_df = rows.groupBy(*map(named, table.layout.columns)).agg(
            collect_set(FOLDER_COLUMN).alias(FOLDER_COLUMN)
        )
        return folders_df.filter(size(FOLDER_COLUMN) >= least_folders).select(
            explode(FOLDER_COLUMN).alias(FOLDER_COLUMN)
        )

    if not table.is_one_folder():
        table.rewrite(_identity, find_fragmented_folders)


def migrate_table(
    table: Table,
    schema: StructType | str | None = None,
    layout: Layout | None = None,
    derived: Mapping[str, Column] | None = None,
) -> int:
    """Rewrite the table with a new schema or layout and return the row count.

    Columns are matched by name. If a value cannot be converted to its new type, the migration fails and the table
    is left unchanged. For metadata-only changes, use :meth:`Table.alter`.

    :param derived: expressions for new, renamed or recomputed columns, evaluated against the existing rows.
    """
    with table.change() as change:
        schema, layout = as_schema(schema or table.schema), layout or table.layout
        df = table.read().withColumns(dict(derived or {}))
        require_columns(derived or (), schema.names, "the new schema has no column")
        require_columns(schema.names, df.columns, "there is no value for the column")
        layout.check(table.spark, schema)
        layout = layout.sized_for(estimated_bytes(df)) if layout.grows else layout
        change.clear()
        change.properties |= {
            "schema": schema.jsonValue(),
            "layout": asdict(layout),
            "adopted": None,
        }
        casts = {
            field.name: convert_or_fail(
                named(field.name), df.schema[field.name].dataType, field
            )
            for field in schema
        }
        return table.stage(change, df.withColumns(casts))


def _partitions_with_keys(
    table: Table, keys_df: DataFrame, keys: list[str], prepare: Transform = _identity
) -> list[str]:
    def find_matches(rows: DataFrame) -> DataFrame:
        pruned_df = rows.filter(partition_filter(table, select_keys(keys_df, keys)))
        return find_existing_keys(prepare(pruned_df), keys_df, keys, FOLDER_COLUMN)

    return table.parts_holding(find_matches)


def stage_delete_by_key(
    table: Table,
    change: PendingVersion,
    deletes_df: DataFrame,
    keys: list[str],
    unique: bool = False,
) -> None:
    """Stage the deletion of rows whose key is in ``deletes_df``. Set ``unique`` if the table has no duplicate keys."""
    affected_parts = _partitions_with_keys(table, deletes_df, keys)
    table.restage(
        change,
        lambda rows: delete_by_key(rows, deletes_df, keys, unique),
        affected_parts,
    )


def replace_rows_by_key(
    table: Table, changes_df: DataFrame, keys: list[str], unique: bool = False
) -> int:
    """Upsert ``changes_df`` by deleting existing rows with matching keys, and return the number of rows inserted."""
    with table.change() as change:
        row_count = table.stage(change, changes_df)
        stage_delete_by_key(table, change, table.read(list(change.added)), keys, unique)
    return row_count


def stage_insert_if_absent(
    table: Table, change: PendingVersion, source_df: DataFrame, keys: list[str]
) -> int:
    """Stage the rows whose key is not yet in the table and return their count. Source keys must be unique.

    Only the key columns of the matching partitions are read. If the table is bucketed by the same keys, the source
    is repartitioned to match, which avoids shuffling the table side of the join.
    """
    with bucketed_scan(table, source_df.select(keys)) as existing_df:
        if list(table.layout.bucket_by) == keys:
            # The aggregate from dropDuplicates stops Spark from pushing the join below the repartition.
            source_df = source_df.repartition(
                table.layout.groups, *keys
            ).dropDuplicates(keys)
        return table.stage(
            change, source_df.join(existing_df.select(keys), keys, "left_anti")
        )


def _read_matching_partitions(items_table: Table, keys_df: DataFrame) -> DataFrame:
    """Return the key and folder of each item in the partitions that match ``keys_df``."""
    return (
        items_table.scan(located=True)
        .filter(partition_filter(items_table, keys_df))
        .select(*ITEM_KEY, FOLDER_COLUMN)
    )


def upsert_items(
    task: Task, items_table: Table, changes_df: DataFrame, fields_df: DataFrame
) -> None:
    """Upsert list items: insert changes without an item_id and update the rest. Invalid changes are quarantined."""
    existing_df = _read_matching_partitions(items_table, changes_df.select("list_name"))
    if not fits_broadcast(existing_df):
        existing_df = materialize(
            list_changes.affected_item_keys(existing_df, changes_df, FOLDER_COLUMN)
        )
    checked_df = list_changes.validate_modifies(
        coalesce_if_small(changes_df), existing_df, fields_df
    )
    change_json = to_json(struct("change_id", "item_id", "field_values"))
    has_failed = isnotnull("error_class")
    flagged_df = checked_df.select(
        "change_id",
        *ITEM_KEY,
        "field_values",
        when(has_failed, error_struct(col("error_class"))).alias(ERROR_COLUMN),
        when(has_failed, origin(col("list_name"), col("change_id"), change_json)).alias(
            RAW_RECORD_COLUMN
        ),
    )
    validated = task.screen(flagged_df)
    valid_df = coalesce_if_small(validated.fitting())
    updates_df = valid_df.filter("item_id IS NOT NULL")
    inserts_df = valid_df.filter("item_id IS NULL")
    with items_table.change() as change:
        affected_parts = items_table.parts_holding(
            lambda _: find_existing_keys(
                existing_df, updates_df, ITEM_KEY, FOLDER_COLUMN
            )
        )
        change.leave_out(affected_parts)
        updated_df = list_changes.update_items(
            items_table.read(affected_parts), updates_df
        )
        new_items_df = list_changes.assign_item_ids(
            inserts_df, coalesce_if_small(existing_df), ["change_id"]
        )
        items_table.stage(
            change, updated_df.union(new_items_df.select(updated_df.columns))
        )
        task.run.check_stop()
    task.loaded_rows = validated.fitting_count


def delete_items(task: Task, items_table: Table, batch_df: DataFrame) -> None:
    """Delete the items matching ``batch_df`` on list_name and item_id. Unknown IDs are quarantined."""
    require_columns(ITEM_KEY, batch_df.columns, "a batch of deletes needs the column")
    existing_df = find_existing_keys(
        _read_matching_partitions(items_table, batch_df.select(ITEM_KEY)),
        batch_df,
        ITEM_KEY,
    ).withColumn("is_stored", lit(True))
    deletes_df = (
        batch_df.select(*ITEM_KEY)
        .dropna()
        .distinct()
        .join(existing_df, ITEM_KEY, "left")
    )
    validated = task.screen(
        reject_where(deletes_df, isnull("is_stored"), "item_missing", "item_id")
    )
    with items_table.change() as change:
        stage_delete_by_key(
            items_table, change, validated.fitting(), ITEM_KEY, unique=True
        )
        task.run.check_stop()
    task.loaded_rows = validated.fitting_count


def remove_files(items_table: Table, paths_df: DataFrame) -> None:
    """Delete the items whose path matches the list_name and item_path of a row in ``paths_df``."""
    join_keys = ["list_name", "path"]
    deletes_df = paths_df.select("list_name", list_changes.full_path().alias("path"))

    def with_path(rows: DataFrame) -> DataFrame:
        return rows.withColumn("path", item_path())

    with items_table.change() as change:
        affected_parts = _partitions_with_keys(
            items_table, deletes_df, join_keys, with_path
        )
        items_table.restage(
            change,
            lambda rows: delete_by_key(with_path(rows), deletes_df, join_keys),
            affected_parts,
        )


def add_folders(items_table: Table, changes_df: DataFrame) -> DataFrame:
    """Append the folders that do not exist yet, and return the outcome of every change."""
    with items_table.change() as change:
        existing_df = items_table.scan().filter(
            partition_filter(items_table, changes_df.select("list_name"))
        )
        outcomes_df = list_changes.add_folders(existing_df, changes_df)
        items_table.stage(change, outcomes_df.filter("outcome = 'added'"))
    return outcomes_df.drop("field_values")


def upload_files(
    documents_table: Table,
    files_df: DataFrame,
    items_df: DataFrame,
    library: str,
    deliveries_df: DataFrame | None = None,
) -> DataFrame:
    """Upsert the latest file for each base name into the document library, and return every file's outcome.

    :param deliveries_df: one modified_at per file_path, overriding the file's own timestamp. Object stores and
        file copies only record the write time.
    """
    if deliveries_df is not None:
        joined_df = files_df.join(
            deliveries_df.selectExpr("file_path", "modified_at AS delivered_at"),
            "file_path",
            "left",
        )
        files_df = joined_df.withColumn(
            "modified_at", coalesce("delivered_at", "modified_at")
        ).select(files_df.columns)
    enriched_df = materialize(add_file_metadata(files_df, library))
    outcomes_df = materialize(upload_outcomes(enriched_df, items_df, library))
    superseded_df = outcomes_df.filter("outcome = 'superseded'").select("file_path")
    replace_rows_by_key(
        documents_table,
        enriched_df.join(superseded_df, "file_path", "left_anti"),
        ["library_path"],
        unique=True,
    )
    return outcomes_df

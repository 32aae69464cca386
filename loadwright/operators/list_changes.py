"""Apply changes to lists in bulk, with the same result as applying them sequentially.

A change has change_id, list_name, change_kind, item_id, item_path and field_values. A modify or delete may be
delivered more than once. A failed change gets an error_class and does not block the others.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    expr,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from loadwright.functions.arrays import null_to_empty_array
from loadwright.functions.list_fields import (
    is_folder,
    is_invalid,
    item_path,
    make_field_pair,
    normalize_fields,
)
from loadwright.functions.multivalue import VALUE_DELIMITER
from loadwright.functions.text import blank_to_null
from loadwright.operators.joins import lookup_join
from loadwright.operators.list_catalog import FIELD_KEY, writable_fields
from loadwright.operators.list_items import ITEM_KEY
from loadwright.operators.mutations import flag_key_conflicts
from loadwright.operators.numbering import number_rows
from loadwright.sizing import fits_broadcast
from loadwright.storage.scratch import materialize


def validate_writes(changes: DataFrame, fields: DataFrame) -> DataFrame:
    """Filter field_values to the fields each change writes, and set error_class from the first invalid one by name."""
    group_cols = [name for name in changes.columns if name != "field_values"]
    submitted = normalize_fields(
        when(col("change_kind") == "modify", col("field_values"))
    )
    values = changes.select(
        *group_cols, inline_outer(submitted).alias("field_name", "value")
    )
    name = col("field_name")
    value = col("value")
    kind = col("kind")
    first_invalid = F.min(
        when(is_invalid(value, kind, col("culture")), struct(name, kind))
    )
    return (
        lookup_join(values, writable_fields(fields), FIELD_KEY, "left")
        .groupBy(*group_cols)
        .agg(
            sort_array(
                collect_set(when(isnotnull(kind), make_field_pair(name, value)))
            ).alias("field_values"),
            concat(lit("invalid_"), first_invalid["kind"]).alias("error_class"),
        )
    )


def validate_changes(
    changes: DataFrame, items: DataFrame, fields: DataFrame
) -> DataFrame:
    """Validate modifies and deletes with :func:`validate_writes`.

    Changes to an unknown or already deleted item fail as item_missing, which takes precedence over field errors.
    """
    mutations = changes.filter(
        "change_kind = 'modify' OR (change_kind = 'delete' AND item_id IS NOT NULL)"
    )
    mutations = mutations.select("change_id", "change_kind", *ITEM_KEY, "field_values")
    flagged = flag_key_conflicts(
        mutations,
        items,
        changes.filter("change_kind = 'delete'"),
        ITEM_KEY,
        "change_id",
    )
    return _flag_missing_items(flagged, fields, "NOT is_stored OR is_claimed").drop(
        "is_stored", "is_claimed"
    )


def affected_item_keys(
    items: DataFrame, changes: DataFrame, *extra_group_cols: str
) -> DataFrame:
    """Return the stored keys a batch depends on, in one pass: those it references, plus each list's maximum."""
    referenced_keys = changes.select(
        *ITEM_KEY, col("item_id").alias("named_id")
    ).distinct()
    grouped = items.join(referenced_keys, ITEM_KEY, "left").groupBy(
        "list_name", "named_id", *extra_group_cols
    )
    return grouped.agg(F.max("item_id").alias("item_id")).drop("named_id")


def validate_modifies(
    changes: DataFrame, items: DataFrame, fields: DataFrame
) -> DataFrame:
    """Like :func:`validate_changes`, for modifies only. For a large table, pass just the :func:`affected_item_keys`."""
    modifies = changes.filter("change_kind = 'modify'").select(
        "change_id", "change_kind", *ITEM_KEY, "field_values"
    )
    flagged = lookup_join(
        modifies,
        items.select(*ITEM_KEY, lit(True).alias("is_stored")),
        ITEM_KEY,
        "left",
    )
    return _flag_missing_items(flagged, fields, "is_stored IS NULL").drop("is_stored")


def _flag_missing_items(
    changes: DataFrame, fields: DataFrame, missing_condition: str
) -> DataFrame:
    error_class = expr(
        f"if(item_id IS NOT NULL AND ({missing_condition}), 'item_missing', error_class)"
    )
    return validate_writes(changes, fields).withColumn("error_class", error_class)


def change_outcomes(validated_changes: DataFrame) -> DataFrame:
    """Return Success or Failure for each validated change, with the number of successful changes in its list."""
    outcome = (
        when(isnull("error_class"), "Success").otherwise("Failure").alias("outcome")
    )
    outcomes = materialize(
        validated_changes.select(
            "change_id", "list_name", "change_kind", outcome, "error_class"
        )
    )
    success_counts = outcomes.groupBy("list_name").agg(
        count_if(isnull("error_class")).alias("list_affected")
    )
    return lookup_join(outcomes, success_counts, ["list_name"]).select(
        *outcomes.columns, "list_affected"
    )


def assign_item_ids(
    new_items: DataFrame, items: DataFrame, order_by: list[str | Column]
) -> DataFrame:
    """Assign sequential item_ids to new items, continuing from each list's maximum stored ID.

    A window puts all items of a list in one task, so it is only used for batches within the broadcast threshold.
    """
    max_ids = items.groupBy("list_name").agg(F.max("item_id").alias("highest_id"))
    if fits_broadcast(new_items):
        numbered = new_items.withColumn(
            "item_id",
            row_number().over(Window.partitionBy("list_name").orderBy(*order_by)),
        )
    else:
        numbered = number_rows(
            new_items.drop("item_id"), order_by, "item_id", within=["list_name"]
        )
    with_max_ids = lookup_join(numbered, max_ids, ["list_name"], "left")
    return with_max_ids.withColumn(
        "item_id", expr("item_id + zeroifnull(highest_id)")
    ).drop("highest_id")


def latest_writes(changes: DataFrame) -> DataFrame:
    """Return a ``writes`` array per item, holding the latest (name, value, change_id) of each written field.

    Partial aggregation reduces a hot item's changes to one value per field before they are shuffled or collected.
    """
    return (
        changes.select(*ITEM_KEY, "change_id", inline("field_values"))
        .groupBy(*ITEM_KEY, "name")
        .agg(
            max_by("value", "change_id").alias("value"),
            F.max("change_id").alias("change_id"),
        )
        .groupBy(*ITEM_KEY)
        .agg(
            sort_array(collect_list(struct("name", "value", "change_id"))).alias(
                "writes"
            )
        )
    )


def update_items(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply successful modifies to the items. Fields that no change writes keep their values."""
    new_values = transform("writes", lambda write: write.dropFields("change_id"))
    merged = normalize_fields(
        concat(null_to_empty_array(col("field_values")), new_values)
    )
    return items.join(latest_writes(updates), ITEM_KEY, "left").select(
        *ITEM_KEY,
        when(isnull("writes"), col("field_values"))
        .otherwise(merged)
        .alias("field_values"),
    )


def full_path() -> Column:
    """Return a change's full path, ``<list_name>/<item_path>``."""
    return concat("list_name", lit("/"), "item_path")


def add_folders(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the outcome of each folder change, with item_id, file_ref and field_values for the added folders."""
    path_key = ["list_name", "path"]
    requested = changes.select(
        "change_id", "list_name", "item_path", full_path().alias("path")
    )
    existing_folders = items.filter(is_folder()).withColumn("path", item_path())
    outcome = (
        when(isnull(blank_to_null(col("item_path"))), "invalid_path")
        .when(expr("is_stored OR is_claimed"), "folder_exists")
        .otherwise("added")
    )
    outcomes = flag_key_conflicts(
        requested, existing_folders, requested, path_key, "change_id"
    ).withColumn("outcome", outcome)
    is_added = col("outcome") == "added"
    folder_fields = array(
        make_field_pair("FileRef", col("file_ref")),
        make_field_pair("ContentType", "Folder"),
        make_field_pair("FsObjType", "1"),
    )
    return (
        assign_item_ids(outcomes, items, [is_added.desc(), "change_id"])
        .withColumn("item_id", when(is_added, col("item_id")))
        .withColumn("file_ref", concat("item_id", lit(VALUE_DELIMITER), "path"))
        .withColumn("field_values", when(is_added, folder_fields))
        .select(
            "change_id", "list_name", "outcome", "item_id", "file_ref", "field_values"
        )
    )

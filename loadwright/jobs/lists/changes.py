"""Jobs that modify lists and document libraries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    expr,
    inline_outer,
    isnotnull,
    sort_array,
)

from loadwright import Flow, FrameSource, ListTarget, Run, Warehouse, run_tasks
from loadwright.control_tables import DOCUMENT_LAYOUT, DOCUMENTS_SCHEMA, LIST_LAYOUT
from loadwright.functions.list_fields import (
    get_field_kind,
    field_value,
    item_path,
    normalize_fields,
)
from loadwright.jobs.inputs import InputTables
from loadwright.operators.list_catalog import is_writable
from loadwright.operators.list_changes import change_outcomes, validate_changes
from loadwright.operators.list_items import (
    ITEM_KEY,
    non_blank_typed_values,
    rename_fields,
    values_to_changes,
)
from loadwright.plans import merges
from loadwright.sources.files import read_files
from loadwright.storage.scratch import materialize

# Update expression for each typed value column. Results out of range for a list become null and are not written.
ADJUSTMENTS = {
    "number_value": "if(abs(number_value * 1.5D) < double('inf'), number_value * 1.5D, NULL)",
    "bool_value": "NOT bool_value",
    "time_value": "if(time_value < TIMESTAMP_NTZ '9999-12-31', time_value + INTERVAL 1 DAY, NULL)",
}


def list_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    field_of: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert the pending ``modify`` changes into the lists and return the fields of every stored item.

    ``field_of`` maps field names in the changes to different target fields.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, work_dir)
    items = inputs.adopt(warehouse, "list_items", layout=LIST_LAYOUT)
    changes = rename_fields(inputs.changes("modify"), field_of)
    with Run(warehouse, "Lists") as run, run.task("Upsert") as task:
        merges.upsert_items(task, items, changes, inputs.read("list_fields"))
    fields = inline_outer(normalize_fields(col("field_values")))
    return (
        items.read()
        .select(*ITEM_KEY, fields)
        .toDF(*ITEM_KEY, "field_name", "field_value")
    )


def list_write_back(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read all lists as typed values, apply ``ADJUSTMENTS`` to the writable fields and write the results back.

    Returns every non-blank number, boolean and time field after the update, along with its stored text.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, work_dir)
    items = inputs.adopt(warehouse, "list_items", layout=LIST_LAYOUT)
    fields = inputs.read("list_fields").filter(
        get_field_kind(col("field_type")).isin("number", "boolean", "time")
    )
    adjusted = non_blank_typed_values(
        items.read(), fields.filter(is_writable())
    ).withColumns({name: expr(adjustment) for name, adjustment in ADJUSTMENTS.items()})
    with Run(warehouse, "Lists") as run, run.task("WriteBack") as task:
        merges.upsert_items(
            task, items, materialize(values_to_changes(adjusted)), fields
        )
    values = non_blank_typed_values(items.read(), fields)
    return values.select(
        *ITEM_KEY, "field_name", "kind", *ADJUSTMENTS, col("text").alias("stored_text")
    )


def list_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the pending ``modify`` and ``delete`` changes and return each outcome, with any failure reason."""
    inputs = InputTables(spark, data_dir)
    changes = inputs.changes("modify", "delete")
    return change_outcomes(
        validate_changes(changes, inputs.read("list_items"), inputs.read("list_fields"))
    )


def list_delete_by_id(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the pending deletes and return the remaining items with their titles."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, work_dir)
    items = inputs.adopt(warehouse, "list_items", layout=LIST_LAYOUT)
    with Run(warehouse, "Lists") as run, run.task("Delete") as task:
        merges.delete_items(task, items, inputs.changes("delete"))
    return items.read().select(*ITEM_KEY, field_value("Title").alias("title"))


def list_add_folders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Add the requested folders that do not exist yet, and return the outcome of each request."""
    inputs = InputTables(spark, data_dir)
    items = inputs.adopt(Warehouse(spark, work_dir), "list_items", layout=LIST_LAYOUT)
    changes = (
        inputs.changes("add_folder")
        .select("change_id", "list_name", "item_path")
        .distinct()
    )
    return merges.add_folders(items, changes)


def library_remove_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delete items that match a pending ``remove_file`` change by file name and return the remaining paths."""
    inputs = InputTables(spark, data_dir)
    items = inputs.adopt(Warehouse(spark, work_dir), "list_items", layout=LIST_LAYOUT)
    merges.remove_files(items, inputs.changes("remove_file"))
    return items.read().select(*ITEM_KEY, item_path().alias("item_path"))


def upload_documents(
    spark: SparkSession,
    data_dir: str,
    drop_dir: str,
    work_dir: str | None = None,
    library: str = "Documents",
    deliveries: DataFrame | None = None,
) -> DataFrame:
    """Recursively upload a drop folder's ``docs`` directory to a library and return the outcome for each file.

    ``deliveries`` supplies ``modified_at`` per ``file_path`` when the file system's timestamps are unreliable.
    """
    documents = (
        Warehouse(spark, work_dir)
        .table("documents")
        .ensure(DOCUMENTS_SCHEMA, layout=DOCUMENT_LAYOUT)
    )
    files = read_files(spark, drop_dir, "docs", recursive=True)
    return merges.upload_files(
        documents,
        files,
        InputTables(spark, data_dir).read("list_items"),
        library,
        deliveries,
    )


def summarize_documents(ledger: DataFrame) -> DataFrame:
    """Aggregate by document. Collecting currencies and accounts as sets deduplicates them before the shuffle."""
    return (
        ledger.filter(isnotnull("doc_no"))
        .groupBy("doc_no")
        .agg(
            sort_array(collect_set("currency")).alias("currencies"),
            sort_array(collect_set("account_id")).alias("accounts"),
            F.min("posted_at").alias("posted"),
            F.sum(col("amount").cast("decimal(38,4)")).alias("total"),
            bool_and("is_final").alias("all_final"),
        )
    )


def table_to_list_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish one list item per ledger document, and return the stored items with their fields as text."""
    warehouse = Warehouse(spark, work_dir)
    documents = summarize_documents(InputTables(spark, data_dir).read("ledger_entries"))
    target = ListTarget("Ledger", order_by=["doc_no"])
    run_tasks(warehouse, "Documents", Flow("Publish", FrameSource(documents), target))
    items = warehouse.table("list_items").read().filter("list_name = 'Ledger'")
    return items.select(
        "item_id", *(field_value(name).alias(name) for name in documents.columns)
    )

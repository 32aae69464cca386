"""Jobs that read list catalogs, stored items and exported pages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType

from loadwright import (
    REPLACE,
    Flow,
    ListSource,
    RegionalListSource,
    TableTarget,
    Warehouse,
    column,
    run_tasks,
)
from loadwright.control_tables import LIST_ITEMS_SCHEMA, LIST_LAYOUT
from loadwright.functions.cultures import INVARIANT
from loadwright.functions.text import matches_glob
from loadwright.jobs.inputs import InputTables
from loadwright.operators import list_catalog, list_items
from loadwright.operators.list_items import ListColumn
from loadwright.sources.list_pages import parse_list_pages

PAGE_FIELDS = ("ID", "Title", "Cost", "Tags", "Owners", "Notes", "FileRef")

EXISTING_RENAMES = {"Status": "State", "Cost": "Price"}

COSTLY_OPEN_ASSETS_FILTER = """
    status IN ('Open', 'On hold') AND cost >= 500 AND (due IS NULL OR due < TIMESTAMP_NTZ '2024-10-01')
"""

# Maps each postings list to the culture (locale) of the site that hosts it.
SITE_CULTURES = {
    "America": "en-US",
    "France": "fr-FR",
    "Switzerland": "de-CH",
    "Netherlands": "nl-NL",
}

# Maps each column of the assets table to its data type and source field.
ASSET_COLUMNS = {
    "item_id": ("bigint", "ID"),
    "title": ("string", "Title"),
    "active": ("boolean", "Active"),
    "cost": ("double", "Cost"),
    "units": ("bigint", "Units"),
    "due": ("datetime", "Due"),
    "unique_id": ("guid", "UniqueId"),
    "site": ("string", "Site"),
    "notes": ("string", "Notes"),
}


def _read_items_and_fields(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = InputTables(spark, data_dir)
    return inputs.read("list_items"), inputs.read("list_fields")


def list_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of all lists, including default lengths and virtual columns for choices and lookups."""
    return list_catalog.field_catalog(InputTables(spark, data_dir).read("list_fields"))


def list_display_names(
    spark: SparkSession, data_dir: str, renames: Mapping[str, str] = EXISTING_RENAMES
) -> DataFrame:
    """Return the output name of every view column, preserving existing renames."""
    return list_catalog.output_names(
        InputTables(spark, data_dir).read("list_fields"), renames
    )


def list_view_projection(
    spark: SparkSession,
    data_dir: str,
    include_hidden: bool = False,
    decode_lookups: bool = False,
    expected_columns: DataFrame | None = None,
) -> DataFrame:
    """Project each item onto its list's view columns as text. A missing expected column counts as schema drift."""
    return list_items.project_view(
        *_read_items_and_fields(spark, data_dir),
        include_hidden,
        decode_lookups,
        expected_columns,
    )


def list_writable_projection(
    spark: SparkSession, data_dir: str, field_of: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the writable field values of every item. ``field_of`` maps source fields to different target fields."""
    items, fields = _read_items_and_fields(spark, data_dir)
    return list_items.project_writable(
        list_items.rename_fields(items, field_of), fields
    )


def list_typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every item's fields into typed values using each field's culture."""
    return list_items.typed_values(*_read_items_and_fields(spark, data_dir))


def lookup_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every non-blank lookup field into its IDs and values."""
    return list_items.decode_lookups(*_read_items_and_fields(spark, data_dir))


def lookup_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bridge table with one row per lookup ID, for joining lists to the items they reference."""
    return list_items.explode_lookups(*_read_items_and_fields(spark, data_dir))


def choice_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every choice field into one row per selected value."""
    return list_items.decode_choices(*_read_items_and_fields(spark, data_dir))


def list_item_filter(
    spark: SparkSession, data_dir: str, predicate: str = COSTLY_OPEN_ASSETS_FILTER
) -> DataFrame:
    """Filter assets by a SQL predicate on their title, status, cost and due date."""
    assets = (
        InputTables(spark, data_dir)
        .read("list_items")
        .filter("list_name = 'Assets'")
        .drop("list_name")
    )
    columns = {
        "title": ListColumn("Title"),
        "status": ListColumn("Status"),
        "cost": ListColumn("Cost", "number"),
        "due": ListColumn("Due", "time"),
    }
    return list_items.filter_items(assets, columns, predicate)


def list_folder_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items in scope for each combination of ``is_recursive`` and ``include_folders`` in one scan."""
    scope_options = [
        struct(
            lit(recursive).alias("is_recursive"),
            lit(include_folders).alias("include_folders"),
        )
        for recursive in (False, True)
        for include_folders in (False, True)
    ]
    return (
        list_items.with_path_columns(InputTables(spark, data_dir).read("list_items"))
        .select("*", inline(array(*scope_options)))
        .filter(list_items.in_scope(col("is_recursive"), col("include_folders")))
        .select("is_recursive", "include_folders", "list_name", "item_id", "item_path")
    )


def list_page_scan(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    fields: Sequence[str] = PAGE_FIELDS,
) -> DataFrame:
    """Return the non-blank values of the given fields from all exported pages. Malformed pages are quarantined."""
    items = parse_list_pages(
        InputTables(spark, data_dir).dropped("pages"), list(fields)
    )
    values = (
        Warehouse(spark, work_dir)
        .set_aside(items, "Scan pages")
        .select("*", inline("field_values"))
    )
    return values.selectExpr(
        "file_path", "row_no", "name AS field_name", "list_name", "value AS field_value"
    )


def list_to_table_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh a typed table from the top-level items in the exported pages of the Assets list."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, work_dir)
    inputs.adopt(warehouse, "list_fields")
    schema = StructType(
        [column(name, type_name) for name, (type_name, _) in ASSET_COLUMNS.items()]
    )
    target = warehouse.table("assets").ensure(schema)
    pages = inputs.dropped("pages").filter(
        matches_glob(col("file_path"), "pages/Assets_*.xml")
    )
    source = ListSource(
        "Assets",
        {name: field for name, (_, field) in ASSET_COLUMNS.items()},
        pages,
        culture=INVARIANT,
    )
    run_tasks(warehouse, "Assets", Flow("Load", source, TableTarget("assets"), REPLACE))
    return target.read()


def list_view_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    list_name: str = "Assets",
) -> DataFrame:
    """Refresh a table that mirrors a list's view, with typed columns, display names and decoded lookups."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, work_dir)
    for name in ("list_items", "list_fields"):
        inputs.adopt(warehouse, name)
    source = ListSource(list_name, recursive=True, decode_lookups=True)
    target = TableTarget(f"view.{list_name}", takes_source_schema=True)
    run_tasks(warehouse, list_name, Flow("Load", source, target, REPLACE))
    return warehouse.table(target.name).read()


def consolidate_postings(
    spark: SparkSession,
    items_dir: str,
    work_dir: str | None = None,
    cultures: Mapping[str, str] = SITE_CULTURES,
) -> DataFrame:
    """Refresh one typed table from the regional sites' lists, parsing amounts and dates with each site's culture.

    ``items_dir`` contains the stored items, with ``amount_text`` and ``posted_text`` fields. Items that fail to
    parse in their culture are quarantined along with the invalid field and its text.
    """
    warehouse = Warehouse(spark, work_dir)
    warehouse.table("list_items").ensure(
        LIST_ITEMS_SCHEMA, adopt=items_dir, layout=LIST_LAYOUT
    )
    schema = StructType(
        [
            column("item_id", "bigint", stamp="item_id"),
            column("culture", "string", stamp="culture"),
            column("amount_text", "string"),
            column("posted_text", "string"),
            column("amount", "double"),
            column("posted_at", "datetime"),
        ]
    )
    target = warehouse.table("postings").ensure(schema)
    source = RegionalListSource(
        cultures, {"amount": "amount_text", "posted_at": "posted_text"}
    )
    run_tasks(
        warehouse,
        "Sites",
        Flow("Consolidate", source, TableTarget("postings"), REPLACE),
    )
    return target.read()

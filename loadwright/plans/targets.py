"""Write targets for data flows. Every target commits a load atomically."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct
from pyspark.sql.types import StructType

from loadwright import control_tables
from loadwright.functions.cultures import Culture, find_culture
from loadwright.functions.delimited import Dialect
from loadwright.operators.conform import conform, fill_defaults
from loadwright.operators.entities import ENTITY_KEY, encode_entities, add_entity_key
from loadwright.operators.list_items import describe_fields, encode_fields
from loadwright.operators.mapping import map_by_source
from loadwright.operators.mutations import first_per_key
from loadwright.operators.numbering import (
    assign_identity,
    max_key,
    number_rows_by_block,
    number_rows,
)
from loadwright.operators.rejects import (
    ERROR_COLUMN,
    RAW_RECORD_COLUMN,
    data_columns,
    marker_columns,
    reject_where,
)
from loadwright.plans import merges
from loadwright.plans.flow import LoadRules, Target
from loadwright.plans.run import Run, Task
from loadwright.plans.sql_changes import make_expression_transform
from loadwright.plans.sql_text import fill_template, inline_variables, table_key
from loadwright.schema import as_schema, identity_field, named
from loadwright.sinks.database import write_database
from loadwright.sinks.delimited import TAB_SEPARATED, write_delimited
from loadwright.sinks.workbooks import MAX_ROWS_PER_WORKBOOK, write_workbooks
from loadwright.sources.database import Database, catalog_schema
from loadwright.storage.probes import lookup_rows
from loadwright.storage.publication import PendingVersion
from loadwright.storage.table import Table, layout_of

LINES_PER_BLOCK = 500_000


def _filter_valid_rows(task: Task, df: DataFrame) -> DataFrame:
    """Return the valid rows for a target that cannot separate rejects as it writes.

    Input without an error column is passed through without being materialized.
    """
    return task.screen(df).fitting() if ERROR_COLUMN in df.columns else df


def _record_row_counts(task: Task, loaded_rows: int) -> None:
    task.source_rows, task.loaded_rows = loaded_rows + task.rejected_rows, loaded_rows


def _build_sort_key(df: DataFrame, order_by: Sequence[str]) -> Column:
    """Build a sort key from ``order_by``, falling back to read order.

    The read-order key starts with a ``block`` field that groups rows into blocks of bounded size. That key must be
    materialized before sorting by it.
    """
    if order_by:
        return struct(*map(named, order_by))
    source, line_no = (
        (f"{RAW_RECORD_COLUMN}.source", f"{RAW_RECORD_COLUMN}.line_no")
        if RAW_RECORD_COLUMN in df.columns
        else ("''", "bigint(NULL)")
    )
    block = f"struct({source}, coalesce({line_no}, monotonically_increasing_id()) DIV {LINES_PER_BLOCK})"
    return expr(f"struct({block} AS block, {line_no}, monotonically_increasing_id())")


@dataclass(frozen=True)
class TableTarget(Target):
    """Writes to a warehouse table. Source columns are matched by name and must conform to its types and widths.

    :param order_by: the sort order used to assign identity values to new rows.
    :param takes_source_schema: use the source schema when the table is created or overwritten.
    """

    name: str
    order_by: Sequence[str] = ()
    takes_source_schema: bool = False

    def schema(self, run: Run) -> StructType | None:
        return (
            None if self.takes_source_schema else run.warehouse.table(self.name).schema
        )

    def load(self, task: Task, df: DataFrame, rules: LoadRules) -> None:
        table = task.run.warehouse.table(self.name)
        with table.change() as pending:
            if self.takes_source_schema and (rules.replaces or not table.exists()):
                schema = df.drop(ERROR_COLUMN, RAW_RECORD_COLUMN).schema.toNullable()
                pending.properties["schema"] = schema.jsonValue()
            else:
                schema = table.schema
            self._stage(task, table, pending, schema, df, rules)
            if not rules.appends:
                with rules.clearing(task):
                    if rules.deletes_slice:
                        self._delete_slice(task.run, table, pending, rules)
                    else:
                        pending.clear()
            task.run.check_stop()

    def _delete_slice(
        self, run: Run, table: Table, pending: PendingVersion, rules: LoadRules
    ) -> None:
        if rules.delete_keys:
            merges.stage_delete_by_key(
                table, pending, table.read(list(pending.added)), list(rules.delete_keys)
            )
            return
        scope = run.warehouse.scope(run.variables)
        alias = table_key(self.name).rpartition(".")[2]
        flag_matches = make_expression_transform(
            scope, alias, _hit=expr(scope.bind(rules.delete_filter))
        )
        scope.refresh()
        merges.stage_delete(table, pending, col("_hit"), flag_matches)

    def _stage(
        self,
        task: Task,
        table: Table,
        pending: PendingVersion,
        schema: StructType,
        df: DataFrame,
        rules: LoadRules,
    ) -> None:
        def conform_to_schema(
            source_df: DataFrame, target_schema: StructType
        ) -> DataFrame:
            return fill_defaults(
                conform(
                    map_by_source(source_df, target_schema),
                    target_schema,
                    rules.allow_truncate,
                ),
                target_schema,
            )

        if identity := identity_field(schema):
            id_column = identity.name
            max_id = 0 if rules.replaces else max_key(table.read(), identity.name)
            sortable_df = df.withColumn(
                "_order", _build_sort_key(df, self.order_by)
            ).drop(id_column)
            valid_df = task.screen(
                conform_to_schema(
                    sortable_df, StructType([*schema, sortable_df.schema["_order"]])
                )
            ).fitting()
            if self.order_by:
                numbered_df = number_rows(valid_df, ["_order"], id_column)
            else:
                numbered_df = number_rows_by_block(
                    valid_df, col("_order.block"), ["_order"], id_column
                )
            task.loaded_rows = table.stage(
                pending,
                numbered_df.withColumn(id_column, named(id_column) + max_id).to(schema),
            )
        else:
            validation_result = task.screen(
                conform_to_schema(df, schema), pending.new_folder(), layout_of(pending)
            )
            validation_result.add_to(pending)
            task.loaded_rows = validation_result.fitting_count


@dataclass(frozen=True)
class FileTarget(Target):
    """Writes delimited files to the named warehouse export. Each load overwrites the previous one."""

    name: str
    dialect: Dialect = TAB_SEPARATED

    def load(self, task: Task, df: DataFrame, rules: LoadRules) -> None:
        with task.run.warehouse.export(
            fill_template(self.name, task.run.variables)
        ).change() as pending:
            pending.clear()
            _record_row_counts(
                task,
                write_delimited(
                    _filter_valid_rows(task, df), pending.new_part(), self.dialect
                ),
            )
            task.run.check_stop()


@dataclass(frozen=True)
class WorkbookTarget(Target):
    """Writes Excel workbooks to the named export and lists them in the ``<name>_manifest`` table.

    Rows are sorted by ``order_by``, which defaults to the first column.
    """

    name: str
    sheet: str
    order_by: str | None = None
    group_by: str | None = None
    columns: Sequence[str] = ()
    rows_per_book: int = MAX_ROWS_PER_WORKBOOK

    def load(self, task: Task, df: DataFrame, rules: LoadRules) -> None:
        warehouse = task.run.warehouse
        df = _filter_valid_rows(task, df)
        columns = list(self.columns or df.columns)
        layout_args = (
            self.sheet,
            columns,
            self.order_by or columns[0],
            self.group_by,
            self.rows_per_book,
        )
        with warehouse.export(self.name).change() as pending:
            pending.clear()
            manifest_df = write_workbooks(df, pending.new_part(), *layout_args)
            _record_row_counts(
                task, manifest_df.agg(F.sum("row_count")).first()[0] or 0
            )
            task.run.check_stop()
            warehouse.table(f"{self.name}_manifest").replace(manifest_df)


@dataclass(frozen=True)
class DatabaseTarget(Target):
    """Writes to an existing relational database table. Delete filters use that database's SQL dialect.

    Column types, widths, defaults and required columns are read from the database catalog.
    """

    database: Database
    table: str

    def schema(self, run: Run) -> StructType | None:
        return catalog_schema(run.warehouse.spark, self.database, self.table)

    def load(self, task: Task, df: DataFrame, rules: LoadRules) -> None:
        schema = self.schema(task.run)
        df = conform(df, schema, rules.allow_truncate)
        for name in (
            column.name
            for column in schema
            if column.metadata.get("required") and column.name in df.columns
        ):
            df = reject_where(df, isnull(named(name)), "missing_value", name)
        df = _filter_valid_rows(task, df)
        if rules.appends:
            _record_row_counts(task, write_database(df, self.database, self.table))
            return
        delete_predicate = (
            inline_variables(rules.delete_filter, task.run.variables)
            if rules.deletes_slice
            else "1 = 1"
        )
        with rules.clearing(task):
            _record_row_counts(
                task, write_database(df, self.database, self.table, delete_predicate)
            )


@dataclass(frozen=True)
class EntityTarget(Target):
    """Inserts into an entity store table. Rows whose key already exists are skipped without error.

    ``keys`` defaults to the first two columns. New rows are deduplicated by key, keeping the first in
    ``order_by`` order.
    """

    store_table: str
    keys: tuple[str, str] | None = None
    order_by: Sequence[str] = ()
    store: str = "entities"

    def load(self, task: Task, df: DataFrame, rules: LoadRules) -> None:
        store = task.run.warehouse.table(self.store)
        store.ensure(
            control_tables.ENTITY_STORE_SCHEMA, layout=control_tables.ENTITY_LAYOUT
        )
        key_columns = list(self.keys or df.columns[:2])
        sortable_df = df.withColumn("_order", _build_sort_key(df, self.order_by))
        valid_df = _filter_valid_rows(
            task,
            add_entity_key(sortable_df, self.store_table, *map(named, key_columns)),
        )
        with store.change() as pending:
            deduplicated_df = encode_entities(
                first_per_key(valid_df, ENTITY_KEY, ["_order"]),
                [*key_columns, "_order"],
            )
            extra_columns = {
                "payload": lit(None).cast("string"),
                "inserted_by": lit(task.run.queue_id).cast("bigint"),
            }
            task.loaded_rows = merges.stage_insert_if_absent(
                store, pending, deduplicated_df.withColumns(extra_columns), ENTITY_KEY
            )
            task.run.check_stop()


@dataclass(frozen=True)
class ListTarget(Target):
    """Writes items to a list.

    Rows are inserted as new items by default. If a column maps to the ID field, the rows are treated as change
    records and validated against the catalog: a row with an ID updates that item, or deletes it if ``deletes`` is
    set. Typed values are formatted using their field's type and locale from the catalog, if the field is listed.

    :param field_of: maps column names to list field names where they differ.
    :param culture: the locale used to format numbers, overriding the catalog's.
    """

    list_name: str
    field_of: Mapping[str, str] = field(default_factory=dict)
    order_by: Sequence[str] = ()
    deletes: bool = False
    items: str = "list_items"
    catalog: str = "list_fields"
    culture: str | Culture | None = None

    def load(self, task: Task, df: DataFrame, rules: LoadRules) -> None:
        items_table, catalog_table = map(
            task.run.warehouse.table, (self.items, self.catalog)
        )
        items_table.ensure(
            control_tables.LIST_ITEMS_SCHEMA, layout=control_tables.LIST_LAYOUT
        )
        column_to_field = {
            name: self.field_of.get(name, name) for name in data_columns(df)
        }
        id_columns = [
            named(name).alias("item_id")
            for name, field_name in column_to_field.items()
            if field_name == "ID"
        ]
        field_specs = (
            describe_fields(
                catalog_table.read(), self.list_name, column_to_field.values()
            )
            if catalog_table.exists()
            else {}
        )
        if self.culture:
            field_specs = {
                name: spec._replace(region=find_culture(self.culture))
                for name, spec in field_specs.items()
            }
        encoded_df = df.select(
            lit(self.list_name).alias("list_name"),
            encode_fields(df, column_to_field, field_specs).alias("field_values"),
            _build_sort_key(df, self.order_by).alias("_order"),
            *id_columns,
            *marker_columns(df),
        )
        encoded_df = conform(encoded_df, as_schema("item_id bigint"))
        valid_df = (
            _filter_valid_rows(task, encoded_df)
            if self.order_by
            else task.screen(encoded_df).fitting()
        )
        if self.deletes:
            merges.delete_items(task, items_table, valid_df)
        elif id_columns:
            changes_df = number_rows(valid_df, ["_order"], "change_id").withColumn(
                "change_kind", lit("modify")
            )
            merges.upsert_items(task, items_table, changes_df, catalog_table.read())
        else:
            with items_table.change() as pending:
                max_id = max_key(
                    lookup_rows(items_table, list_name=self.list_name), "item_id"
                )
                _record_row_counts(
                    task,
                    items_table.stage(
                        pending,
                        assign_identity(valid_df, max_id, "item_id", ["_order"]),
                    ),
                )
                task.run.check_stop()

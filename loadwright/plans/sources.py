"""Data sources for flows. Table names, queries and file patterns are resolved at run time."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, explode, lit
from pyspark.sql.types import (
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from loadwright.errors import SchemaError
from loadwright.functions.arrays import null_to_empty_array
from loadwright.functions.cultures import Culture, find_culture
from loadwright.functions.delimited import Dialect, split_fields
from loadwright.functions.list_fields import make_field_pair
from loadwright.functions.properties import get_property_type
from loadwright.operators.conform import bind_fields
from loadwright.operators.entities import ENTITY_KEY, decode_entities, pivot_entities
from loadwright.operators.list_items import (
    ListColumn,
    describe_fields,
    filter_by_folder_scope,
    with_localized_columns,
    with_typed_columns,
    view_columns,
)
from loadwright.operators.mapping import map_by_target
from loadwright.operators.rejects import ERROR_COLUMN, RAW_RECORD_COLUMN
from loadwright.plans.run import Run
from loadwright.plans.sql_text import fill_template, inline_variables
from loadwright.schema import (
    named,
    get_source_fields,
    require_columns,
    build_audit_columns,
)
from loadwright.sources.database import Database, integer_key, read_database
from loadwright.sources.delimited import read_records
from loadwright.sources.files import read_files
from loadwright.sources.list_pages import parse_list_pages
from loadwright.sources.workbooks import read_sheets
from loadwright.storage.probes import partition_filter, lookup_rows
from loadwright.storage.scratch import materialize


def _as_source_schema(schema: StructType | None) -> StructType:
    if schema is None:
        raise SchemaError(
            "this source takes its columns from the target, but the target declares none"
        )
    return schema


@dataclass(frozen=True)
class FrameSource:
    """Wraps an existing DataFrame, so a flow can use any format that Spark can read."""

    rows: DataFrame

    def read(self, run: Run, schema: StructType | None) -> DataFrame:
        return self.rows


@dataclass(frozen=True)
class TableSource:
    """Reads a warehouse table, falling back to the session catalog if it does not exist."""

    name: str

    def read(self, run: Run, schema: StructType | None) -> DataFrame:
        name = fill_template(self.name, run.variables)
        table = run.warehouse.table(name)
        return table.read() if table.exists() else run.warehouse.spark.table(name)


@dataclass(frozen=True)
class QuerySource:
    """Runs a Spark SQL query. ``@[Name]`` references a variable; ``IDENTIFIER(@[Name])`` uses it as an identifier."""

    sql: str

    def read(self, run: Run, schema: StructType | None) -> DataFrame:
        return run.query(self.sql)


@dataclass(frozen=True)
class DatabaseSource:
    """Reads a relational database table, or a SELECT in the database's dialect with ``@[Name]`` variables.

    Parallel reads are range-partitioned on ``split_by``, which for a table defaults to its integer primary key.
    """

    database: Database
    source: str
    split_by: str | None = None

    def read(self, run: Run, schema: StructType | None) -> DataFrame:
        spark = run.warehouse.spark
        source = inline_variables(self.source, run.variables)
        return read_database(
            spark,
            self.database,
            source,
            self.split_by or integer_key(spark, self.database, source),
        )


@dataclass(frozen=True)
class RecordSource:
    """Parses delimited records from a DataFrame with file_name, line_no and raw_line columns."""

    records: DataFrame
    separator: str = ","

    def read(self, run: Run, schema: StructType | None) -> DataFrame:
        return bind_fields(self.records, _as_source_schema(schema), self.separator)


@dataclass(frozen=True)
class FileSource:
    """Reads the delimited files under ``root`` that match a pattern, such as ``east/*_@[Period]_*.csv``.

    Fields are mapped by position to ``columns`` if given, and otherwise to the target schema. If the target has no
    schema either (for example, when it is a file), column names come from the first file's header.
    """

    root: str
    pattern: str = "*"
    dialect: Dialect = Dialect()
    recursive: bool = False
    columns: Sequence[str] = ()

    def read(self, run: Run, schema: StructType | None) -> DataFrame:
        if self.columns or (schema is None and self.dialect.header):
            schema = StructType(
                [
                    StructField(name, StringType())
                    for name in self.columns or self._header(run)
                ]
            )
        return bind_fields(
            self._records(run, self.dialect),
            _as_source_schema(schema),
            self.dialect.separator,
        )

    def _records(self, run: Run, dialect: Dialect) -> DataFrame:
        pattern = fill_template(self.pattern, run.variables)
        return read_records(
            run.warehouse.spark, self.root, pattern, dialect, recursive=self.recursive
        )

    def _header(self, run: Run) -> list[str]:
        headers_df = (
            self._records(run, replace(self.dialect, header=False))
            .filter("line_no = 1")
            .orderBy("file_path")
        )
        first_row = headers_df.select(
            split_fields(F.col("raw_line"), self.dialect.separator)
        ).first()
        if not (first_row and first_row[0]):
            raise SchemaError(
                f"no file of {self.pattern} has a header that could name the columns"
            )
        return first_row[0]


@dataclass(frozen=True)
class WorkbookSource:
    """Reads one sheet from each workbook under ``root`` that matches a pattern."""

    root: str
    sheet: str
    pattern: str = "*.xlsx"

    def read(self, run: Run, schema: StructType | None) -> DataFrame:
        files_df = read_files(
            run.warehouse.spark, self.root, fill_template(self.pattern, run.variables)
        )
        return read_sheets(files_df, self.sheet, _as_source_schema(schema))


@dataclass(frozen=True)
class EntitySource:
    """Reads a table from an entity store, optionally limited to one partition.

    Uses the target schema if there is one; otherwise every discovered property becomes a column. ``declared``
    overrides the types of individual properties.

    :param rest: name of a VARIANT column that collects all properties without a dedicated column. Useful when there
        are many sparse properties.
    :param frequent: with ``rest``, how many of the most frequent undeclared properties still get dedicated columns.
    :param from_row: inclusive lower bound on the row key; ``before_row`` is the exclusive upper bound. The store's
        files are sorted, so Parquet data skipping avoids reading most rows outside the range. Both bounds support
        ``@[Name]`` variables, as do the table name and partition key.
    """

    store_table: str
    partition_key: str | None = None
    declared: Mapping[str, str] = field(default_factory=dict)
    store: str = "entities"
    rest: str | None = None
    frequent: int = 0
    from_row: str | None = None
    before_row: str | None = None

    def read(self, run: Run, schema: StructType | None) -> DataFrame:
        decoded_df = decode_entities(self._entities(run))
        if schema is None:
            discover = self.frequent if self.rest else True
            return pivot_entities(
                materialize(decoded_df) if discover else decoded_df,
                self.declared,
                discover,
                self.rest,
            )
        property_fields = [
            f
            for f in get_source_fields(schema)
            if f.name not in (*ENTITY_KEY, self.rest)
        ]
        property_types = {
            f.name: self.declared.get(f.name, get_property_type(f))
            for f in property_fields
        }
        return map_by_target(
            pivot_entities(decoded_df, property_types, discover=False, rest=self.rest),
            schema,
        )

    def _entities(self, run: Run) -> DataFrame:
        keys = self.store_table, self.partition_key, self.from_row, self.before_row
        store_table, partition_key, start_key, end_key = (
            key and fill_template(key, run.variables) for key in keys
        )
        df = lookup_rows(
            run.warehouse.table(self.store),
            store_table=store_table,
            partition_key=partition_key,
        )
        df = df if start_key is None else df.filter(F.col("row_key") >= start_key)
        return df if end_key is None else df.filter(F.col("row_key") < end_key)


@dataclass(frozen=True)
class ListSource:
    """Reads a list's items from the items table or from its exported ``pages``.

    Uses the target schema if there is one. Otherwise returns the columns of the list's view, with types from the
    field catalog and display names as column names.

    :param field_of: maps target column names to list field names, where they differ.
    :param where: a Spark SQL filter applied to the typed columns.
    :param culture: the culture used to parse all numbers and dates, overriding each field's culture in the catalog.
        The name is case-insensitive, and an unknown name raises an error.
    :param regional: parse each field using all the formats of its catalog culture. Otherwise that culture only
        determines the decimal separator: a comma for ``DECIMAL_COMMA_CULTURES`` and a point for the rest.
    """

    list_name: str
    field_of: Mapping[str, str] = field(default_factory=dict)
    pages: DataFrame | None = None
    recursive: bool = False
    include_folders: bool = False
    include_hidden: bool = False
    decode_lookups: bool = False
    where: str | None = None
    culture: str | Culture | None = None
    items: str = "list_items"
    catalog: str = "list_fields"
    regional: bool = False

    def read(self, run: Run, schema: StructType | None) -> DataFrame:
        columns = self._columns(run.warehouse.table(self.catalog).read(), schema)
        items_df = self._items(run, {column.field for column in columns.values()})
        typed_df = with_typed_columns(
            filter_by_folder_scope(items_df, self.recursive, self.include_folders),
            columns,
        )
        typed_df = typed_df.select(
            *map(named, columns), ERROR_COLUMN, RAW_RECORD_COLUMN
        )
        if self.where:
            return run.query(
                f"SELECT * FROM typed WHERE {ERROR_COLUMN} IS NOT NULL OR ({self.where}\n)",
                typed=typed_df,
            )
        return typed_df

    def _columns(
        self, catalog_df: DataFrame, schema: StructType | None
    ) -> dict[str, ListColumn]:
        if schema is None:
            columns = view_columns(
                catalog_df, self.list_name, self.include_hidden, self.decode_lookups
            )
        else:
            field_map = {
                f.name: self.field_of.get(f.name, f.name)
                for f in get_source_fields(schema)
            }
            list_fields = {"ID": ListColumn("ID")} | describe_fields(
                catalog_df, self.list_name, field_map.values()
            )
            require_columns(
                field_map.values(), list_fields, f"list {self.list_name} has no field"
            )
            columns = {
                name: list_fields[src]._replace(kind=_list_field_type(schema[name]))
                for name, src in field_map.items()
            }
        if not (self.culture or self.regional):
            return columns
        return {
            name: col._replace(region=find_culture(self.culture or col.culture))
            for name, col in columns.items()
        }

    def _items(self, run: Run, field_names: set[str]) -> DataFrame:
        if self.pages is not None:
            return parse_list_pages(
                self.pages, sorted({*field_names, "FileRef", "ContentType"})
            )
        items_df = lookup_rows(
            run.warehouse.table(self.items), list_name=self.list_name
        )
        id_pair = make_field_pair("ID", F.col("item_id").cast("string"))
        return items_df.withColumn(
            "field_values",
            array_append(null_to_empty_array(F.col("field_values")), id_pair),
        )


@dataclass(frozen=True)
class RegionalListSource:
    """Reads lists from several sites in a single scan, parsing each list with its culture from ``cultures``.

    Uses the target schema, whose audit columns can be populated from list_name, item_id and culture. Missing fields
    are null.
    """

    cultures: Mapping[str, str]
    field_of: Mapping[str, str] = field(default_factory=dict)
    items: str = "list_items"

    def read(self, run: Run, schema: StructType | None) -> DataFrame:
        fields = get_source_fields(_as_source_schema(schema))
        table = run.warehouse.table(self.items)
        columns = {
            f.name: ListColumn(self.field_of.get(f.name, f.name), _list_field_type(f))
            for f in fields
        }
        lists_df = table.spark.range(1).select(
            explode(lit(list(self.cultures))).alias("list_name")
        )
        df = with_localized_columns(
            table.scan().filter(partition_filter(table, lists_df)),
            columns,
            self.cultures,
        )
        return df.select(
            *map(named, columns),
            *build_audit_columns(schema, df.columns),
            ERROR_COLUMN,
            RAW_RECORD_COLUMN,
        )


def _list_field_type(column: StructField) -> str:
    match column.dataType:
        case BooleanType():
            return "boolean"
        case IntegralType():
            return "integer"
        case FractionalType():
            return "number"
        case TimestampNTZType() | TimestampType() | DateType():
            return "time"
    return "guid" if column.metadata.get("guid") else "text"

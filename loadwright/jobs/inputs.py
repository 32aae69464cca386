"""Input table schemas and readers shared by the jobs."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from loadwright import control_tables
from loadwright.plans.warehouse import Warehouse
from loadwright.schema import as_schema, column
from loadwright.sizing import spread
from loadwright.sources.delimited import filter_data_records
from loadwright.storage.files import FileSystem, escape_glob, read_parquet
from loadwright.storage.layout import Layout
from loadwright.storage.table import Table

# Default timestamp for changes made by jobs. It is fixed so that results are reproducible.
AS_OF = datetime(2025, 1, 1)

# Schemas for the TPC-H tables (orders, customer, nation and lineitem) are inferred from their files.
SCHEMAS = {
    "process_defs": control_tables.DEFINITIONS_SCHEMA,
    "run_requests": control_tables.RUN_REQUESTS_SCHEMA,
    "job_defs": control_tables.DEFINITIONS_SCHEMA,
    "job_requests": control_tables.RUN_REQUESTS_SCHEMA,
    "job_columns": control_tables.COLUMN_CATALOG_SCHEMA,
    "job_files": control_tables.DROP_FILES_SCHEMA,
    "run_log": control_tables.RUN_LOG_SCHEMA,
    "control_calls": control_tables.CONTROL_CALLS_SCHEMA,
    "feed_lines": control_tables.FEED_LINES_SCHEMA,
    "drop_files": control_tables.DROP_FILES_SCHEMA,
    "entity_payloads": control_tables.ENTITY_PAYLOADS_SCHEMA,
    "list_fields": control_tables.LIST_FIELDS_SCHEMA,
    "list_items": control_tables.LIST_ITEMS_SCHEMA,
    "list_changes": control_tables.LIST_CHANGES_SCHEMA,
    "ledger_entries": """
        entry_key bigint, doc_no string, account_id bigint, territory smallint, posted_at timestamp_ntz,
        amount decimal(19,4), rate double, is_final boolean, currency string, memo string, row_guid string,
        seal binary, file_name string
    """,
    "assembly_links": """
        link_id bigint, assembly_id bigint, component_id bigint, quantity int, valid_from timestamp_ntz,
        valid_to timestamp_ntz
    """,
}

# Ledger tables that are updated in place are partitioned by month.
LEDGER_LAYOUT = Layout(computed={"period": "year(posted_at) * 100 + month(posted_at)"})

# The ledger columns that most jobs return.
LEDGER_SUMMARY_COLUMNS = [
    "doc_no",
    "account_id",
    "posted_at",
    "amount",
    "is_final",
    "currency",
    "memo",
]


def ledger_schema(*extra_fields: StructField) -> StructType:
    """Build the ledger schema: the eleven record fields in file order, the source file name and any extra fields."""
    return StructType(
        [
            column("doc_no", "string", width=16),
            column("account_id", "bigint"),
            column("territory", "unsigned tinyint"),
            column("posted_at", "datetime"),
            column("amount", "money"),
            column("rate", "double"),
            column("is_final", "boolean", default=False),
            column("currency", "string", width=3, default="XXX"),
            column("memo", "string", width=40),
            column("row_guid", "guid"),
            column("seal", "binary", width=8),
            column("file_name", "string", stamp="file_name"),
            *extra_fields,
        ]
    )


@dataclass(frozen=True)
class InputTables:
    """Reader for an input directory that holds one Parquet file or subdirectory per table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its columns in declared order, even if some are partition columns."""
        df = read_parquet(self.spark, SCHEMAS.get(name), [self.path(name)])
        declared_schema = as_schema(SCHEMAS.get(name) or df.schema)
        return df if df.columns == declared_schema.names else df.to(declared_schema)

    def stream(self, name: str, bytes_per_batch: int = 1 << 39) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        path = self.path(name)
        # The file stream source only accepts a single file if its path is a glob pattern.
        pattern = (
            escape_glob(path)
            if FileSystem(self.spark, path).is_folder(path)
            else f"{escape_glob(path[:-1])}[t]"
        )
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        return reader.parquet(pattern)

    def adopt(
        self,
        warehouse: Warehouse,
        name: str,
        target_name: str = "",
        schema: StructType | str = "",
        layout: Layout | None = None,
    ) -> Table:
        """Return a warehouse table, initializing it from the input table if it does not exist yet."""
        table = warehouse.table(target_name or name)
        return table.ensure(
            schema or SCHEMAS.get(name), adopt=self.path(name), layout=layout
        )

    def audit_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the run log, run requests and process definitions."""
        return (
            self.read("run_log"),
            self.read("run_requests"),
            self.read("process_defs"),
        )

    def feed_records(self) -> DataFrame:
        return spread(filter_data_records(self.read("feed_lines")))

    def dropped(self, folder: str) -> DataFrame:
        """Return the files in the given drop folder."""
        return self.read("drop_files").filter(col("folder") == folder)

    def calls(self, kind: str) -> DataFrame:
        """Return the pending control calls of the given kind. May contain duplicate deliveries."""
        return self.read("control_calls").filter(col("call_kind") == kind)

    def changes(self, *kinds: str) -> DataFrame:
        """Return the pending list changes of the given kinds. May contain duplicate deliveries."""
        return self.read("list_changes").filter(col("change_kind").isin(*kinds))

"""A file-based warehouse of named tables and exports, with a run log and a quarantine for rejected rows."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from itertools import groupby
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadwright import control_tables
from loadwright.errors import LoadError
from loadwright.operators.mutations import last_per_key
from loadwright.plans.routines import StoredRoutines
from loadwright.plans.screening import Quarantine, screen
from loadwright.plans.sql_scope import SqlScope
from loadwright.plans.sql_text import Variables, table_key
from loadwright.schema import normalize_catalog_type, column
from loadwright.sinks.delimited import write_reject_files
from loadwright.storage.files import FileSystem, read_parquet
from loadwright.storage.layout import Layout
from loadwright.storage.publication import Publication
from loadwright.storage.scratch import new_scratch_path
from loadwright.storage.table import Table

LOG_TABLE = "run_log"


class Warehouse:
    """Manages the data that loads read and write under a single root path on shared storage.

    The root defaults to a new folder in the session's scratch space.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = root or new_scratch_path(spark, "warehouse")
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self.routines: dict[str, Callable[..., None]] = {}
        self.stored_routines = StoredRoutines(spark, f"{self.root}/routines")
        self.quarantine = Quarantine(spark, f"{self.root}/quarantine")
        self.journal_folder = f"{self.root}/journals"
        self._tables: dict[str, Table] = {}
        self._claiming = threading.RLock()
        self._held = threading.local()

    def table(self, name: str) -> Table:
        """Return the named table, which may not exist yet. The lookup ignores case and square brackets."""
        key = table_key(name)
        return self._tables.get(key) or self._tables.setdefault(
            key, Table(self.spark, self._folder("tables", key))
        )

    def declare(
        self, catalog_df: DataFrame, layouts: Mapping[str, Layout] | None = None
    ) -> None:
        """Create any missing tables from a ``COLUMN_CATALOG_SCHEMA`` DataFrame, with optional per-table ``layouts``."""
        catalog_rows = catalog_df.orderBy("table_name", "column_no").collect()
        for table_name, column_rows in groupby(
            catalog_rows, lambda row: row.table_name
        ):
            fields = [
                column(
                    row.column_name,
                    normalize_catalog_type(row.data_type),
                    width=row.max_length,
                    default=row.default_value,
                )
                for row in column_rows
            ]
            self.table(table_name).ensure(
                StructType(fields), layout=(layouts or {}).get(table_name)
            )

    def export(self, name: str) -> Publication:
        """Return the named export. Its ``parts`` are the folders containing the current version's files."""
        return Publication(self.spark, self._folder("exports", name))

    @contextmanager
    def held_back(
        self, publications: Iterable[Publication], open_ended: bool = False
    ) -> Iterator[None]:
        """Defer this thread's commits to the given tables, committing only if the block exits without an error.

        :param open_ended: also defer the commits of nested blocks until this block exits. Their tables are locked
            in arbitrary order, so to avoid deadlock no other block may acquire table locks in the meantime.
        """
        with ExitStack() as stack:
            if open_ended and not hasattr(self._held, "outermost"):
                stack.enter_context(self._claiming)
                self._held.outermost = stack
                stack.callback(delattr, self._held, "outermost")
            with self._claiming:
                for publication in publications:
                    getattr(self._held, "outermost", stack).enter_context(
                        publication.held_back()
                    )
            yield

    def scope(self, variables: Variables | None = None) -> SqlScope:
        """Return a SQL scope that exposes the warehouse's tables and SQL functions, and the variables, to Spark."""
        table_names = map(unquote, self.files.names(f"{self.root}/tables"))
        return SqlScope(
            self.spark,
            dict(variables or {}),
            table_names,
            self.table,
            self.stored_routines.functions(),
        )

    def query(
        self, sql: str, variables: Variables | None = None, **dataframes: DataFrame
    ) -> DataFrame:
        """Run a Spark SQL query over warehouse tables and functions, the given DataFrames and the session catalog.

        ``IDENTIFIER(@[Name])`` resolves to the table or column named by a variable.
        """
        return self.scope(variables).query(sql, **dataframes)

    def log(self) -> DataFrame:
        """Return all log events, including those from in-progress or crashed runs."""
        log_df = self.table(LOG_TABLE).ensure(control_tables.RUN_LOG_SCHEMA).read()
        journal_paths = [
            f"{self.journal_folder}/{name}"
            for name in self.files.names(self.journal_folder)
        ]
        if not journal_paths:
            return log_df
        key_columns = ["queue_id", "log_id"]
        journal_df = read_parquet(self.spark, log_df.schema, journal_paths).select(
            "*", "_metadata.file_name"
        )
        unmerged_df = last_per_key(journal_df, key_columns, ["file_name"]).join(
            log_df, key_columns, "left_anti"
        )
        return log_df.unionByName(unmerged_df.drop("file_name"))

    def rejects(self) -> DataFrame:
        """Return all quarantined rows with their run, task, source, raw text and reject reason."""
        return self.quarantine.rejects()

    def export_rejects(self, queue_id: int, flow: str = "task") -> DataFrame:
        """Export a run's rejects as ``rejects_<queue_id>``, partitioned by task or source, and return them."""
        rejects_df = self.rejects().filter(col("queue_id") == queue_id)
        with self.export(f"rejects_{queue_id}").change() as pending:
            pending.clear()
            write_reject_files(
                rejects_df.withColumn("flow", col(flow)),
                pending.new_part(f"run {queue_id}"),
            )
        return rejects_df

    def set_aside(self, df: DataFrame, task_name: str) -> DataFrame:
        """Quarantine rows flagged as rejects and return the materialized valid rows."""
        validation_result = screen(df, task_name)
        self.quarantine.keep(validation_result, task_name)
        return validation_result.fitting()

    def _folder(self, category: str, name: str) -> str:
        if not name.strip("."):
            raise LoadError(f"{name!r} is not a usable name")
        return f"{self.root}/{category}/{quote(name, safe='')}"

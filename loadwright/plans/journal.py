"""Buffer a run's events and commit them to the run log.

A run logs only a few events per task, too few to justify a Spark job. Events are written to small files as they
occur so that they survive a crash, then committed to the log table as a single part when the run ends.
"""

import threading
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from loadwright import control_tables
from loadwright.control_tables import DESCRIPTION_WIDTH
from loadwright.operators.log_events import description_format
from loadwright.operators.numbering import max_key
from loadwright.plans.warehouse import LOG_TABLE, Warehouse
from loadwright.schema import as_schema
from loadwright.storage.files import read_parquet
from loadwright.storage.publication import PendingVersion
from loadwright.storage.table import Table, compact_writes

# Log table property holding the run ID high-water mark, so IDs of active or archived runs are never reused.
LAST_RUN_PROPERTY = "last_run"


def last_run_id(log_table: Table, change: PendingVersion) -> int:
    """Return the highest queue_id allocated so far."""
    if LAST_RUN_PROPERTY in change.properties:
        return change.properties[LAST_RUN_PROPERTY]
    return max_key(log_table.read(), "queue_id") if change.kept else 0


class Journal:
    """Event log for one run. Allocates the next queue_id, or resumes the given run after its last stored event."""

    def __init__(self, warehouse: Warehouse, queue_id: int | None = None):
        self._files = warehouse.files
        self._log = warehouse.table(LOG_TABLE)
        schema = as_schema(control_tables.RUN_LOG_SCHEMA)
        self._last_log_id = 0
        with self._log.change() as change:
            change.properties.setdefault("schema", schema.jsonValue())
            last_run = last_run_id(self._log, change)
            self.queue_id = last_run + 1 if queue_id is None else queue_id
            change.properties[LAST_RUN_PROPERTY] = max(last_run, self.queue_id)
        if self.queue_id <= last_run:
            self._last_log_id = max_key(
                warehouse.log().where(col("queue_id") == queue_id), "log_id"
            )
        self._schema = to_arrow_schema(schema)
        self._own_folder = self._files.new_folder(
            warehouse.journal_folder, f"run {self.queue_id}"
        )
        self._events: dict[int, dict] = {}
        self._unsaved: set[int] = set()
        self._saves = 0
        self._lock = threading.Lock()

    def add(
        self,
        task_name: str,
        event_time: datetime,
        status: int,
        row_count: int = 0,
        description: str | None = None,
    ) -> int:
        """Buffer an event and return its log_id."""
        with self._lock:
            log_id = self._last_log_id = self._last_log_id + 1
            message = description or description_format(status).format(
                task_name, row_count
            )
            values = (
                log_id,
                self.queue_id,
                task_name,
                event_time,
                int(status),
                row_count,
                message[:DESCRIPTION_WIDTH],
            )
            self._events[log_id] = dict(zip(self._schema.names, values))
            self._unsaved.add(log_id)
            return log_id

    def set_rows(self, log_id: int, row_count: int) -> None:
        """Backfill a start event's row count. Source rows are counted during the load to avoid an extra pass."""
        with self._lock:
            self._events[log_id]["rows_affected"] = row_count
            self._unsaved.add(log_id)

    def save(self) -> None:
        with self._lock:
            self._saves += 1
            self._write(
                f"{self._own_folder}/{self._saves:08d}.parquet", sorted(self._unsaved)
            )
            self._unsaved.clear()

    def close(self) -> None:
        with self._log.change() as change:
            if self._log.layout.columns:
                self._write(
                    events_path := f"{self._own_folder}/{self._saves + 1:08d}.parquet",
                    sorted(self._events),
                )
                self._log.stage(
                    change,
                    read_parquet(self._log.spark, self._log.schema, [events_path]),
                )
            else:
                self._write(
                    f"{change.new_part(f'run {self.queue_id}')}/events.parquet",
                    sorted(self._events),
                )
            compact_writes(self._log, change)
        self._files.discard(self._own_folder)

    def _write(self, path: str, log_ids: list[int]) -> None:
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_pylist(
                [self._events[log_id] for log_id in log_ids], self._schema
            ),
            buffer,
        )
        self._files.create(path, buffer.getvalue().to_pybytes())

"""Audited runs: run variables, task start and end logging, and cancellation."""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame

from loadwright.codes import Status
from loadwright.control_tables import TASK_NAME_WIDTH
from loadwright.errors import RejectedRowsError, RunStopped
from loadwright.plans.journal import Journal
from loadwright.plans.screening import ValidatedOutput, screen
from loadwright.plans.sql_text import Variables
from loadwright.plans.warehouse import Warehouse
from loadwright.storage.layout import UNPARTITIONED, Layout

# Appended to the process name to form the name of a run's start and end events.
EXECUTION_SUFFIX = "_PackageExecution"
# Prefix for the description of error events.
ERROR_PREFIX = "Description: "


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _error_message(error: BaseException) -> str:
    return f"{ERROR_PREFIX}{error}".replace('"', "")


@dataclass
class Task:
    """A logged unit of work. ``folder`` is its output location, set once writing starts."""

    run: "Run" = field(repr=False)
    name: str
    status: Status = Status.STARTED
    source_rows: int = 0
    loaded_rows: int = 0
    rejected_rows: int = 0
    abort_on_rejects: bool = False
    folder: str | None = None

    def screen(
        self, df: DataFrame, folder: str | None = None, layout: Layout = UNPARTITIONED
    ) -> ValidatedOutput:
        """Write the source rows, quarantine those flagged as invalid, and set the row counts from the same pass."""
        warehouse = self.run.warehouse
        queue_id = self.run.queue_id
        self.folder = folder
        validated = screen(df, self.name, queue_id, folder, layout)
        self.rejected_rows += validated.rejected_count
        self.source_rows = validated.fitting_count + self.rejected_rows
        self.run.check_stop()
        warehouse.quarantine.keep(validated, f"run {queue_id} {self.name}")
        if self.abort_on_rejects and self.rejected_rows:
            raise RejectedRowsError(
                f"{self.rejected_rows} of {self.source_rows} rows do not fit the target"
            )
        return validated


class Run:
    """Context manager for an audited run. Wrap each unit of work in :meth:`task`.

    If a task rejects rows, both the task and the run end as Failed, but later tasks still execute. An exception is
    logged as Failed and re-raised. A stop request is logged as Stopped and ends the run without raising.

    :param should_stop: callback polled every ``poll_seconds`` and before each commit. Once it returns True, the
        run's Spark jobs are cancelled.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        process_name: str,
        *,
        variables: Variables | None = None,
        queue_id: int | None = None,
        should_stop: Callable[["Run"], bool] | None = None,
        poll_seconds: float = 5.0,
        clock: Callable[[], datetime] = utc_now,
    ):
        self.warehouse = warehouse
        self.variables = dict(variables or {})
        self.status = Status.QUEUED
        self.tasks: list[Task] = []
        self._name = (process_name + EXECUTION_SUFFIX)[:TASK_NAME_WIDTH]
        self._journal = Journal(warehouse, queue_id)
        self._clock = clock
        self._should_stop = should_stop
        self._poll_seconds = poll_seconds
        self._stopping = False
        self._ended = threading.Event()
        self._job_tag = f"run-{uuid.uuid4().hex}"

    @property
    def queue_id(self) -> int:
        return self._journal.queue_id

    def __enter__(self) -> Self:
        self.status = Status.STARTED
        self._journal.add(self._name, self._clock(), self.status)
        if self._should_stop:
            threading.Thread(target=self._watch_for_stop, daemon=True).start()
        return self

    def __exit__(
        self, _type: type | None, error: BaseException | None, _traceback: object
    ) -> bool:
        self._ended.set()
        if isinstance(error, RunStopped):
            self.status = Status.STOPPED
        elif error or any(task.status is Status.FAILED for task in self.tasks):
            self.status = Status.FAILED
        else:
            self.status = Status.FINISHED
        message = (
            _error_message(error) if error and self.status is Status.FAILED else None
        )
        self._journal.add(self._name, self._clock(), self.status, description=message)
        self._journal.close()
        return self.status is Status.STOPPED

    def query(self, sql: str, **dataframes: DataFrame) -> DataFrame:
        """Run a SQL query against the warehouse using the current variable values."""
        return self.warehouse.query(sql, self.variables, **dataframes)

    def check_stop(self) -> None:
        if self._stop_wanted():
            raise RunStopped

    @contextmanager
    def task(self, name: str) -> Iterator[Task]:
        """Log a start event with the task's source row count, and an end event with its loaded count and status."""
        self.check_stop()
        task = Task(self, name[:TASK_NAME_WIDTH])
        message = None
        self.tasks.append(task)
        start_log_id = self._journal.add(task.name, self._clock(), task.status)
        self._journal.save()
        try:
            with self._cancellable():
                yield task
            task.status = Status.FAILED if task.rejected_rows else Status.FINISHED
        except BaseException as error:
            task.loaded_rows = 0
            if self._stopping:
                task.status = Status.STOPPED
                raise RunStopped from error
            task.status, message = Status.FAILED, _error_message(error)
            raise
        finally:
            self._journal.set_rows(start_log_id, task.source_rows)
            self._journal.add(
                task.name, self._clock(), task.status, task.loaded_rows, message
            )
            self._journal.save()

    @contextmanager
    def _cancellable(self) -> Iterator[None]:
        spark_context = self.warehouse.spark.sparkContext
        if not self._should_stop or self._job_tag in spark_context.getJobTags():
            yield
            return
        spark_context.addJobTag(self._job_tag)
        try:
            yield
        finally:
            spark_context.removeJobTag(self._job_tag)

    def _stop_wanted(self) -> bool:
        if self._should_stop and not self._stopping and self._should_stop(self):
            self._stopping = True
        return self._stopping

    def _watch_for_stop(self) -> None:
        while not self._ended.wait(self._poll_seconds):
            if self._stop_wanted():
                self.warehouse.spark.sparkContext.cancelJobsWithTag(self._job_tag)

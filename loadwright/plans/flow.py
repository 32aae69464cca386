"""Flow definitions: a source, a target, and the rules for loading one into the other."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loadwright.codes import LOAD_MODES
from loadwright.errors import LoadError
from loadwright.operators.mapping import Mapping, map_explicit
from loadwright.plans.run import Run, Task
from loadwright.schema import column


@dataclass(frozen=True)
class LoadRules:
    """Load settings that can be shared by the flows in a task set.

    :param mode: None appends and Truncate overwrites. Delete first removes the rows matching ``delete_filter``,
        or all rows if there is no filter. Source rows that do not match the filter are still loaded.
    :param allow_truncate: truncate values that are too long instead of rejecting their rows.
    :param abort_on_rejects: raise without committing if any row is rejected.
    :param delete_keys: key columns for Delete mode on a warehouse table. If set, rows whose key matches a loaded
        row are deleted instead of those matching ``delete_filter``.
    """

    mode: str = "None"
    delete_filter: str = ""
    allow_truncate: bool = False
    abort_on_rejects: bool = False
    delete_keys: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.mode.title() not in LOAD_MODES:
            raise LoadError(
                f"load mode {self.mode!r} is not one of {', '.join(LOAD_MODES)}"
            )

    @property
    def appends(self) -> bool:
        return self.mode.title() == "None"

    @property
    def deletes_slice(self) -> bool:
        return self.mode.title() == "Delete" and bool(
            self.delete_keys or self.delete_filter.strip()
        )

    @property
    def replaces(self) -> bool:
        return not (self.appends or self.deletes_slice)

    def clearing(self, task: Task) -> AbstractContextManager[Task]:
        """Return a context manager that logs the truncate or delete as a separate task within the flow's task."""
        return task.run.task(f"{task.name}_{self.mode}")


APPEND = LoadRules("None")
REPLACE = LoadRules("Truncate")


class Source(Protocol):
    def read(self, run: Run, schema: StructType | None) -> DataFrame:
        """Return the rows to load. Schemaless sources use the target's schema."""


class Target(Protocol):
    def schema(self, run: Run) -> StructType | None:
        """Return the schema required by the target, if any."""

    def load(self, task: Task, df: DataFrame, rules: LoadRules) -> None:
        """Write the rows and set the task's row counts."""


@dataclass(frozen=True)
class Flow:
    name: str
    source: Source
    target: Target
    rules: LoadRules = APPEND
    mappings: Sequence[Mapping] = ()

    def execute(self, run: Run, prefix: str = "") -> None:
        with run.task(prefix + self.name) as task:
            task.abort_on_rejects = self.rules.abort_on_rejects
            source_df = self.source.read(run, self._source_schema(run))
            self.target.load(
                task,
                map_explicit(source_df, self.mappings) if self.mappings else source_df,
                self.rules,
            )

    def _source_schema(self, run: Run) -> StructType | None:
        """Return the schema used to read a schemaless source.

        This is the mapped source columns as strings, in mapping order, or the target schema if there are no mappings.
        """
        if not self.mappings:
            return self.target.schema(run)
        return StructType(
            [
                column(name, "string")
                for name in dict.fromkeys(item.source for item in self.mappings)
            ]
        )

"""Exceptions raised by the library."""

from pyspark.sql import DataFrame


class LoadError(Exception):
    """A load, statement or definition cannot be executed."""


class SchemaError(LoadError):
    """Source and target schemas do not match. The message lists the mismatched columns."""


class SchemaDriftError(SchemaError):
    """Columns required by a downstream consumer are missing. ``lost`` is a materialized table listing them all."""

    def __init__(self, message: str, lost: DataFrame):
        super().__init__(message)
        self.lost = lost


class MissingTableError(LoadError):
    """A table or export is referenced before it has been created."""


class RejectedRowsError(LoadError):
    """An all-or-nothing load encountered invalid rows."""


class RunStopped(Exception):
    """The run received a stop request. The task in progress does not publish its output."""

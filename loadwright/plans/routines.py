"""Warehouse routines stored as SQL text: functions, which Spark inlines into queries, and stored procedures."""

from inspect import Parameter, Signature
from typing import NamedTuple

from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from loadwright.errors import LoadError
from loadwright.plans.sql_text import table_key
from loadwright.storage.publication import Publication


class Procedure(NamedTuple):
    """A stored procedure. ``parameters`` use SQL function parameter syntax and are referenced by name in ``body``."""

    parameters: str
    body: str


def parse_signature(parameters: StructType) -> Signature:
    """Build the signature used to bind a procedure's arguments. Defaults are expressions evaluated on each call."""

    def to_parameter(field: StructField) -> Parameter:
        default = (
            expr(field.metadata["default"])
            if "default" in field.metadata
            else Parameter.empty
        )
        return Parameter(field.name, Parameter.POSITIONAL_OR_KEYWORD, default=default)

    try:
        return Signature(list(map(to_parameter, parameters)))
    except ValueError as error:
        raise LoadError(f"not a usable list of parameters: {error}") from error


class StoredRoutines(Publication):
    """Registry of SQL functions and stored procedures.

    Like table names, routine names ignore case and square brackets. A new definition replaces the previous one.
    """

    def functions(self) -> dict[str, str]:
        return self._of_kind("functions")

    def procedure(self, name: str) -> Procedure | None:
        definition = self._of_kind("procedures").get(table_key(name))
        return definition and Procedure(*definition)

    def keep(self, name: str, routine: Procedure | str) -> None:
        """Create or replace a procedure or function definition."""
        kind = "procedures" if isinstance(routine, Procedure) else "functions"
        with self.change() as change:
            change.properties[kind] = change.properties.get(kind, {}) | {
                table_key(name): routine
            }

    def _of_kind(self, kind: str) -> dict:
        return self.properties.get(kind, {}) if self.exists() else {}

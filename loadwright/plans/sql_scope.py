"""Resolve a task's SQL in an isolated Spark session that exposes the warehouse's tables, functions and variables."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadwright.errors import LoadError
from loadwright.functions.times import timestamp_literal
from loadwright.plans.sql_text import Variables, bind
from loadwright.schema import quoted
from loadwright.storage.table import Table


def _plan_to_dataframe(session: SparkSession, plan: JavaObject) -> DataFrame:
    dataset_class = getattr(session._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(session._jsparkSession, plan), session)


class SqlScope:
    """Wraps a cloned SparkSession, isolating warehouses and threads that share the original session.

    :param functions: maps the name of each warehouse SQL function to its definition, starting at the FUNCTION keyword.
    """

    def __init__(
        self,
        spark: SparkSession,
        variables: Variables,
        table_names: Iterable[str],
        get_table: Callable[[str], Table],
        functions: Mapping[str, str],
    ):
        self.variables = variables
        self.functions = dict(functions)
        self.names = {*table_names, *functions}
        self.session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        self.session.conf.set("spark.sql.variable.substitute", False)
        self.within_procedures: list[str] = []
        self._shared, self._table = spark, get_table
        self._parser = self.session._jsparkSession.sessionState().sqlParser()
        self._mentioned: set[str] = set()
        self._declared: set[str] = set()
        self._shown_parts: dict[str, list[str]] = {}

    def declare(self, name: str, value: object, type_name: str = "") -> None:
        if isinstance(value, datetime) and not value.tzinfo:
            value = timestamp_literal(value)
        value_sql = f"CAST(:value AS {type_name})" if type_name else ":value"
        self.session.sql(
            f"DECLARE OR REPLACE VARIABLE {quoted(name)} = {value_sql}",
            {"value": value},
        )
        self._declared.add(name)

    def bind(self, sql: str) -> str:
        """Rewrite SQL for this session. Call :meth:`refresh` to register the tables and functions it references."""
        text, session_variables, referenced_names = bind(
            sql, self.variables, self.names
        )
        for name in session_variables.keys() - self._declared:
            self.declare(name, session_variables[name])
        if session_variables and "IDENTIFIER" in text.upper():
            # Prevent a value that does not name a table from being interpreted as a file path.
            self.session.conf.set("spark.sql.runSQLOnFiles", False)
        self._mentioned |= referenced_names
        return text

    def refresh(self, names: Iterable[str] | None = None) -> None:
        """Update the temp views of referenced tables, and register referenced functions after their dependencies."""
        for name in sorted(self._mentioned if names is None else names):
            table = self._table(name)
            if table.exists() and self._shown_parts.get(name) != (parts := table.parts):
                hidden_columns = (
                    column for column in table.layout.computed if column.startswith("_")
                )
                self.enter(
                    table.scan(parts).drop(*hidden_columns)
                ).createOrReplaceTempView(quoted(name))
                self._shown_parts[name] = parts
            if definition := self.functions.pop(name, None):
                self.refresh(bind(definition, {}, self.names)[2])
                self.session.sql(f"CREATE OR REPLACE TEMPORARY {self.bind(definition)}")

    def query(self, sql: str, **temp_views: DataFrame) -> DataFrame:
        text = self.bind(sql)
        self.refresh()
        for name, df in temp_views.items():
            self.enter(df).createOrReplaceTempView(name)
        return self.leave(self.session.sql(text))

    def parse(self, sql: str) -> JavaObject:
        """Parse a statement into an unresolved Spark logical plan."""
        try:
            return self._parsed(self._parser.parsePlan, self.bind(sql))
        except ParseException as error:
            raise LoadError(f"not a supported statement: {sql}\n{error}") from error

    def parameters(self, sql: str) -> StructType:
        """Parse a routine's parameter list into a schema, with each DEFAULT expression in its field's metadata."""
        if not sql.strip():
            return StructType()
        return StructType.fromJson(
            json.loads(
                self._parsed(self._parser.parseRoutineParam, self.bind(sql)).json()
            )
        )

    def _parsed(self, parse_fn: Callable[[str], JavaObject], text: str) -> JavaObject:
        """Parse text with this scope's session active.

        Spark's parser uses the config of the thread's active session, which could otherwise substitute ``${...}``.
        """
        session_class = getattr(self.session._jvm, "org.apache.spark.sql.SparkSession")
        previous_session = session_class.getActiveSession()
        session_class.setActiveSession(self.session._jsparkSession)
        try:
            return parse_fn(text)
        finally:
            session_class.setActiveSession(
                previous_session.get() if previous_session.isDefined() else None
            )

    @contextmanager
    def showing(self, with_clause: JavaObject, cte_names: list[str]) -> Iterator[None]:
        """Register the CTEs of a parsed WITH clause as temp views, restoring any shadowed views on exit."""
        session = self.session
        catalog = self.session.catalog
        scans = {
            name: session._jvm.PythonUtils.toSeq([self.parse(f"TABLE {quoted(name)}")])
            for name in cte_names
        }
        cte_dfs = {
            name: self.rows(with_clause.withNewChildren(scan))
            for name, scan in scans.items()
        }
        shadowed_dfs = {
            name: session.table(quoted(name))
            for name in cte_names
            if catalog.tableExists(quoted(name))
        }
        for name, df in cte_dfs.items():
            df.createOrReplaceTempView(quoted(name))
        try:
            yield
        finally:
            for name in cte_names:
                session.sql(f"DROP VIEW {quoted(name)}")
            for name, df in shadowed_dfs.items():
                df.createOrReplaceTempView(quoted(name))

    def identified(self, plan: JavaObject) -> JavaObject:
        """Resolve the IDENTIFIER clause of a parsed statement or table reference, if it has one."""
        if plan.nodeName() != "PlanWithUnresolvedIdentifier":
            return plan
        (name,) = self.values(self.column(plan.identifierExpr()))
        return plan.planBuilder().apply(
            self._parsed(self._parser.parseMultipartIdentifier, name), plan.children()
        )

    def rows(self, plan: JavaObject) -> DataFrame:
        """Return a DataFrame for a parsed plan. Commands are executed eagerly."""
        return _plan_to_dataframe(self.session, plan)

    def column(self, expression: JavaObject) -> Column:
        """Wrap a parsed expression as a Column, for use on DataFrames bound to this scope by :meth:`enter`."""
        return Column(
            getattr(
                self.session._jvm, "org.apache.spark.sql.classic.ExpressionUtils"
            ).column(expression)
        )

    def values(self, *expressions: Column) -> tuple:
        """Evaluate scalar expressions that do not depend on an input row."""
        return tuple(self.session.sql("VALUES (0)").select(*expressions).first())

    def enter(self, df: DataFrame) -> DataFrame:
        return _plan_to_dataframe(self.session, df._jdf.queryExecution().analyzed())

    def leave(self, df: DataFrame) -> DataFrame:
        """Rebind a resolved DataFrame to the shared session to reuse its compiled code and Python workers."""
        return _plan_to_dataframe(self._shared, df._jdf.logicalPlan())

"""Execute SQL statements against warehouse tables.

Spark parses each statement, then resolves and evaluates its queries and expressions. Spark cannot update or delete
rows in Parquet, so changes are committed through the same DataFrame operations that a Python caller would use.
"""

import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when
from pyspark.sql.types import StructType

from loadwright.errors import LoadError, MissingTableError, SchemaError
from loadwright.operators.conform import convert_or_fail, fill_defaults
from loadwright.operators.mapping import map_by_source
from loadwright.operators.numbering import assign_identity, max_key
from loadwright.plans import merges
from loadwright.plans.routines import parse_signature
from loadwright.plans.sql_scope import SqlScope
from loadwright.plans.sql_text import split_statements, table_key
from loadwright.plans.warehouse import Warehouse
from loadwright.schema import identity_field, named, quoted
from loadwright.storage.layout import Layout
from loadwright.storage.scratch import materialize
from loadwright.storage.table import Table, Transform

_COMMAND_CLASS = "org.apache.spark.sql.catalyst.plans.logical.Command"
_WITH_NODE = "UnresolvedWith"
# Commands that only affect the scope's session, and control-flow nodes that Spark SQL scripting executes natively.
_SESSION_SCOPED_COMMANDS = ("CreateVariable", "SetVariable", "CreateViewCommand")
_BRANCHES = ("IfElseStatement", "SearchedCaseStatement", "SimpleCaseStatement")
_LOOPS = ("ForStatement", "LoopStatement", "RepeatStatement", "WhileStatement")
_CONTROL_FLOW = ("CompoundBody", *_BRANCHES, *_LOOPS)


def _items(scala_seq: JavaObject) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def _target(scope: SqlScope, plan: JavaObject) -> tuple[str, str]:
    """Return the name of a statement's target table or function, and the alias its expressions use for it."""
    node = (
        plan.children().head()
        if plan.nodeName() in _CREATE_STATEMENTS
        else plan.table()
    )
    alias, node = (
        (node.alias(), node.child())
        if node.nodeName() == "SubqueryAlias"
        else ("", node)
    )
    node = scope.identified(node)
    name_parts = (
        node.nameParts()
        if node.nodeName() == "UnresolvedIdentifier"
        else node.multipartIdentifier()
    )
    name = table_key(name_parts.mkString("."))
    return name, alias or name.rpartition(".")[2]


def _strip_with_clause(scope: SqlScope, plan: JavaObject) -> JavaObject:
    """Remove the leading WITH clause from a DML statement or command. Queries are returned unchanged."""
    if plan.nodeName() != _WITH_NODE:
        return plan
    child = scope.identified(plan.child())
    return (
        child
        if child.nodeName() in _STATEMENT_HANDLERS or _is_command(scope, child)
        else plan
    )


def _resolve_column_name(table: Table, column_name: str) -> str:
    """Resolve a column name against the table schema case-insensitively, as SQL does."""
    names = {name.lower(): name for name in table.schema.names}
    if column_name.lower() not in names:
        raise SchemaError(f"the table has no column: {column_name}")
    return names[column_name.lower()]


def make_expression_transform(
    scope: SqlScope, alias: str, **expressions: Column
) -> Transform:
    """Return a transform that adds columns to a subset of a table's rows. Subqueries still see the whole table."""
    return lambda df: scope.leave(scope.enter(df).alias(alias).withColumns(expressions))


def _execute_create(warehouse: Warehouse, scope: SqlScope, plan: JavaObject) -> None:
    name, _ = _target(scope, plan)
    table = warehouse.table(name)
    partitioning = _items(plan.partitioning())
    if table.exists() and plan.nodeName() == "CreateTableAsSelect":
        if plan.ignoreIfExists():
            return
        raise LoadError(f"table {name} exists already")
    if any(spec.name() != "identity" for spec in partitioning):
        raise LoadError(f"a statement can partition {name} only by its columns")
    with table.change() as change:
        change.clear()
        change.properties = {
            "layout": asdict(
                Layout([spec.reference().fieldNames()[0] for spec in partitioning])
            )
        }
        table.stage(change, scope.leave(scope.rows(plan.query())))


def _execute_insert(warehouse: Warehouse, scope: SqlScope, plan: JavaObject) -> None:
    table, source_df = warehouse.table(_target(scope, plan)[0]), scope.leave(
        scope.rows(plan.query())
    )
    if not plan.partitionSpec().isEmpty():
        raise LoadError(
            "an INSERT takes its partitions from its rows, not from a PARTITION clause"
        )
    schema = table.schema
    identity = identity_field(table.schema)
    specified_names = (
        source_df.columns if plan.byName() else _items(plan.userSpecifiedCols())
    )
    names = [_resolve_column_name(table, name) for name in specified_names] or [
        f.name for f in schema if f != identity
    ]
    source_df = source_df.toDF(*names)
    insert_df = source_df.select(
        *(
            convert_or_fail(named(f.name), f.dataType, schema[f.name]).alias(f.name)
            for f in source_df.schema
        )
    )
    omitted_fields = StructType([f for f in schema if f.name not in names])
    insert_df = fill_defaults(map_by_source(insert_df, schema), omitted_fields)
    with table.change() as change:
        if plan.overwrite():
            change.clear()
        if identity:
            ordered_df = materialize(
                insert_df.withColumn("_order", monotonically_increasing_id())
            )
            last_key = max_key(table.read(change.kept), identity.name)
            insert_df = assign_identity(
                ordered_df, last_key, identity.name, ["_order"]
            ).to(schema)
        table.stage(change, insert_df)


def _execute_update(warehouse: Warehouse, scope: SqlScope, plan: JavaObject) -> None:
    name, alias = _target(scope, plan)
    table = warehouse.table(name)
    values = {}
    assignments = {}
    condition = (
        scope.column(plan.condition().get())
        if plan.condition().isDefined()
        else lit(True)
    )
    for index, assignment in enumerate(_items(plan.assignments())):
        column = (
            assignment.key()
            .nameParts()
            .mkString(".")
            .lower()
            .removeprefix(f"{alias.lower()}.")
        )
        values[f"_new{index}"] = when(condition, scope.column(assignment.value()))
        if (column := _resolve_column_name(table, column)) in assignments:
            raise LoadError(f"an UPDATE sets {column} twice")
        assignments[column] = col(f"_new{index}")
    merges.update_rows(
        table,
        assignments,
        col("_hit"),
        make_expression_transform(scope, alias, _hit=condition, **values),
    )


def _execute_delete(warehouse: Warehouse, scope: SqlScope, plan: JavaObject) -> None:
    name, alias = _target(scope, plan)
    if not (table := warehouse.table(name)).exists():
        raise MissingTableError(f"table {name} does not exist")
    with table.change() as change:
        if plan.nodeName() == "TruncateTable" or plan.condition().toString() == "true":
            change.clear()
        else:
            flag_matches = make_expression_transform(
                scope, alias, _hit=scope.column(plan.condition())
            )
            merges.stage_delete(table, change, col("_hit"), flag_matches)


def _execute_call(warehouse: Warehouse, scope: SqlScope, plan: JavaObject) -> None:
    arguments = [
        (
            (arg.key(), arg.value())
            if arg.nodeName() == "NamedArgumentExpression"
            else (None, arg)
        )
        for arg in _items(plan.args())
    ]
    name = plan.procedure().nameParts().mkString(".")
    call_routine(
        warehouse, scope, name, [(key, scope.column(value)) for key, value in arguments]
    )


def _resolve_routine(
    warehouse: Warehouse, caller: SqlScope, name: str
) -> tuple[Callable[..., None], inspect.Signature]:
    routines = {
        table_key(routine_name): routine
        for routine_name, routine in warehouse.routines.items()
    }
    if python_routine := routines.get(table_key(name)):
        return partial(python_routine, warehouse), inspect.signature(
            partial(python_routine, warehouse)
        )
    if not (procedure := warehouse.stored_routines.procedure(name)):
        raise LoadError(f"there is no routine {name}")
    if table_key(name) in caller.within_procedures:
        raise LoadError(
            f"routine {name} calls itself without end: {', '.join(caller.within_procedures)}, {name}"
        )

    procedure_scope = warehouse.scope()
    procedure_scope.within_procedures = [*caller.within_procedures, table_key(name)]
    parameters = procedure_scope.parameters(procedure.parameters)

    def run_procedure(*values: object) -> None:
        for parameter, value in zip(parameters, values):
            if isinstance(value, Column):
                procedure_scope.refresh()
                (value,) = procedure_scope.values(value)
            procedure_scope.variables[parameter.name] = value
            procedure_scope.declare(
                parameter.name, value, parameter.dataType.simpleString()
            )
        execute_sql(warehouse, procedure_scope, procedure.body)

    return run_procedure, parse_signature(parameters)


def _force_evaluation(df: DataFrame) -> None:
    """Evaluate a DataFrame and discard the result, so that validation queries still run."""
    df.write.format("noop").mode("append").save()


def _call_sql_function(
    warehouse: Warehouse, name: str, keys: list[str | None], values: tuple
) -> DataFrame:
    scope = warehouse.scope({f"v{index}": value for index, value in enumerate(values)})
    args_sql = ", ".join(
        f"{key} => @[v{index}]" if key else f"@[v{index}]"
        for index, key in enumerate(keys)
    )
    returns_table = scope.parse(f"CREATE {scope.functions[name]}").isTableFunc()
    return scope.query(
        f"SELECT {'* FROM' if returns_table else ''} {quoted(name)}({args_sql})"
    )


def call_routine(
    warehouse: Warehouse,
    scope: SqlScope,
    name: str,
    arguments: Sequence[tuple[str | None, Column]],
) -> None:
    """Call a SQL function, SQL procedure or Python routine. Argument name matching ignores case and underscores."""

    def normalize_name(parameter: str) -> str:
        return parameter.lower().replace("_", "")

    values = scope.values(*(value for _, value in arguments))
    if table_key(name) in warehouse.stored_routines.functions():
        _force_evaluation(
            _call_sql_function(
                warehouse, table_key(name), [key for key, _ in arguments], values
            )
        )
        return
    routine, signature = _resolve_routine(warehouse, scope, name)
    parameters = {
        normalize_name(parameter): parameter for parameter in signature.parameters
    }
    keys = [key and parameters.get(normalize_name(key), key) for key, _ in arguments]
    named_args = {key: value for key, value in zip(keys, values) if key}
    if len(named_args) + keys.count(None) < len(keys):
        raise LoadError(f"routine {name}: an argument is given twice")
    try:
        bound = signature.bind(
            *(value for key, value in zip(keys, values) if not key), **named_args
        )
    except TypeError as error:
        raise LoadError(f"routine {name}: {error}") from error
    bound.apply_defaults()
    routine(*bound.args, **bound.kwargs)


def _define_function(
    warehouse: Warehouse, scope: SqlScope, plan: JavaObject, text: str
) -> None:
    """Store a SQL function once Spark has validated it against the current tables."""
    name = _target(scope, plan)[0]
    definition = text[text.upper().index("FUNCTION") :]
    if name in warehouse.stored_routines.functions() and not plan.replace():
        raise LoadError(f"function {name} exists already")
    scope.functions[name] = definition
    scope.refresh([name])
    warehouse.stored_routines.keep(name, definition)


_CREATE_STATEMENTS = (
    "CreateTableAsSelect",
    "ReplaceTableAsSelect",
    "CreateUserDefinedFunction",
)
_STATEMENT_HANDLERS = {
    "CreateTableAsSelect": _execute_create,
    "ReplaceTableAsSelect": _execute_create,
    "InsertIntoStatement": _execute_insert,
    "UpdateTable": _execute_update,
    "DeleteFromTable": _execute_delete,
    "TruncateTable": _execute_delete,
}


def _dispatch_statement(
    warehouse: Warehouse, scope: SqlScope, plan: JavaObject, full_plan: JavaObject
) -> None:
    cte_names = (
        [cte._1() for cte in _items(full_plan.cteRelations())]
        if full_plan.nodeName() == _WITH_NODE
        else []
    )
    if cte_names and _target(scope, plan)[0] in map(table_key, cte_names):
        raise LoadError(
            "a statement can change only a table, not a query of its WITH clause"
        )
    with scope.showing(full_plan, cte_names):
        _STATEMENT_HANDLERS[plan.nodeName()](warehouse, scope, plan)


def _is_command(scope: SqlScope, plan: JavaObject) -> bool:
    return is_instance_of(scope.session.sparkContext._gateway, plan, _COMMAND_CLASS)


def _has_side_effects(scope: SqlScope, node: JavaObject) -> bool:
    """Return whether a script node contains, at any depth, a statement meant to modify state outside the scope."""
    if (kind := node.nodeName()) == "SingleStatement":
        plan = node.parsedPlan()
        plan = plan.child() if plan.nodeName() == _WITH_NODE else plan
        kind = plan.nodeName()
        is_change = kind in (
            "Call",
            "PlanWithUnresolvedIdentifier",
            *_STATEMENT_HANDLERS,
        ) or _is_command(scope, plan)
        return is_change and kind not in _SESSION_SCOPED_COMMANDS
    if kind == "CompoundBody":
        children = _items(node.collection()) + [
            handler.body() for handler in _items(node.handlers())
        ]
    elif kind in _BRANCHES:
        children = _items(node.conditionalBodies()) + _items(node.elseBody().toList())
    else:
        children = [node.body()] if kind in _LOOPS else []
    return any(_has_side_effects(scope, child) for child in children)


def _split_block(
    scope: SqlScope, block: JavaObject, text: str
) -> list[tuple[JavaObject, str]]:
    nodes = _items(block.collection())
    plans = [
        (
            scope.identified(node.parsedPlan())
            if node.nodeName() == "SingleStatement"
            else node
        )
        for node in nodes
    ]
    kinds = {_strip_with_clause(scope, plan).nodeName() for plan in plans}
    if kinds.isdisjoint(["Call", *_STATEMENT_HANDLERS, *_CREATE_STATEMENTS]):
        return [(block, text)]
    if "CreateUserDefinedFunction" in kinds or not block.handlers().isEmpty():
        raise LoadError(
            "a block cannot create a function, nor declare handlers if it changes tables"
        )
    spans = [
        (node.origin().startIndex().get(), node.origin().stopIndex().get() + 1)
        for node in nodes
    ]
    return [
        (plan, f"BEGIN {text[start:end]}; END")
        for plan, (start, end) in zip(plans, spans)
    ]


def _parse_statements(scope: SqlScope, sql: str) -> list[tuple[JavaObject, str]]:
    """Parse SQL into (plan, text) pairs. A block is split only if it modifies a table or calls a routine."""
    steps = []
    for text in split_statements(sql):
        plan = scope.identified(scope.parse(text))
        steps += (
            _split_block(scope, plan, scope.bind(text))
            if plan.nodeName() == "CompoundBody"
            else [(plan, text)]
        )
    if (
        created := {
            _target(scope, plan)[0]
            for plan, _ in steps
            if plan.nodeName() in _CREATE_STATEMENTS
        }
        - scope.names
    ):
        scope.names |= created
        return _parse_statements(scope, sql)
    return steps


def execute_sql(warehouse: Warehouse, scope: SqlScope, sql: str) -> None:
    """Execute statements in order. Each sees earlier changes, and nothing is committed unless all succeed.

    The same guarantees cover any functions they create and changes made by the SQL procedures they call.
    """
    parsed_statements = _parse_statements(scope, sql)
    steps = [
        (_strip_with_clause(scope, plan), text) for plan, text in parsed_statements
    ]
    for plan, text in steps:
        # Reject nested writes: Spark would apply them to the scope's temp views and report success.
        if plan.nodeName() in _CONTROL_FLOW and _has_side_effects(scope, plan):
            raise LoadError(
                f"a block can change tables only at its top level, and by a supported statement: {text}"
            )
    kinds = [plan.nodeName() for plan, _ in steps]
    targets = [
        warehouse.table(_target(scope, plan)[0])
        for plan, _ in steps
        if plan.nodeName() in _STATEMENT_HANDLERS
    ]
    targets += (
        [warehouse.stored_routines] if "CreateUserDefinedFunction" in kinds else []
    )
    with warehouse.held_back(targets, open_ended="Call" in kinds and len(kinds) > 1):
        for (plan, text), (full_plan, _) in zip(steps, parsed_statements):
            scope.refresh()
            if (kind := plan.nodeName()) in _STATEMENT_HANDLERS:
                _dispatch_statement(warehouse, scope, plan, full_plan)
            elif kind == "Call":
                _execute_call(warehouse, scope, plan)
            elif kind == "CreateUserDefinedFunction":
                _define_function(warehouse, scope, plan, text)
            elif kind in _CONTROL_FLOW:
                scope.session.sql(text)
            elif kind in _SESSION_SCOPED_COMMANDS:
                scope.rows(plan)
            elif _is_command(scope, plan):
                raise LoadError(f"not a supported statement: {text}")
            else:
                _force_evaluation(scope.rows(plan))

"""Run a requested process from its stored XML definition."""

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from decimal import Decimal
from itertools import groupby
from typing import Any
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loadwright.codes import PERIOD_VARIABLES, DocType, Stage, Status
from loadwright.errors import LoadError
from loadwright.functions.delimited import Dialect
from loadwright.operators import mapping
from loadwright.operators.coverage import covered_steps
from loadwright.operators.tasks import apply_optional_filters
from loadwright.plans import sources, targets
from loadwright.plans.flow import Flow, LoadRules, Source, Target
from loadwright.plans.merges import update_rows
from loadwright.plans.process import Executable, Process, Step, TaskSet
from loadwright.plans.run import Run
from loadwright.plans.statements import Assign, Call, Capture, Statement
from loadwright.plans.warehouse import Warehouse
from loadwright.schema import normalize_catalog_type
from loadwright.sinks.delimited import TAB_SEPARATED
from loadwright.sources.database import Database
from loadwright.storage.table import Table

# A connection is a relational database or a folder path. Any other declared connection refers to the warehouse.
Connections = Mapping[str, Database | str]


def _is_true(text: str | None) -> bool:
    return (text or "").strip().lower() in ("1", "true")


# Maps each variable data type to the parser for its initial value.
VARIABLE_TYPES: dict[str, Callable[[str], object]] = {
    "Char": str,
    "String": str,
    "SByte": int,
    "Int16": int,
    "Int32": int,
    "Int64": int,
    "UInt32": int,
    "UInt64": Decimal,
    "Single": float,
    "Double": float,
    "Boolean": _is_true,
    "DateTime": datetime.fromisoformat,
    "DBNull": lambda _: None,
}


def run_request(
    warehouse: Warehouse,
    requests: Table,
    definitions_df: DataFrame,
    queue_id: int,
    connections: Connections | None = None,
    **run_options: Any,
) -> Run:
    """Execute the steps covered by a stored request, export its rejects, and persist its final status.

    The request's period is exposed to the definition as the variables Year, Month and Period (yyyyMM).
    Setting the stored status to Stopped during execution stops the run. Errors, including errors in the definition,
    are logged and mark the request as failed before they propagate. Rejects mark their task as failed in the log,
    but do not fail the request.
    """
    request_df = apply_optional_filters(requests.read(), queue_id=queue_id)
    request = request_df.join(
        apply_optional_filters(definitions_df, doc_type=DocType.PROCESS),
        "process_id",
        "left",
    ).first()
    if request is None:
        raise LoadError(f"there is no run {queue_id}")
    year = request.calendar_year
    month = request.calendar_month or 1
    period_variables = dict(zip(PERIOD_VARIABLES, (year, month, year * 100 + month)))
    if request.request_status != Status.STARTED:
        set_status(requests, queue_id, Status.STARTED)
    run_options.setdefault("should_stop", _make_stop_check(requests, queue_id))
    run = Run(
        warehouse,
        request.process_name or str(request.process_id),
        queue_id=queue_id,
        **run_options,
    )
    final_status = Status.FAILED
    try:
        with run:
            if request.xml_body is None:
                raise LoadError(f"process {request.process_id} has no definition")
            process = read_process(request.xml_body, connections).starting_at(
                request.start_step_id
            )
            steps_df = covered_steps(
                request_df,
                apply_optional_filters(definitions_df, process_id=request.process_id),
            )
            run.variables.update({**process.variables, **period_variables})
            for executable in process.only(
                {row.step_id for row in steps_df.collect()}
            ).work:
                executable.execute(run)
        final_status = (
            Status.STOPPED if run.status is Status.STOPPED else Status.FINISHED
        )
        return run
    finally:
        set_status(requests, queue_id, final_status)
        if any(task.rejected_rows for task in run.tasks):
            warehouse.export_rejects(queue_id)


def run_queue(
    warehouse: Warehouse,
    requests: Table,
    definitions_df: DataFrame,
    connections: Connections | None = None,
) -> None:
    """Execute Queued requests in FIFO order until the queue is empty. A failed request does not block the rest."""
    while (
        request := apply_optional_filters(requests.read(), request_status=Status.QUEUED)
        .orderBy("queue_id")
        .first()
    ):
        try:
            run_request(
                warehouse, requests, definitions_df, request.queue_id, connections
            )
        except Exception:
            # Errors are normally recorded in the log and request status. Re-raise if the failure was not recorded.
            if apply_optional_filters(
                requests.read(), queue_id=request.queue_id, request_status=Status.FAILED
            ).isEmpty():
                raise


def _make_stop_check(requests: Table, queue_id: int) -> Callable[[Run], bool]:
    """Return a callback that checks for Stopped status, re-reading the requests table only when it has changed."""
    last_checked_parts = requests.parts

    def is_stopped(_: Run) -> bool:
        nonlocal last_checked_parts
        if (current_parts := requests.parts) == last_checked_parts:
            return False
        if apply_optional_filters(
            requests.read(current_parts),
            queue_id=queue_id,
            request_status=Status.STOPPED,
        ).isEmpty():
            last_checked_parts = current_parts
            return False
        return True

    return is_stopped


def set_status(requests: Table, queue_id: int, status: Status) -> None:
    update_rows(requests, {"request_status": lit(status)}, col("queue_id") == queue_id)


def read_process(xml_body: str, connections: Connections | None = None) -> Process:
    """Parse an XML definition into a :class:`Process`. ``connections`` override its folders by key or literal path.

    Referencing a connection key that neither the definition nor the caller declares is an error in any element.
    """
    try:
        node = ElementTree.fromstring(xml_body).find("Process")
        if node is None:
            raise LoadError("the definition has no Process")
        folders = {
            element.get("key"): element.get("FileName")
            for element in node.findall("ConnectionSet/*[@FileName]")
        }
        overrides = dict(connections or {})
        declared_keys = {
            None,
            *overrides,
            *(element.get("key") for element in node.findall("ConnectionSet/*")),
        }
        used_keys = {
            element.get(attr)
            for element in node.iter()
            for attr in ("SourceConnection", "TargetConnection")
        }
        if undeclared_keys := sorted(used_keys - declared_keys):
            raise LoadError(
                f"the definition names an undeclared connection: {', '.join(map(repr, undeclared_keys))}"
            )
        folders = {
            key: overrides.get(folder, folder) for key, folder in folders.items()
        }
        return _DefinitionReader(
            folders | overrides, node.get("DefaultAllowTruncate")
        ).process(node)
    except ElementTree.ParseError as error:
        raise LoadError(f"the definition is not well-formed: {error}") from error
    except KeyError as error:
        raise LoadError(
            f"an element of the definition lacks the attribute {error}"
        ) from error


def _parse_int(text: str | None, default: int | None = None) -> int | None:
    return int(text) if re.fullmatch(r" *-?[0-9]+ *", text or "") else default


def _declared(variables_node: Element) -> dict[str, object]:
    return {
        element.attrib["Name"]: _parse_initial_value(element)
        for element in variables_node.findall("Variable")
    }


def _parse_initial_value(variable: Element) -> object:
    data_type = variable.get("DataType", "String")
    text = variable.get("Value", "")
    try:
        parser = VARIABLE_TYPES[data_type]
        return parser(text) if text or parser is str else None
    except (KeyError, ValueError, ArithmeticError) as error:
        raise LoadError(
            f"variable {variable.get('Name')}: {text!r} is no {data_type}"
        ) from error


@dataclass(frozen=True)
class _DefinitionReader:
    """Parses XML elements into steps, flows and statements, preserving document order."""

    connections: Connections
    default_allow_truncate: str | None

    def process(self, node: Element) -> Process:
        executables = []
        seen_step_ids = {None}
        variables = {}
        for child in node:
            if child.tag == "Variables":
                variables |= _declared(child)
            elif (
                child.tag == "Step"
                and (step_id := _parse_int(child.get("ID"))) not in seen_step_ids
            ):
                seen_step_ids.add(step_id)
                stage = _parse_int(child.get("TypeID"), Stage.STAGING)
                executables.append(
                    Step(step_id, child.get("Name", ""), list(self._work(child)), stage)
                )
            else:
                executables += self._settings(child)
        return Process(node.get("Name", ""), executables, variables)

    def _work(self, step: Element) -> Iterator[Executable]:
        task_parsers = {
            "DataFlowSet": ("DataFlow", self._flow),
            "TableStorageSet": ("TableStorage", self._keyed_flow),
            "SQLTaskSet": ("SQLTask", self._statement),
        }
        for child in step:
            if child.tag in task_parsers:
                yield from self._task_sets(child, *task_parsers[child.tag])
            elif child.tag == "PackageExecution":
                yield Call(child.get("Name", ""), child.attrib["PackageName"])
            else:
                yield from self._settings(child)

    def _task_sets(
        self, task_set: Element, tag: str, parse_task: Callable[..., Executable]
    ) -> Iterator[Executable]:
        """Split a task set at variable assignments so that parallel execution does not change the results."""
        for is_task, children in groupby(task_set, lambda child: child.tag == tag):
            if is_task:
                tasks = [parse_task(task_set, task) for task in children]
                yield TaskSet(
                    task_set.get("Name", ""),
                    tasks,
                    _is_true(task_set.get("RunParallel")),
                )
            else:
                yield from (
                    assignment
                    for child in children
                    for assignment in self._settings(child)
                )

    def _settings(self, node: Element) -> Iterator[Assign | Capture]:
        if node.tag == "Variables":
            yield Assign(_declared(node))
        for capture in (
            node.findall("SetVariable") if node.tag == "SetVariables" else ()
        ):
            results = capture.findall("ResultSet")
            positions = {
                result.attrib["VariableName"]: _parse_int(result.get("Order"), 0)
                for result in results
            }
            yield Capture(
                capture.attrib["SQLStatement"],
                positions,
                self._database(capture, "TargetConnection"),
            )

    def _statement(self, task_set: Element, task: Element) -> Statement:
        return Statement(
            task.get("Name", ""),
            task.get("SQLStatement", ""),
            self._database(task_set, "TargetConnection"),
        )

    def _flow(self, task_set: Element, flow: Element) -> Flow:
        rules = LoadRules(
            task_set.get("TruncateOrDeleteBeforeInsert", "None"),
            task_set.get("DeleteFilterClause", ""),
            allow_truncate=_is_true(
                task_set.get("AllowFlatFileTruncate", self.default_allow_truncate)
            ),
            abort_on_rejects=_is_true(task_set.get("AbortFlatFileLoadPostError")),
        )
        mappings = [
            mapping.Mapping(
                element.attrib["SourceColumn"],
                element.attrib["TargetColumn"],
                normalize_catalog_type(element.get("TargetType") or "string"),
                _parse_int(element.get("TargetLength")),
                _is_true(element.get("AllowTruncate")),
            )
            for element in flow.findall("ColumnMapping/Mapping")
        ]
        source = self._source(task_set, flow)
        target = self._target(task_set, flow.get("TargetName", ""))
        return Flow(flow.get("Name", ""), source, target, rules, mappings)

    def _keyed_flow(self, task_set: Element, flow: Element) -> Flow:
        target = targets.EntityTarget(
            flow.attrib["TargetName"],
            (flow.attrib["PartitionKey"], flow.attrib["RowKey"]),
        )
        return Flow(flow.get("TableName", ""), self._source(task_set, flow), target)

    def _source(self, task_set: Element, flow: Element) -> Source:
        name = flow.get("SourceName", "")
        database = self._database(task_set, "SourceConnection")
        match source_type := task_set.get("SourceType"):
            case "Table" | "SELECTSQL" if database:
                return sources.DatabaseSource(database, name, flow.get("SplitColumn"))
            case "Table":
                return sources.TableSource(name)
            case "SELECTSQL":
                return sources.QuerySource(name)
            case "FlatFile" | "Folder":
                dialect = _parse_dialect(
                    task_set, Dialect(header=False, multiline=True), "Encoding"
                )
                return sources.FileSource(self._folder(task_set), name or "*", dialect)
            case "Excel":
                pattern, _, sheet = name.rpartition("!")
                return sources.WorkbookSource(
                    self._folder(task_set), sheet, pattern or "*.xlsx"
                )
            case "TableStorage":
                options = dict(pair.partition("=")[::2] for pair in name.split(";"))
                return sources.EntitySource(
                    options.get("Table", name), options.get("PartitionKey")
                )
            case "SPList":
                return sources.ListSource(name)
        raise LoadError(
            f"set {task_set.get('Name')} has the unknown source type {source_type}"
        )

    def _target(self, task_set: Element, name: str) -> Target:
        database = self._database(task_set, "TargetConnection")
        match target_type := task_set.get("TargetType"):
            case "Table":
                return (
                    targets.DatabaseTarget(database, name)
                    if database
                    else targets.TableTarget(name)
                )
            case "FlatFile":
                return targets.FileTarget(
                    name, _parse_dialect(task_set, TAB_SEPARATED, "TargetEncoding")
                )
            case "Excel":
                export_name, _, sheet = name.rpartition("!")
                return targets.WorkbookTarget(export_name or sheet, sheet)
            case "TableStorage":
                return targets.EntityTarget(name)
            case "SPList":
                return targets.ListTarget(name)
        raise LoadError(
            f"set {task_set.get('Name')} has the unknown target type {target_type}"
        )

    def _database(self, node: Element, attribute: str) -> Database | None:
        connection = self.connections.get(node.get(attribute))
        return connection if isinstance(connection, Database) else None

    def _folder(self, task_set: Element) -> str:
        folder = self.connections.get(task_set.get("SourceConnection"))
        if not isinstance(folder, str):
            raise LoadError(
                f"connection {task_set.get('SourceConnection')} of set {task_set.get('Name')} is no folder"
            )
        return folder


def _parse_dialect(
    task_set: Element, defaults: Dialect, encoding_attribute: str
) -> Dialect:
    return replace(
        defaults,
        separator=task_set.get("ColumnDelimeter") or defaults.separator,
        record_end=task_set.get("RowDelimeter") or defaults.record_end,
        header=_is_true(
            task_set.get("IsColumnNamesInFirstDataRow", str(defaults.header))
        ),
        encoding=task_set.get(encoding_attribute)
        or ("utf-16" if _is_true(task_set.get("UniCode")) else "utf-8"),
        multiline=_is_true(task_set.get("QuotedLineBreaks", str(defaults.multiline))),
    )

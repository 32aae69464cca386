"""Audited warehouse loading on Apache Spark."""

from loadwright.codes import Stage, Status
from loadwright.errors import (
    LoadError,
    MissingTableError,
    RejectedRowsError,
    SchemaDriftError,
    SchemaError,
)
from loadwright.functions.delimited import Dialect
from loadwright.operators.mapping import Mapping
from loadwright.plans.flow import APPEND, REPLACE, Flow, LoadRules
from loadwright.plans.merges import (
    compact_table,
    delete_keys,
    delete_rows,
    migrate_table,
    update_rows,
)
from loadwright.plans.process import Process, Step, TaskSet, run_tasks
from loadwright.plans.replay import replay_rejects
from loadwright.plans.run import Run
from loadwright.plans.sources import (
    DatabaseSource,
    EntitySource,
    FileSource,
    FrameSource,
    ListSource,
    QuerySource,
    RecordSource,
    RegionalListSource,
    TableSource,
    WorkbookSource,
)
from loadwright.plans.stored_process import read_process, run_queue, run_request
from loadwright.plans.targets import (
    DatabaseTarget,
    EntityTarget,
    FileTarget,
    ListTarget,
    TableTarget,
    WorkbookTarget,
)
from loadwright.plans.warehouse import Warehouse
from loadwright.schema import column
from loadwright.session import build_session
from loadwright.storage.layout import Layout

__all__ = [
    "APPEND",
    "REPLACE",
    "DatabaseSource",
    "DatabaseTarget",
    "Dialect",
    "EntitySource",
    "EntityTarget",
    "FileSource",
    "FileTarget",
    "Flow",
    "FrameSource",
    "Layout",
    "ListSource",
    "ListTarget",
    "LoadError",
    "LoadRules",
    "Mapping",
    "MissingTableError",
    "Process",
    "QuerySource",
    "RecordSource",
    "RegionalListSource",
    "RejectedRowsError",
    "Run",
    "SchemaDriftError",
    "SchemaError",
    "Stage",
    "Status",
    "Step",
    "TableSource",
    "TableTarget",
    "TaskSet",
    "Warehouse",
    "WorkbookSource",
    "WorkbookTarget",
    "build_session",
    "column",
    "compact_table",
    "delete_keys",
    "delete_rows",
    "migrate_table",
    "read_process",
    "replay_rejects",
    "run_queue",
    "run_request",
    "run_tasks",
    "update_rows",
]

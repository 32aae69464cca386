"""Parse stored process definitions into DataFrames of steps, tasks and table lineage.

``definitions`` has process_id, process_name, xml_body and doc_type. A process's *steps* are its Step elements
with a valid id, deduplicated by id with the first occurrence kept. A step's *stage* is its TypeID.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring,
    transform,
    try_validate_utf8,
    when,
    xpath,
)
from pyspark.sql.types import DataType

from loadwright.codes import DocType, Stage
from loadwright.control_tables import TASK_NAME_WIDTH
from loadwright.functions import xml
from loadwright.functions.arrays import (
    deduplicate_keep_first,
    flat_map,
    prevent_pushdown,
)
from loadwright.functions.text import table_name
from loadwright.functions.times import timestamp_literal
from loadwright.functions.typed import parse_integer, parse_text
from loadwright.functions.xml import children, element_schema
from loadwright.operators.graphs import transitive_closure
from loadwright.operators.mutations import last_per_key
from loadwright.operators.rejects import (
    ERROR_COLUMN,
    RAW_RECORD_COLUMN,
    error_struct,
    origin,
)

ROOT_ELEMENT = "Definition"

_TASK_SCHEMA = element_schema("Name", "SourceName", "TargetName", "SQLStatement")
_TASK_SET_SCHEMA = element_schema(
    "Name",
    "SourceConnection",
    "TargetConnection",
    "SourceType",
    "TargetType",
    "TruncateOrDeleteBeforeInsert",
    DataFlow=_TASK_SCHEMA,
    SQLTask=_TASK_SCHEMA,
)
_PROCESS_SCHEMA = element_schema(
    Step=element_schema(
        "ID",
        "Name",
        "TypeID",
        "TypeName",
        DataFlowSet=_TASK_SET_SCHEMA,
        SQLTaskSet=_TASK_SET_SCHEMA,
    )
)


def _parse_step(node: Column) -> Column:
    return struct(
        parse_integer(node["@ID"], "int").alias("step_id"),
        node["@Name"].alias("step_name"),
        coalesce(parse_integer(node["@TypeID"], "int"), lit(Stage.STAGING)).alias(
            "type_id"
        ),
        coalesce(node["@TypeName"], lit(Stage.STAGING.label)).alias("type_name"),
        node.alias("node"),
    )


def parse_processes(definitions: DataFrame) -> DataFrame:
    """Return one row per process with its xml_body, is_readable flag and unfiltered Step ``elements``."""
    document = xml.parse_xml(
        col("xml_body"), ROOT_ELEMENT, element_schema(Process=_PROCESS_SCHEMA)
    )
    processes = definitions.filter(col("doc_type") == DocType.PROCESS).withColumn(
        "document", prevent_pushdown(document)
    )
    return processes.select(
        "process_id",
        "process_name",
        "xml_body",
        isnotnull("document").alias("is_readable"),
        transform(children(col("document.Process"), "Step"), _parse_step).alias(
            "elements"
        ),
    )


def _valid_steps() -> Column:
    return deduplicate_keep_first(
        F.filter("elements", lambda step: step["step_id"].isNotNull()), "step_id"
    )


def explode_steps(definitions: DataFrame) -> DataFrame:
    """Return one row per Step element, including duplicate and invalid ids; step_no is the document order."""
    elements = parse_processes(definitions).select(
        "*", posexplode("elements").alias("index", "step")
    )
    return elements.selectExpr(
        "process_id", "index + 1 AS step_no", "process_name", "step.*"
    ).drop("node")


def process_steps(definitions: DataFrame) -> DataFrame:
    """Return one row per process and step."""
    return (
        parse_processes(definitions)
        .select("process_id", "process_name", inline(_valid_steps()))
        .drop("node")
    )


def step_lists(definitions: DataFrame) -> DataFrame:
    """Return one row per process, with an array of its steps' step_id and type_id in document order."""
    steps = transform(
        _valid_steps(), lambda step: step.dropFields("step_name", "type_name", "node")
    )
    return parse_processes(definitions).select(
        "process_id", "process_name", prevent_pushdown(steps).alias("steps")
    )


def stage_start_steps(definitions: DataFrame) -> DataFrame:
    """Return the start step (the one with the lowest id) for each stage of each process."""
    return (
        process_steps(definitions)
        .groupBy("process_id", "type_id", "process_name")
        .agg(
            min_by("type_name", "step_id").alias("type_name"),
            F.min("step_id").alias("start_step_id"),
        )
    )


def with_tasks(steps: DataFrame) -> DataFrame:
    """Explode each step's node into one row per task_set and task. process_step is the task's name in the log."""

    def extract_tasks(set_tag: str, task_tag: str) -> Column:
        def build_task_structs(task_set: Column) -> Column:
            shared_fields = [
                lit(task_tag).alias("kind"),
                task_set.dropFields("DataFlow", "SQLTask").alias("task_set"),
            ]
            return transform(
                task_set[task_tag],
                lambda task: struct(*shared_fields, task.alias("task")),
            )

        return flat_map(col(f"node.{set_tag}"), build_task_structs)

    tasks = concat(
        extract_tasks("DataFlowSet", "DataFlow"), extract_tasks("SQLTaskSet", "SQLTask")
    )
    name_parts = [
        coalesce(f"{element}.@Name", lit(""))
        for element in ("node", "task_set", "task")
    ]
    task_name = substring(concat_ws("_", *name_parts), 1, TASK_NAME_WIDTH)
    return steps.select("*", inline(tasks)).withColumn("process_step", task_name)


def process_tasks(definitions: DataFrame) -> DataFrame:
    """Return one row per data flow or SQL task in each step. Only data flows have a source_type and target_type."""
    steps = parse_processes(definitions).select("process_id", inline(_valid_steps()))
    is_flow = col("kind") == "DataFlow"
    return with_tasks(steps).select(
        "process_id",
        "step_id",
        "process_step",
        when(is_flow, col("task_set.@SourceType")).alias("source_type"),
        col("task.@SourceName").alias("source_name"),
        when(is_flow, col("task_set.@TargetType")).alias("target_type"),
        col("task.@TargetName").alias("target_name"),
    )


def table_lineage(definitions: DataFrame) -> DataFrame:
    """Return every (upstream, downstream) table pair connected by table-to-table flows, with its minimum hop count."""
    flows = process_tasks(definitions).filter(
        "source_type = 'Table' AND target_type = 'Table'"
    )
    edges = flows.select(
        table_name(col("source_name")), table_name(col("target_name"))
    ).toDF("node", "successor")
    return transitive_closure(edges).toDF("upstream", "downstream", "hops")


def filter_xml_steps(xml_body: Column, step_ids: Column) -> Column:
    """Strip comments from a well-formed definition and keep only the first Step element for each of ``step_ids``."""
    step_pattern = rf"<Step(?:\s++{xml.ATTRIBUTE_PATTERN})*+\s*+(?:/>|>.*?</Step\s*+>)"
    id_pattern = rf"""\A<Step(?:\s++(?!ID\s*+=){xml.ATTRIBUTE_PATTERN})*+\s++ID\s*+=\s*+.([^"']*+)"""
    fragments = regexp_extract_all(
        xml_body,
        lit(f"(?s){xml.COMMENT_PATTERN}|{xml.CDATA_PATTERN}|{step_pattern}|<?[^<]*+"),
        0,
    )

    def add_dedup_key(fragment: Column, index: Column) -> Column:
        step_id = parse_integer(regexp_extract(fragment, id_pattern, 1), "int")
        key = (
            when(fragment.startswith("<!--"), None)
            .when(
                fragment.rlike(r"\A<Step[\s/>]"),
                when(array_contains(step_ids, step_id), step_id.cast("string")),
            )
            .otherwise(concat(lit("piece "), index))
        )
        return struct(key.alias("key"), fragment.alias("text"))

    selected_fragments = F.filter(
        transform(fragments, add_dedup_key),
        lambda fragment: fragment["key"].isNotNull(),
    )
    return array_join(deduplicate_keep_first(selected_fragments, "key")["text"], "")


def extract_paths(
    documents: DataFrame,
    paths: Mapping[str, tuple[str, str]],
    xml_col: str = "xml_body",
) -> DataFrame:
    """Replace an XML column with the first match of each path; ``paths`` maps column names to (XPath, type).

    A column is null if nothing matches, the match is invalid for its type or the document is malformed.
    """
    valid_xml = when(xml.is_well_formed(col(xml_col)), xml.strip_prolog(col(xml_col)))
    first_matches = {
        name: get(xpath(xml_col, lit(path)), 0) for name, (path, _) in paths.items()
    }
    typed_columns = {
        name: parse_text(col(name), DataType.fromDDL(ddl))
        for name, (_, ddl) in paths.items()
    }
    return (
        documents.withColumn(xml_col, prevent_pushdown(valid_xml))
        .withColumns(first_matches)
        .withColumns(typed_columns)
        .drop(xml_col)
    )


def read_definition_files(files: DataFrame) -> DataFrame:
    """Extract each file's process id and name, flagging files that are malformed or lack a valid ID or a Name."""
    document = xml.parse_xml(
        col("xml_body"),
        ROOT_ELEMENT,
        element_schema(Process=element_schema("ID", "Name")),
    )
    parsed_df = files.withColumn(
        "xml_body", try_validate_utf8(col("file_bytes").cast("string"))
    ).select(
        "file_path",
        "modified_at",
        "xml_body",
        prevent_pushdown(document).alias("document"),
    )
    process = get("document.Process", 0)
    process_id = parse_integer(process["@ID"])
    process_name = process["@Name"]
    error = (
        when(isnull("document"), error_struct("unreadable"))
        .when(process_id.isNull(), error_struct("missing_key", "ID"))
        .when(process_name.isNull(), error_struct("missing_key", "Name"))
    )
    return parsed_df.withColumns(
        {
            "process_id": process_id,
            "process_name": process_name,
            ERROR_COLUMN: error,
            RAW_RECORD_COLUMN: origin(col("file_path"), None, col("xml_body")),
        }
    ).drop("document")


def latest_definitions(valid_files: DataFrame, user: str, now: datetime) -> DataFrame:
    """Build the row to store for each process from its latest file, setting the audit columns."""
    latest_files = last_per_key(
        valid_files, ["process_id"], ["modified_at", "file_path"]
    )
    return latest_files.select("process_id", "process_name", "xml_body").withColumns(
        {
            "doc_type": lit(DocType.PROCESS),
            "created_by": lit(user),
            "created_date": timestamp_literal(now),
            "updated_by": lit(user),
            "updated_date": timestamp_literal(now),
        }
    )


def global_settings(
    definitions: DataFrame, setting_types: Mapping[str, str]
) -> dict[str, object]:
    """Read the requested settings from the global config with the lowest id, omitting missing or invalid values."""
    document = (
        definitions.filter(col("doc_type") == DocType.GLOBAL_CONFIG)
        .orderBy("process_id")
        .limit(1)
    )
    paths = {
        name: (f"/Settings/GlobalConfiguration/@{name}", ddl)
        for name, ddl in setting_types.items()
    }
    settings_row = extract_paths(document.select("xml_body"), paths).first()
    return {
        name: value
        for name, value in (settings_row.asDict() if settings_row else {}).items()
        if value is not None
    }

"""Validate process definitions in bulk, reporting problems that would fail a run or make its log misleading."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    initcap,
    inline,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    when,
    xpath,
)

from loadwright.codes import (
    LOAD_MODES,
    PERIOD_VARIABLES,
    SOURCE_TYPES,
    TARGET_TYPES,
    Stage,
)
from loadwright.functions.xml import strip_prolog
from loadwright.operators.definitions import parse_processes, with_tasks
from loadwright.sizing import spread
from loadwright.storage.scratch import materialize

# (finding name, condition that triggers the finding, subject text to report)
Check = tuple[str, Column, Column | str]


def validate_definitions(definitions: DataFrame) -> DataFrame:
    """Return one row per process_id, step_no, finding and subject. step_no is null for process-level findings."""
    processes = materialize(
        _with_referenced_names(parse_processes(spread(definitions)))
    )
    elements = processes.select("*", posexplode("elements").alias("index", "step"))
    steps = elements.selectExpr(
        "process_id",
        "index + 1 AS step_no",
        "keys",
        "elements.step_id AS ids",
        "step.*",
    )
    tasks = with_tasks(steps)
    # Tasks in the same stage that log under the same name are indistinguishable in reports.
    task_name_counts = tasks.groupBy("process_id", "type_id", "process_step").agg(
        F.max("step_no").alias("step_no"), count("*").alias("uses")
    )
    findings = [
        _explode_findings(
            processes.withColumn("step_no", lit(None).cast("int")), _process_checks()
        ),
        _explode_findings(steps, _step_checks()),
        _explode_findings(tasks, _task_checks()),
        _explode_findings(
            task_name_counts, [("shared_task_name", col("uses") > 1, "process_step")]
        ),
    ]
    return reduce(DataFrame.union, findings).distinct()


def _with_referenced_names(processes: DataFrame) -> DataFrame:
    """Replace xml_body with the process's connection keys and the variables that it uses but never declares."""

    def find_all(path: str) -> Column:
        return xpath(when(col("is_readable"), strip_prolog(col("xml_body"))), lit(path))

    used = regexp_extract_all(array_join(find_all("//@*"), " "), lit(r"@\[(\w+)\]"))
    declared = concat(find_all("//Variable/@Name"), lit(PERIOD_VARIABLES))
    undeclared = array_except(
        concat(used, find_all("//ResultSet/@VariableName")), declared
    )
    return processes.withColumns(
        {"keys": find_all("//ConnectionSet/*/@key"), "undeclared": undeclared}
    ).drop("xml_body")


def _explode_findings(df: DataFrame, checks: list[Check]) -> DataFrame:
    findings = [
        when(
            condition,
            struct(
                lit(name).alias("finding"), concat_ws(", ", subject).alias("subject")
            ),
        )
        for name, condition, subject in checks
    ]
    return df.select("process_id", "step_no", inline(array_compact(array(*findings))))


def _is_missing(column_name: str) -> Column:
    return coalesce(column_name, lit("")) == ""


def _process_checks() -> list[Check]:
    return [
        ("unreadable", ~col("is_readable"), "process_name"),
        ("no_steps", col("is_readable") & (size("elements") == 0), "process_name"),
        ("undeclared_variable", size("undeclared") > 0, "undeclared"),
    ]


def _step_checks() -> list[Check]:
    stage_name = Stage.label_of(col("type_id"))
    return [
        ("invalid_step_id", isnull("step_id"), "node.@ID"),
        (
            "repeated_step_id",
            expr("array_position(ids, step_id) < step_no"),
            "node.@ID",
        ),
        ("unknown_stage", stage_name.isNull(), "node.@TypeID"),
        (
            "other_stage_name",
            lower("node.@TypeName") != lower(stage_name),
            "node.@TypeName",
        ),
    ]


def _task_checks() -> list[Check]:
    def is_unknown(value: Column, allowed_values: list[str]) -> Column:
        return is_flow & ~value.isin(allowed_values).eqNullSafe(True)

    is_flow = col("kind") == "DataFlow"
    source_type = col("task_set.@SourceType")
    target_type = col("task_set.@TargetType")
    load_mode = coalesce("task_set.@TruncateOrDeleteBeforeInsert", lit("None"))
    required_attributes = {
        "SourceConnection": is_flow,
        "TargetConnection": lit(True),
        "TruncateOrDeleteBeforeInsert": is_flow,
    }
    attribute_checks = [
        when(is_required & isnull(f"task_set.@{name}"), name)
        for name, is_required in required_attributes.items()
    ]
    missing_attributes = array_compact(array(*attribute_checks))
    unknown_connections = array_except(
        array_compact(
            array("task_set.@SourceConnection", "task_set.@TargetConnection")
        ),
        "keys",
    )
    is_name_missing = (
        _is_missing("step_name")
        | _is_missing("task_set.@Name")
        | _is_missing("task.@Name")
    )
    return [
        ("missing_name", is_name_missing, "process_step"),
        (
            "missing_source",
            is_flow & (source_type != "Folder") & _is_missing("task.@SourceName"),
            "process_step",
        ),
        ("missing_target", is_flow & _is_missing("task.@TargetName"), "process_step"),
        (
            "missing_statement",
            ~is_flow & _is_missing("task.@SQLStatement"),
            "process_step",
        ),
        ("unknown_source_type", is_unknown(source_type, SOURCE_TYPES), source_type),
        ("unknown_target_type", is_unknown(target_type, TARGET_TYPES), target_type),
        ("unknown_load_mode", is_unknown(initcap(load_mode), LOAD_MODES), load_mode),
        ("missing_attribute", size(missing_attributes) > 0, missing_attributes),
        ("unknown_connection", size(unknown_connections) > 0, unknown_connections),
    ]

"""Resolve the steps that each requested run executes and the process that runs next.

A run's process option and its process's steps are small arrays, so order and position are computed with array
functions, which avoids a per-run window or shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    get,
    isnotnull,
    posexplode,
    when,
)

from loadwright.codes import Stage, Status
from loadwright.functions.arrays import prevent_pushdown
from loadwright.functions.options import (
    passes_step_filter,
    parse_option_steps,
    parse_chain,
)
from loadwright.operators.definitions import filter_xml_steps, step_lists
from loadwright.operators.joins import lookup_join


def explode_options(requests: DataFrame) -> DataFrame:
    """Return one row per step id in a run's process option, regardless of the process it is listed under."""
    entries = posexplode(parse_option_steps(col("process_option"))).alias(
        "index", "entry"
    )
    return (
        requests.filter(isnotnull("process_option"))
        .select("queue_id", entries)
        .selectExpr("queue_id", "index + 1 AS entry_no", "entry.*")
        .withColumnRenamed("process_id", "option_process_id")
    )


def with_successor(requests: DataFrame) -> DataFrame:
    """Return runs that have a process option, adding next_process_id and the chain excluding the run's own process."""
    position = array_position("chain.process_id", col("process_id")).cast("int")
    return (
        requests.filter(isnotnull("process_option"))
        .withColumn("chain", prevent_pushdown(parse_chain(col("process_option"))))
        .withColumns(
            {
                "next_process_id": when(
                    position > 0, get("chain.process_id", position)
                ),
                "remaining": F.filter(
                    "chain", lambda entry: entry["process_id"] != col("process_id")
                ),
            }
        )
        .drop("chain")
    )


def with_allowed_steps(requests: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return runs whose start step exists, adding its stage as type_id and the steps the process option allows."""
    option_steps = parse_option_steps(col("process_option"))
    start_step = get(
        F.filter("steps", lambda step: step["step_id"] == col("start_step_id")), 0
    )
    return (
        lookup_join(requests, step_lists(definitions), ["process_id"])
        .withColumn("type_id", start_step["type_id"])
        .filter(isnotnull("type_id"))
        .withColumn(
            "listed",
            prevent_pushdown(
                F.filter(
                    option_steps, lambda entry: entry["process_id"] == col("process_id")
                )
            ),
        )
        .withColumn(
            "steps",
            F.filter(
                "steps", lambda step: passes_step_filter(col("listed"), step["step_id"])
            ),
        )
        .drop("listed")
    )


def covered_steps(requests: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the steps each run executes: those its option allows, within its stage, from its start step onward."""
    steps_to_run = F.filter(
        "steps",
        lambda step: (step["type_id"] == col("type_id"))
        & (step["step_id"] >= col("start_step_id")),
    )
    return (
        with_allowed_steps(requests, definitions)
        .select(
            "queue_id",
            "process_id",
            "type_id",
            posexplode(steps_to_run).alias("index", "step"),
        )
        .selectExpr(
            "queue_id",
            "step.step_id",
            "process_id",
            "type_id",
            "index + 1 AS run_order",
        )
    )


def oldest_started_run(requests: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the next Started run to execute, with its definition filtered to the steps its option allows."""
    stage_name = Stage.label_of(col("type_id"))
    oldest_run = (
        with_allowed_steps(
            requests.filter(col("request_status") == Status.STARTED), definitions
        )
        .filter(stage_name.isNotNull())
        .orderBy("queue_id")
        .limit(1)
    )
    return oldest_run.join(
        definitions.select("process_id", "xml_body"), "process_id"
    ).select(
        "queue_id",
        "process_id",
        "process_name",
        "calendar_year",
        "calendar_month",
        "start_step_id",
        "type_id",
        stage_name.alias("stage_name"),
        "lineage_id",
        array_join(col("steps.step_id").cast("array<string>"), ",").alias("step_ids"),
        filter_xml_steps(col("xml_body"), col("steps.step_id")).alias("definition_xml"),
    )

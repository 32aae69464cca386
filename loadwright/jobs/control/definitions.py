"""Jobs that query, validate and register process definitions."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadwright import Warehouse
from loadwright.jobs.inputs import AS_OF, InputTables
from loadwright.operators import definitions
from loadwright.operators.definition_checks import validate_definitions
from loadwright.plans.merges import replace_rows_by_key

ATTRIBUTE_PATHS = {
    "application": ("/*/@ApplicationName", "string"),
    "database_name": (
        "/Definition/Process/ConnectionSet/SQLConnection/@DatabaseName",
        "string",
    ),
    "first_step_id": ("/Definition/Process/Step/@ID", "int"),
    "verbose_logging": ("/Definition/Process/@VerboseLogging", "boolean"),
    "notification_alias": (
        "/Settings/GlobalConfiguration/@NotificationAlias",
        "string",
    ),
    "send_notification": ("/Settings/GlobalConfiguration/@SendNotification", "boolean"),
}


def definition_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per Step element in each definition."""
    return definitions.explode_steps(InputTables(spark, data_dir).read("process_defs"))


def stage_entry_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start step of each stage in each process."""
    return definitions.stage_start_steps(
        InputTables(spark, data_dir).read("process_defs")
    )


def definition_attributes(
    spark: SparkSession,
    data_dir: str,
    paths: Mapping[str, tuple[str, str]] = ATTRIBUTE_PATHS,
) -> DataFrame:
    """Extract the first match of each XML path from every stored document as a typed column."""
    documents = (
        InputTables(spark, data_dir)
        .read("process_defs")
        .select("process_id", "xml_body")
    )
    return definitions.extract_paths(documents, paths)


def table_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tables downstream of each table, for impact analysis of failed loads."""
    return definitions.table_lineage(InputTables(spark, data_dir).read("process_defs"))


def definition_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statically validate all definitions and drafts, and return each finding with its source table."""
    stored_findings, draft_findings = (
        validate_definitions(InputTables(spark, data_dir).read(table_name)).withColumn(
            "stored_in", lit(table_name)
        )
        for table_name in ("process_defs", "job_defs")
    )
    return stored_findings.union(draft_findings)


def register_definitions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    user: str = "loader",
    now: datetime = AS_OF,
) -> DataFrame:
    """Upsert the latest definition of each process from the drop folder. Invalid files are quarantined."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, work_dir)
    target = inputs.adopt(warehouse, "process_defs")
    valid_definitions = warehouse.set_aside(
        definitions.read_definition_files(inputs.dropped("defs")),
        "Register definitions",
    )
    replace_rows_by_key(
        target,
        definitions.latest_definitions(valid_definitions, user, now),
        ["process_id"],
        unique=True,
    )
    return target.read()

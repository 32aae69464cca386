"""Parse and format a run's option XML: a chain of processes, each with steps to exclude, include or end at."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    array_max,
    concat,
    concat_ws,
    format_string,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)

from loadwright.functions.arrays import flat_map, null_to_empty_array
from loadwright.functions.typed import parse_integer
from loadwright.functions.xml import TEXT, element_schema, escape_xml, parse_xml

_REQUEST_SCHEMA = element_schema(
    Process=element_schema("ID", Steps=element_schema("UsageType", StepID=TEXT))
)


def parse_chain(option: Column) -> Column:
    """Parse option XML into ``array<struct<process_id, lists: array<struct<usage_type, step_ids>>>>``.

    Document order is preserved and elements without a valid integer id are skipped. A null or malformed option
    yields an empty chain.
    """

    def parse_step_list(steps: Column) -> Column:
        ids = array_compact(
            transform(
                null_to_empty_array(steps["StepID"]),
                lambda text: parse_integer(text, "int"),
            )
        )
        return struct(steps["@UsageType"].alias("usage_type"), ids.alias("step_ids"))

    def parse_process(process: Column) -> Column:
        step_lists = transform(null_to_empty_array(process["Steps"]), parse_step_list)
        return struct(
            parse_integer(process["@ID"]).alias("process_id"), step_lists.alias("lists")
        )

    entries = transform(
        null_to_empty_array(parse_xml(option, "Request", _REQUEST_SCHEMA)["Process"]),
        parse_process,
    )
    return F.filter(entries, lambda entry: entry["process_id"].isNotNull())


def format_chain(chain: Column) -> Column:
    """Serialize a process chain to option XML that round-trips through :func:`parse_chain`."""

    def format_step_list(step_list: Column) -> Column:
        usage_attr = concat(
            lit(' UsageType="'), escape_xml(step_list["usage_type"]), lit('"')
        )
        ids = transform(
            step_list["step_ids"],
            lambda step_id: format_string("<StepID>%d</StepID>", step_id),
        )
        return concat_ws("", lit("<Steps"), usage_attr, lit(">"), ids, lit("</Steps>"))

    def format_process(entry: Column) -> Column:
        steps_xml = array_join(transform(entry["lists"], format_step_list), "")
        return format_string(
            '<Process ID="%d">%s</Process>', entry["process_id"], steps_xml
        )

    return concat_ws(
        "", lit("<Request>"), transform(chain, format_process), lit("</Request>")
    )


def parse_option_steps(option: Column) -> Column:
    """Flatten option XML to ``array<struct<process_id, usage_type, step_id>>``. Skip parsing if it has no step ids."""

    def flatten_process(entry: Column) -> Column:
        def flatten_step_list(steps: Column) -> Column:
            parent_cols = [
                entry["process_id"].alias("process_id"),
                steps["usage_type"].alias("usage_type"),
            ]
            return transform(
                steps["step_ids"],
                lambda step_id: struct(*parent_cols, step_id.alias("step_id")),
            )

        return flat_map(entry["lists"], flatten_step_list)

    return flat_map(
        parse_chain(when(option.contains("<StepID"), option)), flatten_process
    )


def passes_step_filter(option_steps: Column, step_id: Column) -> Column:
    """Check whether a step passes its process's step filter. The last usage type applies to all listed steps."""
    usage_type = try_element_at(option_steps, lit(-1))["usage_type"]
    ids = option_steps["step_id"]
    return (
        when(usage_type == "EXCLUDE", ~array_contains(ids, step_id))
        .when(usage_type == "SPECIFIC", array_contains(ids, step_id))
        .when(usage_type == "END", step_id <= array_max(ids))
        .otherwise(True)
    )

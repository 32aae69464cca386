"""Reprocess quarantined records after the target table has been altered to accept them."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadwright.functions.text import base_name
from loadwright.operators.conform import conform_records
from loadwright.plans.run import Task
from loadwright.plans.screening import REJECT_COLUMN, Quarantine, screen
from loadwright.schema import column
from loadwright.storage.table import Table

LAST_REPLAY_PROPERTY = "last_replay"


def replay_rejects(
    task: Task,
    target: Table,
    source_task: str,
    separator: str = ",",
    facts: Mapping[str, Column] | None = None,
) -> None:
    """Append the delimited records rejected by ``source_task`` that now pass validation.

    Records are parsed from the raw text in the quarantine, and ``facts`` can supply values for audit columns.
    Records that are still invalid stay quarantined under their original run, with an updated error reason.

    The replay metadata is committed to the target together with the new rows, and the quarantine is then updated
    from that metadata. If interrupted in between, the next replay recovers without loading any record twice.
    """
    quarantine = task.run.warehouse.quarantine
    _settle(quarantine, target)
    rejects_df = quarantine.rejects().filter(col("task") == source_task)
    parts = quarantine.parts
    source_cols = {
        "file_path": col("source"),
        "file_name": base_name(col("source")),
        "raw_line": col("raw_text"),
    }
    replay_schema = StructType(
        [*target.schema, column("_first_run", "bigint", stamp="queue_id")]
    )
    records_df = conform_records(
        rejects_df.withColumns(source_cols | dict(facts or {})),
        replay_schema,
        separator,
    )
    with target.change() as change:
        validated = screen(
            records_df,
            source_task,
            col("_first_run"),
            change.new_folder(),
            target.layout,
        )
        validated.add_to(change)
        rejected_parts = [validated.rejected_folder] if validated.rejected_count else []
        change.properties[LAST_REPLAY_PROPERTY] = {
            "id": uuid.uuid4().hex,
            "task": source_task,
            "read": parts,
            "left": rejected_parts,
        }
        task.run.check_stop()
    _settle(quarantine, target)
    task.loaded_rows, task.rejected_rows = (
        validated.fitting_count,
        validated.rejected_count,
    )
    task.source_rows = task.loaded_rows + task.rejected_rows


def _settle(quarantine: Quarantine, target: Table) -> None:
    """Replace the rejects read by the target's last replay with those that failed again. Idempotent."""
    last_replay = target.properties.get(LAST_REPLAY_PROPERTY)
    checkpoint_key = f"{LAST_REPLAY_PROPERTY} of {target.path}"
    if (
        not last_replay
        or quarantine.properties.get(checkpoint_key) == last_replay["id"]
    ):
        return

    def filter_by_task(df: DataFrame) -> DataFrame:
        return df.filter(col(REJECT_COLUMN)["task"] == last_replay["task"])

    with quarantine.change() as change:
        change.leave_out(affected_parts := quarantine.parts_holding(filter_by_task))
        retained_df = quarantine.read(affected_parts).exceptAll(
            filter_by_task(quarantine.read(last_replay["read"]))
        )
        quarantine.stage(
            change, retained_df.union(quarantine.read(last_replay["left"]))
        )
        change.properties[checkpoint_key] = last_replay["id"]

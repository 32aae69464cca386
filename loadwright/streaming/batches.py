"""Exactly-once micro-batch writes to a table.

The target table is the only state, so no watermark is needed and late rows are never dropped. Each batch ID is
committed in the same table version as the batch's rows, which makes replaying a batch a no-op.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadwright.plans.screening import Quarantine, ValidatedOutput
from loadwright.storage.publication import PendingVersion
from loadwright.storage.table import Table, Transform, compact_writes

BatchProgress = dict[str, int]


def _is_batch_committed(table: Table, progress: BatchProgress) -> bool:
    return table.exists() and all(
        table.properties.get(key, -1) >= batch_id for key, batch_id in progress.items()
    )


def stream_into(
    table: Table,
    stream_df: DataFrame,
    name: str,
    stage_batch: Callable[[DataFrame, PendingVersion, BatchProgress], None],
    trigger_interval: str | None = None,
    merge: Transform | None = None,
) -> StreamingQuery:
    """Start a query that commits one change per micro-batch. Restarting with the same name resumes from its checkpoint.

    :param trigger_interval: for example ``1 minute``. If omitted, the query processes the available data and stops.
    :param merge: merges the rows of earlier batches during periodic compaction. If omitted, compaction is disabled.
    """
    checkpoint_path = f"{table.path}/streams/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs to 0 but also assigns a new query ID, so track progress per query ID.
        query_id = json.loads(table.files.read(f"{checkpoint_path}/metadata"))["id"]
        progress = {f"stream {query_id}": batch_id}
        if not _is_batch_committed(table, progress):
            with table.change() as change:
                stage_batch(batch_df, change, progress)
                if merge:
                    compact_writes(table, change, merge)
                change.properties |= progress

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def quarantine_batch_rejects(
    quarantine: Quarantine,
    validated: ValidatedOutput,
    name: str,
    progress: BatchProgress,
) -> None:
    """Quarantine a batch's rejected rows, unless an earlier, interrupted attempt already did."""
    if not _is_batch_committed(quarantine, progress):
        quarantine.keep(validated, name, progress)

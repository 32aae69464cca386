"""Verify that streaming jobs match batch results regardless of input order, micro-batch size or crashes."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadwright.jobs.streams import arrivals
from loadwright.storage.files import FileSystem
from tests.helpers import assert_rows_equal

STREAMS = [
    (arrivals.stream_feed_ingest, "feed_lines", False),
    (arrivals.stream_task_status, "run_log", False),
    (arrivals.stream_hourly_load_counts, "run_log", False),
    (arrivals.stream_entity_ingest, "entity_payloads", True),
    (arrivals.stream_list_updates, "list_changes", True),
]


@pytest.fixture
def data_dir(small_data, tmp_path, table):
    """Create a data directory with the static tables and an empty streaming source folder."""
    (tmp_path / "data" / f"{table}.parquet").mkdir(parents=True)
    for name in ("run_requests", "list_items", "list_fields"):
        shutil.copyfile(
            f"{small_data}/{name}.parquet", tmp_path / "data" / f"{name}.parquet"
        )
    return tmp_path / "data"


def inject_publish_failure(patch, after):
    """Simulate a crash immediately before or after a table's next version file is written."""
    original_create = FileSystem.create

    def create_with_failure(fs, path, content):
        is_version_file = "/tables/" in path and "/versions/" in path
        if after or not is_version_file:
            original_create(fs, path, content)
        if is_version_file:
            raise OSError("made-up crash")

    patch.setattr(FileSystem, "create", create_with_failure)


@pytest.mark.parametrize(("job", "table", "may_repeat"), STREAMS)
def test_stream_matches_batch_with_out_of_order_input_and_crashes(
    spark, small_data, data_dir, work_dir, monkeypatch, job, table, may_repeat
):
    monkeypatch.setattr("loadwright.storage.table.MOST_WRITES", 2)
    rows = pq.read_table(f"{small_data}/{table}.parquet")
    row_indices = [*range(len(rows))] * (2 if may_repeat else 1)
    random.Random(5).shuffle(row_indices)

    for batch_id in range(3):
        pq.write_table(
            rows.take(row_indices[batch_id::3]),
            data_dir / f"{table}.parquet" / f"{batch_id}.parquet",
        )
        if batch_id:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                inject_publish_failure(patch, after=batch_id == 2)
                job(spark, str(data_dir), work_dir)
        result_df = job(spark, str(data_dir), work_dir)
    assert_rows_equal(result_df, job(spark, small_data).collect())


@pytest.mark.parametrize(("job", "table"), [stream[:2] for stream in STREAMS[1:]])
def test_late_row_does_not_rewrite_existing_data(
    spark, small_data, data_dir, work_dir, job, table
):
    rows = pq.read_table(f"{small_data}/{table}.parquet")
    row_counts = []
    for batch_id, batch in enumerate([rows[1:], rows[:1]]):
        pq.write_table(batch, data_dir / f"{table}.parquet" / f"{batch_id}.parquet")
        job(spark, str(data_dir), work_dir)
        row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in Path(work_dir).glob("tables/**/*.parquet")
            )
        )
    assert row_counts[0] > 20 and row_counts[1] - row_counts[0] <= 1

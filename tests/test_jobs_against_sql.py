"""Test that each job with a reference SQL query returns the same result as that query."""

import pytest

from loadwright.jobs.catalog import discover_jobs
from loadwright.jobs.plain_sql import get_sql_path
from tests.helpers import assert_matches_sql

JOBS = {
    name: job for name, job in discover_jobs().items() if get_sql_path(job).exists()
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), JOBS[name], data_dir)


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize(
    "name",
    [
        "append_load_with_identity",
        "archive_run_log",
        "delete_matching_rows",
        "list_delete_by_id",
        "replace_documents_by_key",
        "sql_task_sequence",
        "stop_requested_runs",
        "stream_list_updates",
        "table_to_entity_store_load",
        "variable_driven_update",
    ],
)
def test_mutating_job_matches_reference_sql_with_large_table_plan(
    spark, small_data, name
):
    assert_matches_sql(JOBS[name](spark, small_data), JOBS[name], small_data)


@pytest.mark.parametrize(
    "name",
    [
        "table_copy_refresh",
        "incremental_high_water_load",
        "delete_matching_rows",
        "replace_documents_by_key",
        "table_to_entity_store_load",
        "list_delete_by_id",
        "library_remove_files",
    ],
)
def test_job_is_idempotent(spark, small_data, work_dir, name):
    JOBS[name](spark, small_data, work_dir)
    assert_matches_sql(JOBS[name](spark, small_data, work_dir), JOBS[name], small_data)

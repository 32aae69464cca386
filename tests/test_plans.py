"""Tests for physical plans: predicate pushdown, column pruning and shuffle counts."""

import re

import pytest

from loadwright.jobs.catalog import discover_jobs
from tests.helpers import get_physical_plan

JOBS = discover_jobs()


@pytest.fixture
def plan(spark, small_data, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda job_name: get_physical_plan(JOBS[job_name](spark, small_data))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("entity_encode", 0),
        ("effective_steps", 0),
        ("list_typed_values", 0),
        ("list_folder_scope", 0),
        ("lookup_decode", 0),
        ("load_status_report", 1),
        ("feed_target_reconciliation", 1),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan, name, shuffles
):
    plan_text = plan(name)
    assert len(re.findall(r"\bExchange ", plan_text)) == shuffles
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan_text)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("process_log_report", "EqualTo(process_id,1010)"),
        ("current_previous_run", "EqualTo(calendar_month,11)"),
        ("list_item_filter", "EqualTo(list_name,Assets)"),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert pushed in plan(name)


def test_reports_prune_unused_description_column(plan):
    assert "description" not in plan("reconcile_row_counts") + plan("run_verdicts")


def test_expensive_parsing_is_not_repeated(plan):
    assert plan("entity_schema_discovery").count("from_xml(StructField(entry,") == 1
    assert plan("feed_target_reconciliation").count("split(") == 1

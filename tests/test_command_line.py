"""Tests for the command-line interface."""

from loadwright.__main__ import build_parser
from loadwright.jobs.reports.runs import run_history


def test_arguments_are_converted_to_job_parameter_types():
    args = build_parser().parse_args(
        ["run_history", "--data-dir", "in", "--year", "2024", "--month", "none"]
    )
    expected = {
        "job": run_history,
        "cores": None,
        "output": None,
        "data_dir": "in",
        "year": 2024,
        "month": None,
    }
    assert vars(args) == expected

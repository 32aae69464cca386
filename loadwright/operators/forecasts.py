"""Predict task durations and run failures. Both models are fitted by grouped aggregates in a fixed number of passes."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expm1,
    expr,
    get,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    signum,
    zeroifnull,
)

from loadwright.codes import Status
from loadwright.functions.times import seconds_between
from loadwright.operators.joins import lookup_join
from loadwright.operators.tasks import TASK_KEY, aggregate_task_metrics

# Size buckets are half a unit of ln(1 + rows) wide, so this many cover the full bigint range.
NUM_SIZE_BUCKETS = 90
# Maximum offset from the baseline curve that each training example allows its task, in ln(1 + seconds).
OFFSET_PER_EXAMPLE = 3.0


def completed_task_durations(log: DataFrame) -> DataFrame:
    """Return start_date, source_rows and actual_seconds for tasks that logged only a start and a finish event."""
    is_started = col("start_status_id") == Status.STARTED
    is_finished = col("status_id") == Status.FINISHED
    seconds = seconds_between(col("start_date"), col("last_date"))
    completed = aggregate_task_metrics(log).filter(
        (col("event_count") == 2) & is_started & is_finished & (seconds >= 0)
    )
    return completed.select(
        *TASK_KEY, "start_date", "source_rows", seconds.alias("actual_seconds")
    )


def predict_durations(history: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add predicted_seconds to tasks, which must have process_step and source_rows columns.

    Models ln(1 + seconds) as a shared baseline curve over the row count plus an offset per task name. Both use
    medians, so they are robust to late events. Offsets of rare names shrink towards zero, and unseen names get
    the baseline.
    """
    log_size = 2 * log1p(greatest("source_rows", lit(0)))
    log_duration = log1p("actual_seconds")
    medians = sorted(
        history.groupBy(F.round(log_size))
        .agg(percentile_approx(log_duration, 0.5))
        .collect()
    )
    knots = (
        np.interp(range(NUM_SIZE_BUCKETS), *zip(*medians))
        if medians
        else np.zeros(NUM_SIZE_BUCKETS)
    )
    curve = expr(f"array({', '.join(f'{knot:.6f}D' for knot in knots)})")
    bucket = log_size.cast("int")
    baseline = get(curve, bucket) * (bucket + 1 - log_size) + get(curve, bucket + 1) * (
        log_size - bucket
    )

    num_examples = count("*")
    median_residual = percentile_approx(log_duration - baseline, 0.5, 1000)
    shrunk_magnitude = (
        least(F.abs(median_residual), num_examples * OFFSET_PER_EXAMPLE)
        * num_examples
        / (num_examples + 0.25)
    )
    offsets = history.groupBy("process_step").agg(
        (signum(median_residual) * shrunk_magnitude).alias("offset")
    )
    predicted = expm1(greatest(baseline + zeroifnull("offset"), lit(0.0)))
    with_offsets = lookup_join(tasks, offsets, ["process_step"], "left")
    return with_offsets.withColumn("predicted_seconds", predicted).drop("offset")


def label_run_outcomes(requests: DataFrame) -> DataFrame:
    """Return the finished and failed runs with a boolean ``failed`` label."""
    status = col("request_status")
    return requests.filter(status.isin(Status.FINISHED, Status.FAILED)).withColumn(
        "failed", status == Status.FAILED
    )


def predict_failures(
    history: DataFrame, runs: DataFrame, prior_runs: float = 5.0
) -> DataFrame:
    """Add a risk column: the process's failure rate, smoothed with ``prior_runs`` pseudo-runs at the overall rate."""
    process_counts = history.groupBy("process_id").agg(
        count("*").alias("runs"), count_if("failed").alias("failures")
    )
    overall_rate = history.select(
        (count_if("failed") + 0.5) / (count("*") + 1)
    ).scalar()
    risk = (zeroifnull("failures") + prior_runs * overall_rate) / (
        zeroifnull("runs") + prior_runs
    )
    return (
        lookup_join(runs, process_counts, ["process_id"], "left")
        .withColumn("risk", risk)
        .drop("runs", "failures")
    )

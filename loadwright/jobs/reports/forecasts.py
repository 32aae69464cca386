"""Forecasts and failure analysis from run history. Models train on data before a cutoff date and score the rest."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadwright.functions.times import timestamp_literal
from loadwright.jobs.inputs import InputTables
from loadwright.operators.failure_causes import rank_failure_causes
from loadwright.operators.forecasts import (
    label_run_outcomes,
    predict_durations,
    predict_failures,
    completed_task_durations,
)
from loadwright.storage.scratch import materialize

TRAINING_CUTOFF = datetime(2024, 11, 1)


def task_duration_model(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual seconds for each holdout task, using task name and source row count as features."""
    examples = materialize(
        completed_task_durations(InputTables(spark, data_dir).read("run_log"))
    )
    is_train = col("start_date") < timestamp_literal(train_until)
    predictions = predict_durations(
        examples.filter(is_train), examples.filter(~is_train)
    )
    return predictions.select(
        "queue_id", "process_step", "source_rows", "actual_seconds", "predicted_seconds"
    )


def run_failure_risk(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted failure risk and the actual outcome of each holdout run."""
    examples = label_run_outcomes(InputTables(spark, data_dir).read("run_requests"))
    is_train = col("requested_date") < timestamp_literal(train_until)
    holdout = examples.filter(~is_train).select("queue_id", "process_id", "failed")
    return predict_failures(examples.filter(is_train), holdout).select(
        *holdout.columns, "risk"
    )


def failure_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logged failure messages by cause and rank the causes by number of affected runs."""
    return rank_failure_causes(InputTables(spark, data_dir).read("run_log"))

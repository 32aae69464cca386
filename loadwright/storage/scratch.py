"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from loadwright.errors import LoadError
from loadwright.storage.files import read_parquet, unique_name


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise LoadError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="loadwright-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique folder path under the scratch root."""
    return f"{get_scratch_root(spark)}/{unique_name(label)}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and return it as a Parquet scan, so that it is computed only once.

    Unlike a checkpoint, the result has accurate size statistics for join planning and supports column pruning.
    """
    folder = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(folder)
    return read_parquet(df.sparkSession, df.schema, [folder])


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, object]:
    """Like :func:`materialize`, but also return an aggregate metric computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]

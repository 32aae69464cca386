"""Build a SparkSession with the library's recommended settings. Any classic (non-Connect) session also works."""

from pyspark.sql import SparkSession


def build_session(
    cores: int | str | None = None, extra_config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``cores`` is given and otherwise on the master set by spark-submit."""
    builder = SparkSession.builder.appName("loadwright").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            # The JVM does not JIT-compile methods above this size, which type conversions on wide tables exceed.
            "spark.sql.codegen.hugeMethodLimit": "8000",
            # A single load generates more classes than the default codegen cache holds, forcing recompiles every run.
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            map={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
        )
    return builder.config(map=extra_config or {}).getOrCreate()

"""Spark session settings for the engine's jobs.

On a cluster the session comes from the platform; `configure` only sets what is
still unset. `local_session` is for tests and local runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

JOB_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the engine's SQL settings where the session leaves them unset."""
    for k, v in JOB_DEFAULTS.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, extra: dict | None = None,
                  ) -> SparkSession:
    """A local session sized for tests: few shuffle partitions, UI off."""
    b = (SparkSession.builder.master(f"local[{cores}]")
         .appName("mealframe")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.driver.memory", "8g"))
    for k, v in {**JOB_DEFAULTS, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark

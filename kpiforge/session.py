"""Spark session helpers.

Jobs take an existing ``SparkSession``; :func:`build_session` is a convenience for scripts and
tests that want the settings the library is tuned for (UTC session clock, adaptive execution,
skew-join handling, Arrow transfer for pandas UDFs).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Every timestamp in the logs is wall-clock time without a zone; pin the session clock so
    # date boundaries and date_trunc do not move with the host's zone.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark remove the checkpoint files it wrote once their DataFrames are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "kpiforge",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark

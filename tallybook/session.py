"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # An amount that overflows must fail the job, not become null.
    "spark.sql.ansi.enabled": "true",
    # Request bodies and usage totals are small once compressed but expensive to parse and price, so even
    # a small shuffle is worth parallelizing across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Jobs run many short queries, and streams repeat them. These settings reduce per-query overhead.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.limit.initialNumPartitions": "16",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF`` and ``extra_conf`` on top of the cluster config."""
    builder = SparkSession.builder.appName("tallybook")
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()

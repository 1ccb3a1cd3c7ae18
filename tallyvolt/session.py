"""SparkSession builder with the configuration that the jobs rely on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

DEFAULT_SETTINGS = {
    # Adaptive query execution sizes output files and splits partitions that are still skewed after
    # salting. It is on by default, but set explicitly for clusters that disable it.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Jobs rerun wide plans for every mode, slice or micro-batch. Cache their generated code, and
    # do not send the Python call site of each column expression to the JVM.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cap listing tasks: a stream relists each micro-batch's files, by default one task per file.
    LISTING_TASKS_SETTING: "128",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, cores and memory are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()

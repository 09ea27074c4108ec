"""Spark session setup for command-line jobs.

Results do not depend on these settings: the library works in any session, regardless of its time
zone or ANSI mode. They only improve performance.
"""

import contextlib
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

# These cannot be changed once the session has started.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression dominates the time to build plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs repeat the same plans, so compile their generated code only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# These apply only if the cluster configuration does not already set them.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, these timestamps get min/max statistics, so ingestion time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

SINGLE_MACHINE_SETTINGS = {
    # Running partition discovery as a Spark job is only worthwhile on a cluster.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # Starting tasks and opening files is cheap locally, so even small tables can use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    app_name: str = "shoptrail", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults, all of which ``settings`` can override."""
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
    _set_missing_settings(spark, DEFAULT_SETTINGS)
    if is_single_machine(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        _set_missing_settings(
            spark, {"spark.sql.shuffle.partitions": cores, **SINGLE_MACHINE_SETTINGS}
        )
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextlib.contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply those ``settings`` that are not already set in the session."""
    applied_keys = _set_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cluster_cores(spark: SparkSession) -> int:
    """Return the number of cores that the session has, or can reach with dynamic allocation."""
    max_executors = int(spark.conf.get("spark.dynamicAllocation.maxExecutors", "0"))
    cores_per_executor = int(spark.conf.get("spark.executor.cores", "1"))
    return max(
        spark.sparkContext.defaultParallelism, max_executors * cores_per_executor
    )

"""Spark session setup and per-job configuration overrides."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
LISTING_TASKS_PER_CORE = 4
FILE_OPEN_COST = "64k"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("freightflow").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def repartition_across_cores(df: DataFrame, *cols: str) -> DataFrame:
    """Repartition small but compute-heavy data across all cores. AQE would otherwise coalesce it into one task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *cols)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's parent directory to the workers' ``PYTHONPATH``, so it does not need to be installed."""
    environment = spark.sparkContext.environment
    source_root = str(Path(__file__).resolve().parents[1])
    paths = [
        *filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)),
        source_root,
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def for_many_files(spark: SparkSession) -> Iterator[None]:
    """Tune file scans so the task count scales with data size rather than file count.

    By default, Spark lists each path in a separate task, caches the listing and treats each file as at least 4 MB.
    """
    n_listing_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with (
        setting(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            str(n_listing_tasks),
        ),
        setting(spark, "spark.sql.hive.filesourcePartitionFileCacheSize", "0"),
        setting(spark, "spark.sql.files.openCostInBytes", FILE_OPEN_COST),
    ):
        yield

"""Spark session setup, scoped configuration overrides and concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Static settings that must be set before the application starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Cluster and caller settings take precedence over these defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# In local mode: split even small files across all cores, list a day's slot partitions without
# launching a job, cache generated code to avoid recompiling it, and keep logged plans short.
LOCAL_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

# A task needs about 100 MB of memory to sort or group the default number of rows.
TASK_ROWS_SETTING = "spark.namepoll.taskRows"
_DEFAULT_TASK_ROWS = 500_000

# Upper estimate of the size of a traffic row in Parquet.
_STORED_ROW_BYTES = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("namepoll").config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_DEFAULTS)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for name, default in SQL_DEFAULTS.items():
        spark.conf.set(name, spark.conf.get(name, default))
    return spark


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def tasks_sized_for(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Scale scan and shuffle parallelism with `row_count` to keep per-task memory bounded."""
    num_tasks = ceil(row_count / get_rows_per_task(spark))
    if num_tasks <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        yield
        return
    with temporary_setting(
        spark, "spark.sql.shuffle.partitions", str(num_tasks)
    ), short_scans(spark):
        yield


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or group."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Limit the input split size so that each task can sort its rows in memory."""
    split_bytes = get_rows_per_task(spark) * _STORED_ROW_BYTES
    with (
        temporary_setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)),
        temporary_setting(
            spark, "spark.sql.files.openCostInBytes", str(split_bytes // 32)
        ),
    ):
        yield


@contextmanager
def compact_files(spark: SparkSession) -> Iterator[None]:
    """Write Parquet with zstd, which compresses domains and IPs far better than the default."""
    with temporary_setting(spark, "spark.sql.parquet.compression.codec", "zstd"):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    One action's tasks use the cores that another leaves idle at the end of a stage. The actions
    inherit the caller's job group, so they are cancelled with it.
    """
    # Create one decorator per action; otherwise the threads would share mutable local properties.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]

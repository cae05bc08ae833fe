"""Intermediate tables materialized in the cluster's shared directory.

A materialized table truncates lineage, survives executor loss and gives the optimizer accurate size
statistics, so Spark broadcasts it only if it really is small.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepoll.session import run_concurrently, temporary_setting
from namepoll.sources.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach.

    Only a local session may do without the setting. It gets a temporary folder, which is removed
    when the application ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_application_folder(
        spark, Path(tempfile.gettempdir()).resolve().as_uri()
    )


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if set, otherwise a unique output path under the shared directory."""
    return out_dir or f"{get_shared_folder(spark)}/namepoll-output-{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate files with the same lifetime as a scratch table."""
    return f"{_get_current_folder(spark)}/{uuid4().hex}"


def new_application_path(spark: SparkSession, suffix: str) -> str:
    """Return a unique path for a file that must be kept until the application exits."""
    return f"{_get_application_folder(spark, get_shared_folder(spark))}/{uuid4().hex}{suffix}"


def store(
    rows: DataFrame, *folder_columns: str, compression: str | None = None
) -> DataFrame:
    """Materialize the rows as a Parquet table, deleted when its scope or the application exits.

    The table is partitioned by `folder_columns`, which must be the last columns in the schema.
    """
    path = new_scratch_path(rows.sparkSession)
    # Without dictionary encoding, writes are faster and file size is closer to in-memory size.
    writer = rows.write.option("parquet.enable.dictionary", "false")
    writer.parquet(
        path, partitionBy=list(folder_columns) or None, compression=compression
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_with_ids(rows: DataFrame, name: str) -> DataFrame:
    """Materialize the rows with a surrogate key that is cheaper to join on than the natural key."""
    return store(rows.withColumn(name, F.monotonically_increasing_id()))


def store_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, *(partial(store, df) for df in dfs))


def store_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete its scratch tables and shuffle files."""
    outer_dir = _get_current_folder(spark)
    with scratch_scope(spark), temporary_setting(
        spark, _SHUFFLE_CLEANUP_SETTING, "true"
    ):
        result_df = compute()
        with _scratch_scope(outer_dir):
            return store(result_df)


def iterate_until_converged(
    state_df: DataFrame, step: Callable[[DataFrame], DataFrame | None]
) -> DataFrame:
    """Apply `step` to the materialized state until it returns None, then return the final state.

    Each iteration's tables are deleted once the next state is materialized, so storage use does
    not grow with the number of iterations.
    """
    spark, previous_dir = state_df.sparkSession, None
    while True:
        iteration_dir = TemporaryFolder(spark, _get_current_folder(spark))
        with _scratch_scope(iteration_dir.address):
            state_df = store(state_df)
            if previous_dir:
                previous_dir.remove()
            next_state_df = step(state_df)
        if next_state_df is None:
            return state_df
        state_df = next_state_df
        previous_dir = iteration_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams do not accumulate them."""
    scratch_dir = TemporaryFolder(spark, get_shared_folder(spark))
    try:
        with _scratch_scope(scratch_dir.address):
            yield
    finally:
        scratch_dir.remove()


@contextmanager
def _scratch_scope(folder: str) -> Iterator[None]:
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)


def _get_current_folder(spark: SparkSession) -> str:
    return _scoped_folder.get() or _get_application_folder(
        spark, get_shared_folder(spark)
    )


def _get_application_folder(spark: SparkSession, parent: str) -> str:
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(spark, parent).address
    return _application_folders[cache_key]

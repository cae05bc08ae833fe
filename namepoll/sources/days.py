"""Readers and writers for outputs partitioned by day as `pdate=YYYY-MM-DD`."""

from collections.abc import Sequence
from datetime import date
from secrets import randbelow

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namepoll.sources.filesystem import SharedPath

# A date filter; None selects all days.
Days = Sequence[date] | None

_STAGING_ID_LIMIT = 2**30


def collect_distinct_days(rows: DataFrame) -> list[date]:
    """Return the sorted distinct `pdate` values. Low cardinality makes them safe to collect."""
    return sorted(row.pdate for row in rows.select("pdate").distinct().collect())


def filter_days(rows: DataFrame, days: Days) -> DataFrame:
    """Filter the rows to the given days, or keep all of them if `days` is None."""
    return rows if days is None else rows.filter(F.col("pdate").isin(list(days)))


def day_partition_path(root: str, day: date) -> str:
    """Return the path of an output's partition for `day`."""
    return f"{root}/pdate={day.isoformat()}"


def list_stored_days(spark: SparkSession, root: str) -> list[date]:
    """Return the sorted dates of the partitions under `root`."""
    partitions = SharedPath(spark, root).entries("pdate=*")
    return [
        date.fromisoformat(partition.removeprefix("pdate=")) for partition in partitions
    ]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def read_partitions(
    spark: SparkSession,
    root: str,
    paths: Sequence[str] | None,
    schema: StructType,
    form: str,
) -> DataFrame:
    """Read the given partitions without listing the others, or all of them if `paths` is None.

    Missing partitions are treated as empty.
    """
    if paths is None:
        existing_paths = (
            [root] if SharedPath(spark, root).has_entries("pdate=*") else []
        )
    else:
        existing_paths = [path for path in paths if SharedPath(spark, path).exists()]
    if not existing_paths:
        return empty_dataframe(spark, schema)
    reader = spark.read.format(form).schema(schema).option("basePath", root)
    return reader.load(existing_paths).select(*schema.names)


def read_days(
    spark: SparkSession,
    root: str,
    schema: StructType,
    days: Days = None,
    form: str = "parquet",
) -> DataFrame:
    """Read an output's partitions for the given days."""
    paths = None if days is None else [day_partition_path(root, day) for day in days]
    return read_partitions(spark, root, paths, schema, form)


def overwrite_partitions(
    rows: DataFrame,
    root: str,
    partition_cols: Sequence[str],
    refresh_paths: Sequence[str] = (),
    form: str = "parquet",
) -> None:
    """Write the rows partitioned by `partition_cols`, using dynamic partition overwrite.

    Partitions that receive no rows are emptied if they are under `refresh_paths`, and are left
    untouched otherwise.
    """
    leaves = [
        leaf
        for path in refresh_paths
        for leaf in SharedPath(rows.sparkSession, path).leaves()
    ]
    previous_files = [leaf.entries() for leaf in leaves]
    writer = (
        rows.write.format(form)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.option("maxRecordsPerFile", 0).partitionBy(*partition_cols).save(root)
    for leaf, files in zip(leaves, previous_files):
        if leaf.entries() == files:
            write_empty_output(leaf, rows.drop(*partition_cols).schema, form)


def write_empty_output(
    path: SharedPath, schema: StructType, form: str = "parquet"
) -> None:
    """Overwrite an output directory with an empty dataset."""
    empty_dataframe(path.spark, schema).write.format(form).mode("overwrite").save(
        path.address
    )


def append_to_partitions(
    rows: DataFrame, root: str, partition_cols: Sequence[str]
) -> None:
    """Append the rows to a Parquet table partitioned by `partition_cols`.

    Each call stages its files under a random attempt ID. Otherwise, Hadoop's output committer
    would also commit any staged files left behind by a killed application.
    """
    staging_options = {
        "mapreduce.job.application.attempt.id": 1 + randbelow(_STAGING_ID_LIMIT)
    }
    rows.write.mode("append").options(**staging_options).partitionBy(
        *partition_cols
    ).parquet(root)


def write_days(
    rows: DataFrame,
    root: str,
    days: Days = None,
    subfolders: Sequence[str] = (),
    form: str = "parquet",
) -> None:
    """Fully overwrite the daily partitions present in `rows`, leaving other days untouched.

    A day listed in `days` is overwritten even if it no longer has any rows.
    """
    if days is None and subfolders and SharedPath(rows.sparkSession, root).exists():
        days = collect_distinct_days(rows)
    refresh_paths = [day_partition_path(root, day) for day in days or ()]
    overwrite_partitions(rows, root, ["pdate", *subfolders], refresh_paths, form)


def materialize_days(rows: DataFrame, root: str, days: Days = None) -> DataFrame:
    """Write the rows as Parquet partitioned by day and read them back."""
    write_days(rows, root, days)
    return read_days(rows.sparkSession, root, rows.schema, days)


def append_missing(rows: DataFrame, root: str, key: str) -> None:
    """Idempotently append the distinct rows whose `key` is not yet in the target partitions."""
    if days := collect_distinct_days(rows):
        existing_df = read_days(rows.sparkSession, root, rows.schema, days)
        append_to_partitions(
            rows.distinct().join(existing_df, key, "left_anti"), root, ["pdate"]
        )

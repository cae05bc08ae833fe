"""Large intermediate tables, bucketed by their downstream join or grouping key.

Spark can aggregate, window and join a bucketed table on its key without a shuffle. The data is then
transferred once, in a compressed columnar format where domains and IPs take a fraction of their
shuffle size.
"""

from collections.abc import Sequence
from math import ceil
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepoll.session import temporary_setting
from namepoll.sources.scratch import new_scratch_path, store

# A task needs a few hundred MB of memory to group a bucket of the default size.
BUCKET_ROWS_SETTING = "spark.namepoll.bucketRows"
_DEFAULT_BUCKET_ROWS = 4_000_000

# A table smaller than the target bucket size by this factor is not worth bucketing. A bucket that
# exceeds the target by more than this factor is too large for one task.
_SKEW_TOLERANCE = 4

# Size of a traffic row in well-compressed Parquet. A write task sorts all of its input, so reading
# more than one bucket's worth of rows would spill.
_INPUT_ROW_BYTES = 4

# Serialize writes: each saturates the cluster and overrides session settings that other threads
# could otherwise restore mid-write.
_write_lock = Lock()


def compute_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Return a bucket count that is a multiple of the core count, or 0 if a shuffle is cheaper."""
    rows_per_bucket = _get_rows_per_bucket(spark)
    cores = spark.sparkContext.defaultParallelism
    if row_count * _SKEW_TOLERANCE <= rows_per_bucket:
        return 0
    return cores * ceil(row_count / (rows_per_bucket * cores))


def store_bucketed(df: DataFrame, keys: Sequence[str], num_buckets: int) -> DataFrame:
    """Materialize `df` bucketed by `keys`, or unbucketed if `num_buckets` is 0.

    If a hot key makes a bucket too large, read the files back unbucketed so Spark can split them.
    """
    if not num_buckets:
        return store(df)
    spark = df.sparkSession
    table_name = f"namepoll_{uuid4().hex}"
    path = new_scratch_path(spark)
    split_bytes = _get_rows_per_bucket(spark) * _INPUT_ROW_BYTES
    with (
        _write_lock,
        temporary_setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)),
        temporary_setting(
            spark, "spark.sql.files.openCostInBytes", str(split_bytes // 256)
        ),
    ):
        writer = df.write.bucketBy(num_buckets, *keys)
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
    try:
        bucketed_df = spark.table(table_name)
    finally:
        # Dropping an external table keeps its files, and the DataFrame retains the bucket spec.
        spark.sql(f"drop table {table_name}")
    sizes_df = bucketed_df.groupBy(F.pmod(F.hash(*keys), F.lit(num_buckets))).count()
    if all(
        size <= _SKEW_TOLERANCE * _get_rows_per_bucket(spark)
        for _, size in sizes_df.collect()
    ):
        return bucketed_df
    return spark.read.schema(df.schema).parquet(path)


def bucket_if_needed(df: DataFrame, keys: Sequence[str], num_buckets: int) -> DataFrame:
    """Like `store_bucketed`, but for data read once: skip materializing if `num_buckets` is 0."""
    return store_bucketed(df, keys, num_buckets) if num_buckets else df


def _get_rows_per_bucket(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKET_ROWS_SETTING, str(_DEFAULT_BUCKET_ROWS)))

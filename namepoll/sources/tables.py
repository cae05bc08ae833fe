"""Readers and writers for input tables, in either of two layouts.

* Flat: the file `NAME.parquet`, or a directory `NAME.parquet` or `NAME` of Parquet files.
* Partitioned, for the traffic tables: `NAME/pdate=YYYYMMDD`, with subpartitions `pnum=0` to
  `pnum=143` for slot data. A missing slot partition is treated as empty.
"""

import errno
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from namepoll.rules import DEFAULT_RULES, VoteRules
from namepoll.session import (
    compact_files,
    short_scans,
    run_concurrently,
    tasks_sized_for,
)
from namepoll.sources.days import (
    Days,
    collect_distinct_days,
    append_to_partitions,
    filter_days,
    read_partitions,
    overwrite_partitions,
    list_stored_days,
)
from namepoll.sources.filesystem import SharedPath
from namepoll.sources.footers import validate_file_schemas
from namepoll.sources.schemas import BIGINT, DATE, INT, SCHEMAS, columns

_FLAT_SUFFIX = ".parquet"

# Repartition before writing only if it reduces the file count by more than this factor.
_FILE_TOLERANCE = 2


def find_table(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the path of a table in `data_dir` in either layout, or None if it is missing."""
    paths = (f"{data_dir}/{name}{_FLAT_SUFFIX}", f"{data_dir}/{name}")
    return next((path for path in paths if SharedPath(spark, path).exists()), None)


def require_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`, or raise `FileNotFoundError`."""
    if path := find_table(spark, data_dir, name):
        return path
    raise FileNotFoundError(f"{data_dir} holds no table {name}")


def is_flat_layout(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has a Parquet suffix or directly contains Parquet files."""
    has_parquet_suffix = path.rstrip("/").endswith(_FLAT_SUFFIX)
    return has_parquet_suffix or SharedPath(spark, path).has_entries(f"*{_FLAT_SUFFIX}")


def traffic_partition_path(root: str, day: date) -> str:
    """Return the path of a traffic table's partition for `day`."""
    return f"{root}/pdate={day:%Y%m%d}"


def get_required_schema(name: str, rules: VoteRules = DEFAULT_RULES) -> StructType:
    """Return a table's declared schema, with `rtype` and `client_ip` adjusted to match `rules`."""
    types = {field.name: field.dataType for field in SCHEMAS[name]}
    for column, is_bigint in (
        ("rtype", rules.wide_rtype),
        ("client_ip", rules.numeric_clients),
    ):
        if is_bigint and column in types:
            types[column] = BIGINT
    if rules.parsed_rtype is None:
        types.pop("rtype", None)
    return columns(**types)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Read a table from `data_dir`, validating its files against the declared schema."""
    return read_path(
        spark,
        require_table(spark, data_dir, name),
        get_required_schema(name, rules),
        days,
    )


def read_tables(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> list[DataFrame]:
    """Read several tables, listing and validating their files concurrently."""
    readers = (
        partial(read_table, spark, data_dir, name, days, rules) for name in names
    )
    return run_concurrently(spark, *readers)


def read_path(
    spark: SparkSession, path: str, schema: StructType, days: Days = None
) -> DataFrame:
    """Read the table at `path`, raising on a schema mismatch or a missing requested partition."""
    if is_flat_layout(spark, path):
        df = spark.read.schema(schema).parquet(path).select(*schema.names)
        validate_file_schemas(df, schema)
        return filter_days(df, days)
    for day in days or ():
        if not SharedPath(spark, traffic_partition_path(path, day)).exists():
            raise FileNotFoundError(
                errno.ENOENT, "No such folder", traffic_partition_path(path, day)
            )
    df = read_traffic_partitions(spark, path, schema, days)
    validate_file_schemas(df, schema)
    return df


def list_table_days(spark: SparkSession, data_dir: str, name: str) -> list[date]:
    """Return the sorted days in a table. Partitioned tables need only a directory listing."""
    path = require_table(spark, data_dir, name)
    if is_flat_layout(spark, path):
        return collect_distinct_days(read_path(spark, path, columns(pdate=DATE)))
    return list_stored_days(spark, path)


def get_partition_version(spark: SparkSession, path: str, day: date) -> tuple:
    """Return a version identifier for one day of a table, using only file metadata."""
    source = SharedPath(
        spark,
        path if is_flat_layout(spark, path) else traffic_partition_path(path, day),
    )
    return source.address, source.signature() if source.exists() else None


def to_partitioned_schema(schema: StructType) -> StructType:
    """Return the schema for the partitioned layout, where `pdate` is a YYYYMMDD integer."""
    pdate_field = StructField("pdate", INT)
    return StructType(
        [pdate_field if field.name == "pdate" else field for field in schema]
    )


def parse_partition_dates(rows: DataFrame) -> DataFrame:
    """Convert `pdate` partition values from YYYYMMDD integers to dates."""
    day = F.expr(
        "make_date(int(pdate div 10000), int(pdate div 100 % 100), pdate % 100)"
    )
    return rows.withColumn("pdate", day)


def read_traffic_partitions(
    spark: SparkSession, root: str, schema: StructType, days: Days = None
) -> DataFrame:
    """Read daily partitions and all their slots in one scan, treating missing ones as empty."""
    paths = (
        None if days is None else [traffic_partition_path(root, day) for day in days]
    )
    return parse_partition_dates(
        read_partitions(spark, root, paths, to_partitioned_schema(schema), "parquet")
    )


def write_traffic_partitions(rows: DataFrame, root: str, days: Days = None) -> None:
    """Fully overwrite the daily partitions present in `rows` or listed in `days`."""
    if days is None and SharedPath(rows.sparkSession, root).exists():
        days = collect_distinct_days(rows)
    refresh_paths = [traffic_partition_path(root, day) for day in days or ()]
    overwrite_partitions(
        _ready_for_folders(rows), root, _get_partition_columns(rows), refresh_paths
    )


def copy_to_traffic_partitions(source_df: DataFrame, root: str) -> None:
    """Copy a table read directly from files into daily partitions under a new `root`.

    Logs are usually already in time order, so the rows are shuffled only if writing them as they
    are would produce too many files.
    """
    spark = source_df.sparkSession
    partition_cols = _get_partition_columns(source_df)
    with short_scans(spark), compact_files(spark):
        files_df = source_df.groupBy(
            F.spark_partition_id().alias("task"), *partition_cols
        ).count()
        ideal_file_count = F.count_distinct("task") + F.count_distinct(
            F.struct(*partition_cols)
        )
        needs_shuffle, row_count = files_df.agg(
            F.count("*") > _FILE_TOLERANCE * ideal_file_count, F.sum("count")
        ).first()
        with tasks_sized_for(spark, row_count or 0):
            df = (
                _ready_for_folders(source_df)
                if needs_shuffle
                else _encode_partition_dates(source_df)
            )
            overwrite_partitions(df, root, partition_cols)


def materialize_traffic_partitions(
    rows: DataFrame, root: str, days: Days = None
) -> DataFrame:
    """Write a traffic table partitioned by day and read it back."""
    write_traffic_partitions(rows, root, days)
    return read_traffic_partitions(rows.sparkSession, root, rows.schema, days)


def append_to_traffic_partitions(rows: DataFrame, root: str) -> None:
    """Append rows to the daily partitions of a traffic table."""
    append_to_partitions(_ready_for_folders(rows), root, _get_partition_columns(rows))


def _get_partition_columns(rows: DataFrame) -> list[str]:
    return [column for column in ("pdate", "pnum") if column in rows.columns]


def _ready_for_folders(rows: DataFrame) -> DataFrame:
    """Range-partition slot data and encode `pdate` for writing.

    A low-volume slot is written as one file, while a high-volume slot is split across many tasks.
    """
    if "pnum" in rows.columns:
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartitionByRange(
            num_partitions, "pdate", "pnum", "fqdn", "client_ip"
        )
    return _encode_partition_dates(rows)


def _encode_partition_dates(rows: DataFrame) -> DataFrame:
    encoded_date = F.year("pdate") * 10000 + F.month("pdate") * 100 + F.day("pdate")
    return rows.withColumn("pdate", encoded_date)

"""Data quality checks to run on the inputs before a release."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepoll.operators import audits
from namepoll.operators.traffic import filter_valid_access, counted_slots
from namepoll.plans.inputs import read_suffix_rules
from namepoll.sources.days import (
    Days,
    day_partition_path,
    filter_days,
    read_days,
    write_days,
)
from namepoll.sources.filesystem import SharedPath
from namepoll.sources.journal import compute_fingerprint
from namepoll.sources.schemas import TRAFFIC_TABLES
from namepoll.sources.scratch import resolve_output_folder
from namepoll.sources.tables import (
    get_partition_version,
    require_table,
    read_table,
    read_tables,
    list_table_days,
)


def input_quality_audit(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Count rows with nulls, invalid values or duplicate keys per input table and day.

    Raises a `SchemaError` naming the column if one is missing or has the wrong type.
    """
    tables = read_tables(spark, data_dir, *TRAFFIC_TABLES, days=days)
    reports = [
        audits.count_quality_issues(table).select(F.lit(name).alias("table_name"), "*")
        for name, table in zip(TRAFFIC_TABLES, tables)
    ]
    return reduce(DataFrame.unionByName, reports)


def slot_completeness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days: Days = None
) -> DataFrame:
    """Find missing or nearly empty ten-minute slots, which would understate active durations.

    The baseline covers all available days, regardless of `days`. Daily counts are persisted in
    `out_dir`, so later runs read only new or changed partitions.
    """
    counts_path = f"{resolve_output_folder(spark, out_dir)}/slot_counts"
    source = require_table(spark, data_dir, "interval_access")
    marker_files = {
        day: SharedPath(spark, day_partition_path(counts_path, day))
        / f"_made_from_{compute_fingerprint(get_partition_version(spark, source, day))}"
        for day in list_table_days(spark, data_dir, "interval_access")
    }
    stale_days = [day for day, marker in marker_files.items() if not marker.exists()]
    counts = audits.count_by_slot(
        read_table(spark, data_dir, "interval_access", stale_days)
    )
    write_days(counts, counts_path, stale_days)
    for day in stale_days:
        marker_files[day].touch()
    return filter_days(
        audits.build_slot_report(
            read_days(spark, counts_path, counts.schema, list(marker_files))
        ),
        days,
    )


def input_reconciliation(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Find domains that are inconsistent across the three inputs and would silently lose votes."""
    trends, access, slots = read_tables(spark, data_dir, *TRAFFIC_TABLES, days=days)
    return audits.reconcile(trends, filter_valid_access(access), counted_slots(slots))


def sld_mismatches(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Find domains whose source `sld` is missing or outdated, which distorts client diversity."""
    daily_access = read_table(spark, data_dir, "daily_access", days)
    return audits.find_sld_mismatches(daily_access, read_suffix_rules(spark, data_dir))

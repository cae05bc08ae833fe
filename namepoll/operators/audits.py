"""Data quality checks for issues in the traffic tables that would silently distort a vote."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namepoll.functions.names import ascii_lower, normalize_name
from namepoll.functions.slots import is_valid_slot
from namepoll.operators.suffixes import SuffixRules
from namepoll.operators.traffic import (
    DOMAIN_KEY,
    counted_slots,
    is_parsed,
    aggregate_pair_activity,
)
from namepoll.rules import SLOTS_PER_DAY

_KEY_COLUMNS = ("pdate", "fqdn", "rtype", "client_ip", "pnum")

# A slot is flagged as low volume ("thin") below this fraction of its median pair count.
_LOW_VOLUME_RATIO = 0.25


def count_quality_issues(df: DataFrame) -> DataFrame:
    """Count a traffic table's total rows and rows with nulls, bad values or duplicate keys per day."""
    has_null = reduce(or_, (F.col(column).isNull() for column in df.columns))
    counts = {
        "row_cnt": F.count("*"),
        "null_rows": F.count_if(has_null),
        "other_rtype_rows": F.count_if(~is_parsed()),
        "bad_value_rows": F.count_if(_has_invalid_value(df)),
    }
    key_columns = [column for column in _KEY_COLUMNS if column in df.columns]
    per_key = df.groupBy(*key_columns).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    duplicate_count = (F.sum("row_cnt") - F.count("*")).alias("surplus_rows")
    return per_key.groupBy("pdate").agg(
        *(F.sum(name).alias(name) for name in counts), duplicate_count
    )


def count_by_slot(interval_access: DataFrame) -> DataFrame:
    """Count client-domain pairs and clients per day and time slot, including empty slots."""
    slot_key = ["pdate", "pnum"]
    per_client = counted_slots(interval_access).groupBy(*slot_key, "ip")
    per_client = per_client.agg(F.count_distinct("domain").alias("names"))
    slot_counts = per_client.groupBy(*slot_key).agg(
        F.sum("names").alias("pair_cnt"), F.count("*").alias("client_cnt")
    )
    slot_numbers = F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1)))
    all_slots = (
        interval_access.select("pdate").distinct().withColumn("pnum", slot_numbers)
    )
    return all_slots.join(slot_counts, slot_key, "left").fillna(0)


def build_slot_report(slot_counts: DataFrame) -> DataFrame:
    """Classify each row from `count_by_slot` against its slot's median pair count across all days."""
    median_pairs = F.median("pair_cnt").over(Window.partitionBy("pnum"))
    status = (
        F.when(F.col("pair_cnt") == 0, "missing")
        .when(F.col("pair_cnt") < F.col("usual_pairs") * _LOW_VOLUME_RATIO, "thin")
        .otherwise("ok")
    )
    return slot_counts.withColumn("usual_pairs", median_pairs).withColumn(
        "status", status
    )


def reconcile(
    daily_trends: DataFrame, access: DataFrame, slots: DataFrame
) -> DataFrame:
    """Return the domains that are inconsistent across the three tables, per day."""
    requests, duration = F.col("req"), F.col("ad")
    conflicts = {
        "clients_without_slots": duration == 0,
        "clients_without_access": requests.isNull(),
        "clients_over_slots": duration > requests,
    }
    observed = aggregate_pair_activity(access, slots).groupBy(*DOMAIN_KEY)
    observed = observed.agg(
        F.sum(requests).alias("requests"),
        F.count(requests).alias("clients"),
        *(F.count_if(condition).alias(name) for name, condition in conflicts.items()),
    )
    trends = daily_trends.filter(is_parsed()).fillna(0, ["request_cnt", "client_cnt"])
    reported = trends.groupBy("pdate", F.col("fqdn").alias("domain")).agg(
        F.max("request_cnt").alias("request_cnt"),
        F.max("client_cnt").alias("client_cnt"),
    )
    is_underreported = (F.col("requests") > F.col("request_cnt")) | (
        F.col("clients") > F.col("client_cnt")
    )
    trend_gap = (
        F.when(F.col("clients") == 0, "none")
        .when(F.col("request_cnt").isNull(), "missing")
        .when(is_underreported, "under")
        .otherwise("none")
    )
    domains = observed.join(reported, DOMAIN_KEY, "left").select(
        *DOMAIN_KEY, *conflicts, trend_gap.alias("trend_gap")
    )
    return domains.filter((F.greatest(*conflicts) > 0) | (F.col("trend_gap") != "none"))


def find_sld_mismatches(daily_access: DataFrame, suffixes: SuffixRules) -> DataFrame:
    """Return FQDNs whose source `sld` is missing or differs from the one the suffix rules derive."""
    fqdn_sld_counts = (
        daily_access.dropna(subset=["fqdn"]).groupBy("fqdn", "sld").count()
    )
    normalized = fqdn_sld_counts.withColumn("name", normalize_name(F.col("fqdn")))
    source_sld = F.col("sld")
    derived_sld = F.col("derived_sld")
    mismatches = {
        "wrong_rows": source_sld.isNotNull()
        & ~ascii_lower(source_sld).eqNullSafe(derived_sld),
        "missing_rows": source_sld.isNull() & derived_sld.isNotNull(),
    }
    agg_exprs = [
        F.sum(F.col("count") * condition.cast("int")).alias(name)
        for name, condition in mismatches.items()
    ]
    grouped = suffixes.with_sld(normalized, "name", "derived_sld").groupBy(
        "fqdn", "derived_sld"
    )
    return grouped.agg(*agg_exprs).filter(F.greatest(*mismatches) > 0)


def _has_invalid_value(df: DataFrame) -> Column:
    invalid_conditions = {
        "request_cnt": F.col("request_cnt") < 1,
        "client_cnt": (F.col("client_cnt") < 1)
        | (F.col("client_cnt") > F.col("request_cnt")),
        "pnum": ~is_valid_slot(),
    }
    return reduce(
        or_,
        (
            condition
            for column, condition in invalid_conditions.items()
            if column in df.columns
        ),
    )

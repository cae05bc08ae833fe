"""Jobs that profile traffic and voters using exact aggregations or approximate sketches."""

from pyspark.sql import DataFrame, SparkSession

from namepoll.operators import profiles, sketches, weights
from namepoll.operators.locations import locate_addresses
from namepoll.operators.traffic import (
    forward_access,
    aggregate_pair_requests,
    select_parsed_pairs,
)
from namepoll.plans.inputs import load_vote, read_access, read_slots, read_suffix_rules
from namepoll.rules import DEFAULT_RULES, VoteRules
from namepoll.sources.days import Days, read_days, write_days
from namepoll.sources.scratch import resolve_output_folder, store
from namepoll.sources.tables import read_table


def daily_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests, clients, domains and SLDs, including new and returning counts."""
    return profiles.compute_traffic_profile(read_access(spark, data_dir))


def suffix_coverage(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Report which public suffixes are present in or missing from each day's traffic."""
    access = read_access(spark, data_dir, days)
    return profiles.aggregate_traffic_by_suffix(
        access, read_suffix_rules(spark, data_dir)
    )


def client_locations(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Map each client IP address to its most specific network block."""
    clients = read_table(spark, data_dir, "daily_access", days).withColumnRenamed(
        "client_ip", "ip"
    )
    return locate_addresses(clients, read_table(spark, data_dir, "ip_blocks"))


def voter_weight_distribution(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Report each client weight decile's share of voting power and of raw requests."""
    client_totals = store(
        weights.compute_client_totals(read_access(spark, data_dir, days))
    )
    return profiles.compute_weight_deciles(
        weights.compute_client_weights(client_totals)
    )


def top_list_traffic_coverage(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the share of requests and clients covered by the top list at each length."""
    return profiles.compute_list_coverage(load_vote(spark, data_dir, days, rules))


def approx_traffic_cardinalities(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Estimate distinct clients, domains and pairs per hour; hour -1 covers the whole day."""
    return sketches.estimate_hourly_cardinalities(read_slots(spark, data_dir, days))


def approx_period_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days: Days = None
) -> DataFrame:
    """Estimate distinct clients per domain across all days with a stored sketch.

    Traffic is read only for `days`, whose sketches are added or overwritten.
    """
    root = f"{resolve_output_folder(spark, out_dir)}/daily_audiences"
    client_sketches = sketches.build_daily_client_sketches(
        forward_access(read_access(spark, data_dir, days))
    )
    write_days(client_sketches, root, days)
    return sketches.estimate_period_reach(
        read_days(spark, root, client_sketches.schema)
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Find heavy-hitter clients (such as gateways) and domains in each day's slot data."""
    interval_access = read_table(spark, data_dir, "interval_access", days)
    return sketches.find_heavy_hitters(select_parsed_pairs(interval_access))


def approx_client_volume_quantiles(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Estimate daily quantiles of request volume and domain count per client."""
    pairs = aggregate_pair_requests(read_access(spark, data_dir, days))
    return sketches.estimate_volume_quantiles(weights.request_stats(pairs))

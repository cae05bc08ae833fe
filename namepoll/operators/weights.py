"""Compute client vote weights from all forward lookups, including those for ineligible domains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepoll.functions.names import is_forward_lookup
from namepoll.functions.scoring import geometric_mean, log_scale
from namepoll.operators.skew import with_daily_totals
from namepoll.operators.traffic import (
    CLIENT_KEY,
    move_date_last,
    forward_access,
    filter_eligible,
    aggregate_pair_requests,
)
from namepoll.sources.buckets import bucket_if_needed

WEIGHT_COLUMNS = ["pdate", "ip", "sld_cnt", "nor_sld", "sum_cnt", "nor_sum", "weight"]


def request_stats(pairs: DataFrame) -> DataFrame:
    """Compute each client's daily maximum requests per domain, domain count and total requests.

    `pairs` must have one row per day, domain and client.
    """
    clients = forward_access(pairs).groupBy(*CLIENT_KEY)
    return clients.agg(
        F.max("req").alias("max_cnt"),
        F.count("*").alias("fqdn_cnt"),
        F.sum("req").alias("sum_cnt"),
    )


def sld_diversity(access: DataFrame) -> DataFrame:
    """Count distinct forward-lookup second-level domains (`sld_cnt`) per day and client."""
    forward_lookups = access.filter(is_forward_lookup("sld"))
    return forward_lookups.groupBy(*CLIENT_KEY).agg(
        F.count_distinct("sld").alias("sld_cnt")
    )


def compute_client_totals(access: DataFrame, buckets: int = 0) -> DataFrame:
    """Compute each client's request volume `sum_cnt` and SLD diversity `sld_cnt` in a single pass.

    `name_bound` is an upper bound on the client's domain count, and therefore on its ballot length.
    """
    forward_lookups = access.select(
        *CLIENT_KEY,
        F.when(is_forward_lookup("domain"), F.col("req")).alias("req"),
        F.when(is_forward_lookup("sld"), F.col("sld")).alias("sld"),
    )
    clients = bucket_if_needed(
        forward_lookups, move_date_last(CLIENT_KEY), buckets
    ).groupBy(*CLIENT_KEY)
    return clients.agg(
        F.sum("req").alias("sum_cnt"),
        F.count_distinct("sld").alias("sld_cnt"),
        F.count("*").alias("name_bound"),
    )


def compute_weights_from_stats(
    request_stats: DataFrame, sld_diversity: DataFrame
) -> DataFrame:
    """Run `compute_client_weights` on `request_stats` and `sld_diversity` output."""
    volumes = request_stats.select(
        *CLIENT_KEY, "sum_cnt", F.col("fqdn_cnt").alias("name_bound")
    )
    all_clients = volumes.unionByName(sld_diversity, allowMissingColumns=True)
    return compute_client_weights(
        volumes.join(sld_diversity, move_date_last(CLIENT_KEY)), all_clients
    )


def compute_client_weights(
    totals: DataFrame, all_clients: DataFrame | None = None
) -> DataFrame:
    """Compute `weight` for clients with positive request volume and SLD diversity.

    The weight is the geometric mean of the two, each log-scaled by its daily maximum in
    `all_clients` (default: `totals`). A client that floods a single domain thus gets a low weight.
    """
    all_clients = totals if all_clients is None else all_clients
    maxima = [F.max("sum_cnt").alias("max_sum"), F.max("sld_cnt").alias("max_sld")]
    normalized_cols = {
        "nor_sld": log_scale("sld_cnt", "max_sld"),
        "nor_sum": log_scale("sum_cnt", "max_sum"),
    }
    voters = totals.filter((F.col("sum_cnt") > 0) & (F.col("sld_cnt") > 0))
    voters = with_daily_totals(voters, *maxima, of=all_clients).withColumns(
        normalized_cols
    )
    weighted = voters.withColumn("weight", geometric_mean("nor_sld", "nor_sum"))
    return weighted.drop("max_sum", "max_sld")


def compute_normalizers(access: DataFrame, eligible: DataFrame) -> DataFrame:
    """Return the three daily maxima that normalize preferences and weights, each with its client."""
    pairs = filter_eligible(aggregate_pair_requests(access), eligible).select(
        *CLIENT_KEY, "req"
    )
    unioned = compute_client_totals(access).unionByName(pairs, allowMissingColumns=True)
    measures = {"max_req": "req", "max_sum": "sum_cnt", "max_sld": "sld_cnt"}
    daily_maxima = unioned.groupBy("pdate").agg(
        *(_max_with_client(measures[alias]).alias(alias) for alias in measures)
    )
    output_cols = []
    for name in measures:
        output_cols += [
            (-F.col(name)["negated"]).alias(name),
            F.col(name)["ip"].alias(f"{name}_ip"),
        ]
    return daily_maxima.select("pdate", *output_cols)


def _max_with_client(measure_col: str) -> Column:
    """Aggregate the maximum positive value (negated) and its client, breaking ties by lowest `ip`."""
    value = F.col(measure_col)
    return F.min(F.when(value > 0, F.struct((-value).alias("negated"), "ip")))

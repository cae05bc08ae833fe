"""Compute each client's preference score for each domain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepoll.functions.scoring import geometric_mean, log_scale
from namepoll.operators.skew import fits_broadcast
from namepoll.operators.traffic import (
    DOMAIN_KEY,
    Traffic,
    filter_eligible,
    get_pairs_with_requests,
)
from namepoll.rules import SLOTS_PER_DAY

PREFERENCE_COLUMNS = ["pdate", "domain", "ip", "req", "nor_ad", "nor_cnt", "mean"]


def get_eligible_pairs(
    traffic: Traffic, *measures: Column, buckets: int = 0
) -> DataFrame:
    """Return the pairs from `get_pairs_with_requests` whose domain is eligible on that day.

    If the eligible domains fit in a broadcast, filter the traffic before the shuffle. Otherwise,
    join them to the aggregated pairs, which have far fewer rows than the traffic.
    """
    if fits_broadcast(traffic.eligible.count()):
        domains = F.broadcast(traffic.eligible.select(*DOMAIN_KEY))
        access = filter_eligible(traffic.access, domains)
        slots = filter_eligible(traffic.slots, domains)
        return get_pairs_with_requests(access, slots, *measures, buckets=buckets)
    pairs = get_pairs_with_requests(
        traffic.access, traffic.slots, *measures, buckets=buckets
    )
    return filter_eligible(pairs, traffic.eligible)


def compute_max_requests(pairs: DataFrame) -> DataFrame:
    """Return one row per day with `max_cnt`, the highest request count of any client-domain pair."""
    return pairs.groupBy("pdate").agg(F.max("req").alias("max_cnt"))


def score_preferences(pairs: DataFrame, daily_max: DataFrame) -> DataFrame:
    """Return the pairs with at least one active slot, adding the preference score `mean`.

    The score is the geometric mean of the fraction of the day the pair was active (`nor_ad`) and
    its log-scaled request volume (`nor_cnt`), so bursts score lower than steady use. `daily_max`
    must have one row per day.
    """
    factors = {
        "nor_ad": F.col("ad") / SLOTS_PER_DAY,
        "nor_cnt": log_scale("req", "max_cnt"),
    }
    active = pairs.filter(F.col("ad") > 0).join(F.broadcast(daily_max), "pdate")
    normalized = active.withColumns(factors).drop("max_cnt")
    return normalized.withColumn("mean", geometric_mean("nor_ad", "nor_cnt"))

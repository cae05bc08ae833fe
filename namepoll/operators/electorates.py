"""Variants of the vote that use different voters or candidates."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namepoll.functions.addresses import subnet_key
from namepoll.functions.names import in_hash_sample, is_forward_lookup
from namepoll.functions.slots import merge_slot_masks, slot_count, slot_masks
from namepoll.operators.skew import skew_safe_join
from namepoll.operators.traffic import (
    CLIENT_KEY,
    DOMAIN_KEY,
    PAIR_KEY,
    Traffic,
    move_date_last,
    aggregate_slot_masks,
)
from namepoll.operators.vote import Vote
from namepoll.operators.weights import compute_client_totals
from namepoll.rules import DEFAULT_RULES, SLOTS_PER_DAY, VoteRules
from namepoll.sources.buckets import store_bucketed
from namepoll.sources.scratch import store, store_all

_MAX_QUANTITY = 10**9
_POOLED_DAY = date(1970, 1, 1)


def aggregate_by_subnet(traffic: Traffic) -> Traffic:
    """Replace client IPs with subnet keys so that each subnet counts as one client."""
    subnet = subnet_key(F.col("ip"))
    return replace(
        traffic,
        access=traffic.access.withColumn("ip", subnet),
        slots=traffic.slots.withColumn("ip", subnet),
    )


def sample_clients(traffic: Traffic, sixteenths: int) -> Traffic:
    """Keep all traffic for a hash-based client sample that is stable across days and runs."""
    is_sampled = in_hash_sample("ip", sixteenths)
    access = traffic.access.filter(is_sampled)
    slots = traffic.slots.filter(is_sampled)
    return replace(traffic, access=access, slots=slots)


def filter_conclusive_reviews(client_reviews: DataFrame) -> DataFrame:
    """Return the conclusive reviews, with the client as `ip` and an `automated` flag."""
    conclusive_reviews = client_reviews.filter(
        F.col("verdict").isin("automated", "ordinary")
    )
    is_automated = (F.col("verdict") == "automated").alias("automated")
    return conclusive_reviews.select(
        F.col("client_ip").alias("ip"), "reviewed_on", "review_id", is_automated
    )


def get_flagged_periods(client_reviews: DataFrame) -> DataFrame:
    """Return the periods `[since, until)` in which each client was flagged as automated.

    `until` is null if the client is still flagged.
    """
    daily_reviews = filter_conclusive_reviews(client_reviews).groupBy(
        "ip", F.col("reviewed_on").alias("since")
    )
    verdicts = daily_reviews.agg(F.max_by("automated", "review_id").alias("automated"))
    next_review_date = F.lead("since").over(Window.partitionBy("ip").orderBy("since"))
    return (
        verdicts.withColumn("until", next_review_date)
        .filter("automated")
        .select("ip", "since", "until")
    )


def exclude_flagged_clients(vote: Vote, client_reviews: DataFrame) -> Vote:
    """Exclude clients on the days they were flagged as automated; all maxima are recomputed.

    Per-client aggregates are independent of each other, so the traffic need not be read again.
    """
    periods = store(
        get_flagged_periods(client_reviews).withColumnRenamed("ip", "flagged_ip")
    )
    day = F.col("pdate")
    is_in_period = (F.col("since") <= day) & (
        F.col("until").isNull() | (day < F.col("until"))
    )
    is_flagged = (F.col("ip") == F.col("flagged_ip")) & is_in_period
    client_splits = (
        vote.clients.join(periods, is_flagged, how)
        for how in ("left_anti", "left_semi")
    )
    unflagged_clients, flagged_clients = store_all(*client_splits)
    pairs = vote.pairs.join(
        flagged_clients, move_date_last(CLIENT_KEY), "left_anti"
    ).select(*vote.pairs.columns)
    return replace(
        vote,
        pairs=store_bucketed(pairs, move_date_last(CLIENT_KEY), vote.buckets),
        clients=unflagged_clients,
    )


def build_sld_vote(
    access: DataFrame, slots: DataFrame, rules: VoteRules = DEFAULT_RULES
) -> Vote:
    """Build a vote with `domain` rolled up to the second-level domain."""
    requests = (
        access.filter(is_forward_lookup("sld"))
        .groupBy(*PAIR_KEY, "sld")
        .agg(F.sum("req").alias("req"))
    )
    requests_with_slots = requests.join(
        aggregate_slot_masks(slots), move_date_last(PAIR_KEY), "left"
    )
    sld_pairs = _aggregate_pairs(requests_with_slots.withColumn("domain", F.col("sld")))
    pairs, clients = store_all(sld_pairs, compute_client_totals(access))
    return Vote(store(_filter_by_thresholds(pairs, rules)), clients, rules)


def build_purchase_vote(
    lineitem: DataFrame,
    orders: DataFrame,
    customer: DataFrame,
    part: DataFrame,
    rules: VoteRules = DEFAULT_RULES,
) -> Vote:
    """Build a vote of nations (`ip`) on parts (`domain`), with all dates collapsed into one day.

    Quantities map to request counts, ship dates to slots and brands to second-level domains.
    """
    customer_orders = orders.join(customer, F.col("o_custkey") == F.col("c_custkey"))
    order_lines = lineitem.filter(F.col("l_quantity").between(1, _MAX_QUANTITY))
    order_lines = order_lines.join(
        customer_orders, F.col("l_orderkey") == F.col("o_orderkey")
    )
    requests = order_lines.dropna(subset=["c_nationkey", "l_shipdate"]).select(
        F.lit(_POOLED_DAY).alias("pdate"),
        F.col("l_partkey").alias("domain"),
        F.col("c_nationkey").alias("ip"),
        F.floor("l_quantity").alias("req"),
        (F.dayofyear("l_shipdate") % SLOTS_PER_DAY).alias("pnum"),
    )
    brands = part.select(F.col("p_partkey").alias("domain"), "p_brand")
    pairs = store(
        _aggregate_pairs(requests.select("*", *slot_masks())).join(brands, "domain")
    )
    clients = pairs.groupBy(*CLIENT_KEY).agg(
        F.sum("req").alias("sum_cnt"),
        F.count_distinct("p_brand").alias("sld_cnt"),
        F.count("*").alias("name_bound"),
    )
    return Vote(
        *store_all(_filter_by_thresholds(pairs.drop("p_brand"), rules), clients), rules
    )


def _aggregate_pairs(df: DataFrame) -> DataFrame:
    """Aggregate to one row per pair with total requests (`req`) and active slot count (`ad`)."""
    pairs = df.groupBy(*PAIR_KEY).agg(F.sum("req").alias("req"), *merge_slot_masks())
    return pairs.select(*PAIR_KEY, "req", slot_count().alias("ad"))


def _filter_by_thresholds(pairs: DataFrame, rules: VoteRules) -> DataFrame:
    """Keep pairs whose domain meets the request and client thresholds, based only on `pairs`."""
    meets_thresholds = (F.sum("req") >= rules.min_requests) & (
        F.count("*") >= rules.min_clients
    )
    eligible_domains = (
        pairs.groupBy(*DOMAIN_KEY)
        .agg(meets_thresholds.alias("busy"))
        .filter("busy")
        .select(*DOMAIN_KEY)
    )
    return skew_safe_join(
        pairs, eligible_domains, move_date_last(DOMAIN_KEY), "left_semi"
    )

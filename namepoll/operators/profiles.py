"""Summary statistics for the traffic and voters used to build a ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namepoll.functions.names import normalize_name
from namepoll.functions.scoring import to_units, integer_divide
from namepoll.operators.ordering import number_rows, running_sums
from namepoll.operators.skew import with_daily_totals
from namepoll.operators.suffixes import SuffixRules
from namepoll.operators.traffic import (
    CLIENT_KEY,
    DOMAIN_KEY,
    move_date_last,
    eligible_names,
    aggregate_pair_requests,
)
from namepoll.operators.vote import Vote
from namepoll.rules import VoteRules
from namepoll.sources.days import collect_distinct_days
from namepoll.sources.buckets import bucket_if_needed, store_bucketed
from namepoll.sources.scratch import store

_DECILES = 10


def compute_traffic_profile(access: DataFrame) -> DataFrame:
    """Count daily requests, distinct and returning clients, and distinct and new FQDNs and SLDs."""
    is_new = F.col("last_seen").isNull()
    clients = _get_daily_occurrences(access, "ip").groupBy("pdate")
    clients = clients.agg(
        F.sum("req").alias("request_cnt"),
        F.count("*").alias("client_cnt"),
        F.count_if(F.datediff("pdate", "last_seen") == 1).alias("returning_clients"),
    )
    fqdns = _get_daily_occurrences(access, "domain").groupBy("pdate")
    fqdns = fqdns.agg(
        F.count("*").alias("fqdn_cnt"), F.count_if(is_new).alias("new_fqdns")
    )
    slds = _get_daily_occurrences(access, "sld").groupBy("pdate")
    slds = slds.agg(F.count("*").alias("sld_cnt"), F.count_if(is_new).alias("new_slds"))
    daily_stats = clients.join(fqdns, "pdate").join(slds, "pdate", "left").fillna(0)
    count_cols = ["request_cnt", "client_cnt", "fqdn_cnt", "sld_cnt"]
    return daily_stats.select(
        "pdate", *count_cols, "returning_clients", "new_fqdns", "new_slds"
    )


def aggregate_traffic_by_suffix(access: DataFrame, suffixes: SuffixRules) -> DataFrame:
    """Count FQDNs, clients and requests per day and suffix rule, filling gaps with zero."""
    key = ["pdate", "suffix_rule"]
    normalized = access.select(
        "pdate", normalize_name(F.col("domain")).alias("name"), "ip", "req"
    )
    usage = suffixes.matches(normalized, "name").groupBy(*key)
    usage = usage.agg(
        F.count_distinct("name").alias("fqdn_cnt"),
        F.count_distinct("ip").alias("client_cnt"),
        F.sum("req").alias("request_cnt"),
    )
    all_days = F.explode(
        F.lit(collect_distinct_days(access)).cast("array<date>")
    ).alias("pdate")
    grid = (
        suffixes.table.select(all_days, "suffix_rule")
        .join(usage, key, "left")
        .fillna(0)
    )
    has_requests = (F.col("request_cnt") > 0).cast("int")
    return grid.withColumn(
        "day_coverage", F.avg(has_requests).over(Window.partitionBy("pdate"))
    )


def compute_turnout(vote: Vote) -> DataFrame:
    """Count voters, ballot entries and unscored entries for each day that has voters."""
    active_pairs = vote.pairs.filter(F.col("ad") > 0)
    ballot_lengths = active_pairs.groupBy(*CLIENT_KEY).agg(F.count("*").alias("places"))
    unscored_count = F.greatest(F.col("places") - vote.rules.ballot_length, F.lit(0))
    ballots = ballot_lengths.join(vote.weights, CLIENT_KEY, "left_semi")
    return ballots.groupBy("pdate").agg(
        F.count("*").alias("voter_cnt"),
        F.sum("places").alias("place_cnt"),
        F.sum(unscored_count).alias("unscored_places"),
        F.max("places").alias("longest_ballot"),
    )


def compute_weight_deciles(weights: DataFrame) -> DataFrame:
    """Group each day's clients into weight deciles, with their shares of weight and requests."""
    clients = weights.select(*CLIENT_KEY, "weight", "sum_cnt")
    ordered = number_rows(clients, ["pdate"], [to_units("weight"), "ip"], "position")
    ordered = with_daily_totals(
        ordered,
        F.count("*").alias("clients"),
        F.sum("weight").alias("all_weight"),
        F.sum("sum_cnt").alias("all_requests"),
    )
    decile = integer_divide(F.col("position") * _DECILES - 1, F.col("clients")) + 1
    return ordered.groupBy("pdate", decile.cast("int").alias("decile")).agg(
        F.count("*").alias("client_cnt"),
        F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"),
        (F.sum("weight") / F.max("all_weight")).alias("weight_share"),
        (F.sum("sum_cnt") / F.max("all_requests")).alias("request_share"),
    )


def compute_list_coverage(vote: Vote) -> DataFrame:
    """Compute the cumulative share of forward DNS requests and clients covered at each rank.

    Each client is attributed to the highest-ranked domain it requested, so the running sum counts
    distinct clients.
    """
    cumulative_cols = {
        "requests_so_far": F.col("requests"),
        "clients_so_far": F.col("clients"),
    }
    coverage = with_daily_totals(
        running_sums(
            _compute_marginal_coverage(vote), ["pdate"], ["rank"], cumulative_cols
        ),
        F.sum("sum_cnt").alias("all_requests"),
        F.count("sum_cnt").alias("all_clients"),
        of=vote.clients,
    )
    return coverage.select(
        *DOMAIN_KEY,
        "rank",
        (F.col("requests_so_far") / F.col("all_requests")).alias("request_share"),
        (F.col("clients_so_far") / F.col("all_clients")).alias("client_share"),
    )


def _compute_marginal_coverage(vote: Vote) -> DataFrame:
    """Count each ranked domain's `requests` and its `clients` with no higher-ranked domain."""
    join_key = move_date_last(DOMAIN_KEY)
    ranks = store_bucketed(vote.ranking.drop("score"), join_key, vote.buckets).hint(
        "shuffle_hash"
    )
    pairs = bucket_if_needed(
        vote.pairs.select(*DOMAIN_KEY, "ip", "req"), join_key, vote.buckets
    )
    client_ranks = pairs.join(ranks, join_key).select(*CLIENT_KEY, "rank")
    client_ranks = bucket_if_needed(
        client_ranks, move_date_last(CLIENT_KEY), vote.buckets
    )
    best_ranks = client_ranks.groupBy(*CLIENT_KEY).agg(F.min("rank").alias("rank"))
    clients = best_ranks.groupBy("pdate", "rank").agg(F.count("*").alias("clients"))
    requests = pairs.groupBy(*DOMAIN_KEY).agg(F.sum("req").alias("requests"))
    return (
        requests.join(ranks, join_key)
        .join(clients, ["pdate", "rank"], "left")
        .fillna(0)
    )


def compute_threshold_effects(
    daily_trends: DataFrame, access: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Count the domains, pairs, clients and requests that remain eligible per day and threshold.

    Each is counted once, at the highest threshold (`level`) it meets, so only these small
    pre-aggregated totals need to be summed for each threshold.
    """
    loosest_rules = VoteRules(min_requests=min(thresholds), min_clients=min(thresholds))
    activity = F.max(F.least("req", "ip"))
    level = F.coalesce(
        *(F.when(activity >= t, t) for t in sorted(thresholds, reverse=True))
    )
    domains = store(
        eligible_names(daily_trends, loosest_rules)
        .groupBy(*DOMAIN_KEY)
        .agg(level.alias("level"))
    )

    per_client = (
        aggregate_pair_requests(access)
        .join(domains, move_date_last(DOMAIN_KEY))
        .groupBy(*CLIENT_KEY, "level")
    )
    per_client = per_client.agg(
        F.count("*").alias("pair_cnt"), F.sum("req").alias("request_cnt")
    )
    is_max_level = F.col("level") == F.max("level").over(
        Window.partitionBy(*move_date_last(CLIENT_KEY))
    )
    combined = per_client.withColumn(
        "client_cnt", is_max_level.cast("int")
    ).unionByName(domains.withColumn("domain_cnt", F.lit(1)), allowMissingColumns=True)
    count_cols = ["domain_cnt", "pair_cnt", "client_cnt", "request_cnt"]
    level_totals = combined.groupBy("pdate", "level").agg(
        *(F.sum(c).alias(c) for c in count_cols)
    )

    daily_levels = (
        daily_trends.select("pdate").distinct().join(level_totals, "pdate", "left")
    )
    meets_threshold = F.col("level") >= F.col("threshold")
    totals = [F.sum(F.when(meets_threshold, F.col(c))).alias(c) for c in count_cols]
    exploded = daily_levels.withColumn("threshold", F.explode(F.lit(list(thresholds))))
    return exploded.groupBy("pdate", "threshold").agg(*totals).fillna(0)


def _get_daily_occurrences(access: DataFrame, column: str) -> DataFrame:
    """Return one row per day and non-null value of `column`, with its prior date as `last_seen`."""
    daily = (
        access.dropna(subset=[column])
        .groupBy(column, "pdate")
        .agg(F.sum("req").alias("req"))
    )
    window = Window.partitionBy(column).orderBy("pdate")
    return daily.withColumn("last_seen", F.lag("pdate").over(window))

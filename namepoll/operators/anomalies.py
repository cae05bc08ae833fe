"""Unsupervised anomaly scoring to detect domains with manipulated votes.

Each signal ranges from 0 to 1, where higher is more suspicious, and is smoothed for domains with
few voters:

* `same_block`: the probability that two of a domain's voters are in the same network block.
* `same_profile`: the probability that two of its voters query the same number of SLDs.
* `first_places`: the fraction of its voters that rank it first.
* `persistence`: how much of the day its voters spend querying it, on a log scale.
* `lockstep`: the probability that two of its voters first query it in the same time slot.
* `rise`: the fraction of its voter count that exceeds its median over the previous week.

As in ECOD (Li et al., 2022), a signal's surprisal is the negative log of its tail probability: the
fraction of that day's domains with an equal or higher value. The score is the sum of the
surprisals, so there are no scales or weights to tune.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namepoll.functions.addresses import subnet_key
from namepoll.functions.scoring import exact_sum, to_units
from namepoll.functions.slots import first_slot
from namepoll.operators.locations import locate_addresses
from namepoll.operators.ordering import number_rows, running_sums
from namepoll.operators.skew import skew_safe_join, with_daily_totals
from namepoll.operators.traffic import DOMAIN_KEY, Traffic, move_date_last
from namepoll.operators.vote import Vote, borda_score, rank_by_score
from namepoll.rules import SLOTS_PER_DAY, VoteRules
from namepoll.sources.buckets import store_bucketed
from namepoll.sources.days import Days, collect_distinct_days, filter_days
from namepoll.sources.scratch import store

SIGNALS = (
    "same_block",
    "same_profile",
    "first_places",
    "persistence",
    "lockstep",
    "rise",
)

# Maps each collision-probability signal to the ballot column it compares between voters.
_COLLISION_COLUMNS = {
    "same_block": "block",
    "same_profile": "sld_cnt",
    "lockstep": "first_slot",
}

# Smoothing pseudocount: each domain is assumed to have this many extra, non-suspicious voters.
_PRIOR_VOTERS = 5
BASELINE_DAYS = 7


def compute_anomaly_scores(
    traffic: Traffic, ip_blocks: DataFrame, rules: VoteRules, days: Days = None
) -> DataFrame:
    """Return the ranked domains for `days` with their signals, `anomaly_score` and `queue_position`.

    `traffic` must also include the preceding `BASELINE_DAYS` days, where available.
    """
    vote = Vote.on(traffic, rules, [first_slot().alias("first_slot")])
    domains = rank_by_score(
        store(filter_days(_compute_signals(vote, ip_blocks), days))
    ).drop("score")
    signal_map = F.map_from_arrays(F.lit(list(SIGNALS)), F.array(*SIGNALS))
    signal_values = domains.select("*", F.explode(signal_map).alias("signal", "value"))

    join_keys = ["pdate", "signal", "value"]
    tail_counts = running_sums(
        signal_values.groupBy(*join_keys).count(),
        ["pdate", "signal"],
        [F.col("value").desc()],
        {"reaching": F.col("count")},
    )
    tail_counts = with_daily_totals(
        tail_counts, F.count("*").alias("names"), of=domains
    )
    surprisals = tail_counts.select(
        *join_keys, F.log(F.col("names") / F.col("reaching")).alias("surprise")
    )

    scored_signals = skew_safe_join(signal_values, surprisals, join_keys)
    scored_domains = scored_signals.groupBy(
        *DOMAIN_KEY, "rank", "voter_cnt", *SIGNALS
    ).agg(
        F.sum(F.col("surprise").cast("decimal(12,9)"))
        .cast("double")
        .alias("anomaly_score"),
        F.max(F.struct("surprise", "signal"))["signal"].alias("main_signal"),
    )
    return number_rows(
        scored_domains,
        ["pdate"],
        [F.col("anomaly_score").desc(), "rank"],
        "queue_position",
    )


def _compute_signals(vote: Vote, ip_blocks: DataFrame) -> DataFrame:
    block = F.coalesce("ip_prefix", subnet_key(F.col("ip"))).alias("block")
    client_blocks = locate_addresses(vote.clients, ip_blocks).select("ip", block)
    ballots = vote.with_client_details(client_blocks).ballots
    ballots = ballots.select(
        *DOMAIN_KEY, "index", "weight", "ad", *_COLLISION_COLUMNS.values()
    )
    ballots = store_bucketed(ballots, move_date_last(DOMAIN_KEY), vote.buckets)

    smoothed_voter_count = F.count("*") + _PRIOR_VOTERS
    # Use an exact sum so domains with the same durations tie regardless of summation order.
    ballots = ballots.withColumn("lasting", F.log(float(SLOTS_PER_DAY), "ad"))
    domains = ballots.groupBy(*DOMAIN_KEY).agg(
        borda_score(vote.rules.ballot_length).alias("score"),
        F.count("*").alias("voter_cnt"),
        (F.count_if(F.col("index") == 1) / smoothed_voter_count).alias("first_places"),
        (exact_sum(to_units("lasting")).cast("double") / smoothed_voter_count).alias(
            "persistence"
        ),
    )
    for signal, column in _COLLISION_COLUMNS.items():
        domains = domains.join(
            _compute_collision_probability(ballots, column, signal), DOMAIN_KEY
        )
    return domains.withColumn(
        "rise", _rise_over_baseline(collect_distinct_days(ballots))
    )


def _compute_collision_probability(
    df: DataFrame, column: str, output_column: str
) -> DataFrame:
    """Return the smoothed probability that two rows match on `column`, per day and domain."""
    value_count = F.col("count").cast("double")
    smoothed_total = F.sum("count") + float(_PRIOR_VOTERS)
    probability = F.sum(value_count * (value_count - 1)) / (
        smoothed_total * (smoothed_total - 1)
    )
    return (
        df.groupBy(*DOMAIN_KEY, column)
        .count()
        .groupBy(*DOMAIN_KEY)
        .agg(probability.alias(output_column))
    )


def _rise_over_baseline(days: list[date]) -> Column:
    """Return the smoothed fraction of a domain's voter count that exceeds its baseline median.

    Days on which the domain had no voters count as 0. The result is 0 if there are no baseline days.
    """
    lags = F.transform(
        F.lit(days).cast("array<date>"), lambda day: F.datediff("pdate", day)
    )
    baseline_day_count = F.size(
        F.filter(lags, lambda lag: lag.between(1, BASELINE_DAYS))
    )
    domain_window = Window.partitionBy("domain").orderBy(F.unix_date("pdate"))
    voter_counts = F.collect_list("voter_cnt").over(
        domain_window.rangeBetween(-BASELINE_DAYS, -1)
    )
    median = F.get(
        F.sort_array(voter_counts, asc=False), (baseline_day_count / 2).cast("int")
    )
    increase = F.greatest(F.col("voter_cnt") - F.coalesce(median, F.lit(0)), F.lit(0))
    return F.when(
        baseline_day_count > 0, increase / (F.col("voter_cnt") + _PRIOR_VOTERS)
    ).otherwise(0.0)

"""Build ballots, compute the weighted Borda count and rank domains."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepoll.functions.scoring import borda_points, exact_sum, to_units
from namepoll.operators.ordering import (
    number_top_rows_by_group,
    number_sorted_partitions,
    number_rows_by_group,
)
from namepoll.operators.preferences import (
    get_eligible_pairs,
    compute_max_requests,
    score_preferences,
)
from namepoll.operators.traffic import CLIENT_KEY, DOMAIN_KEY, Traffic, move_date_last
from namepoll.operators.weights import compute_client_totals, compute_client_weights
from namepoll.rules import DEFAULT_RULES, VoteRules
from namepoll.session import run_concurrently
from namepoll.sources.buckets import compute_bucket_count, store_bucketed
from namepoll.sources.scratch import store


@dataclass(frozen=True)
class Vote:
    """Lazily computed stages of a vote over any number of days.

    Traffic is aggregated into two materialized summaries, so later stages never rescan it.

    Attributes:
        pairs: Output of `get_eligible_pairs`.
        clients: Output of `compute_client_totals`. Extra columns pass through to the ballots.
        rules: Vote configuration.
        buckets: Bucket count for tables the size of `pairs`, or 0 if they are small.
    """

    pairs: DataFrame
    clients: DataFrame
    rules: VoteRules = DEFAULT_RULES
    buckets: int = 0

    @classmethod
    def on(
        cls,
        traffic: Traffic,
        rules: VoteRules = DEFAULT_RULES,
        measures: Sequence[Column] = (),
        ballots_each: int = 1,
    ) -> "Vote":
        """Aggregate the traffic (the costliest step). See `aggregate_pair_activity` for `measures`.

        For large inputs, pairs are bucketed by client so ballots can be built without a shuffle.
        Buckets are sized so that a task can sort `ballots_each` ballots per client in memory.
        """
        spark = traffic.access.sparkSession
        client_key = move_date_last(CLIENT_KEY)
        access_row_count, slot_row_count = run_concurrently(
            spark, traffic.access.count, traffic.slots.count
        )
        # A task's score aggregation uses about as much memory as one extra ballot.
        buckets = compute_bucket_count(spark, (ballots_each + 1) * access_row_count)

        def materialize_pairs() -> DataFrame:
            pairs = get_eligible_pairs(
                traffic,
                *measures,
                buckets=compute_bucket_count(spark, access_row_count + slot_row_count)
            )
            return store_bucketed(pairs, client_key, buckets)

        def materialize_clients() -> DataFrame:
            return store(
                compute_client_totals(
                    traffic.access, compute_bucket_count(spark, access_row_count)
                )
            )

        return cls(
            *run_concurrently(spark, materialize_pairs, materialize_clients),
            rules,
            buckets
        )

    def with_client_details(self, details: DataFrame) -> "Vote":
        """Return a copy whose ballots include the columns of `details` (one row per `ip`)."""
        return replace(self, clients=store(self.clients.join(details, "ip", "left")))

    @cached_property
    def preferences(self) -> DataFrame:
        """`pdate, domain, ip, req, ad, nor_ad, nor_cnt, mean` for every pair with an active slot."""
        return score_preferences(self.pairs, compute_max_requests(self.pairs))

    @cached_property
    def weights(self) -> DataFrame:
        """Voting clients with their `nor_sld`, `nor_sum` and `weight`."""
        return compute_client_weights(self.clients)

    @cached_property
    def ballots(self) -> DataFrame:
        """Preferences of voting clients, with the client weight and ballot position (`index`)."""
        return cast_ballots(self.preferences, self.weights)

    def ballots_up_to(self, places: int) -> DataFrame:
        """Return all rows of `ballots`, with entries beyond the first `places` positions tied."""
        return cast_ballots(self.preferences, self.weights, places=places)

    @cached_property
    def scores(self) -> DataFrame:
        """`pdate, domain, score` for every domain with a voter; the score is an exact decimal."""
        return tally_ballots(self.ballots_up_to(self.rules.ballot_length), self.rules)

    @cached_property
    def ranking(self) -> DataFrame:
        """`pdate, domain, score, rank` for every domain with a voter."""
        return rank_by_score(self.scores)

    @cached_property
    def top_list(self) -> DataFrame:
        """The top `rules.list_length` domains of each day's ranking."""
        return truncate_ranking(self.ranking, self.rules)


def ballot_order() -> list[Column]:
    """Order by descending preference, then domain. Rounding makes mathematically equal values tie."""
    return [to_units("mean").desc(), F.col("domain")]


def cast_ballots(
    preferences: DataFrame,
    weights: DataFrame,
    by: Sequence[str] = (),
    places: int | None = None,
) -> DataFrame:
    """Join preferences to client weights and add each entry's ballot position as `index`.

    Each client has one ballot per day and combination of `by` values. Long ballots from gateways
    are split across tasks. If `places` is set, only that many entries are ranked; the rest earn no
    points and share the next position, which avoids sorting them.
    """
    join_keys = move_date_last(
        [*CLIENT_KEY, *(column for column in by if column in weights.columns)]
    )
    subgroup_cols = [column for column in by if column not in join_keys]
    common_args = preferences, weights, join_keys, "name_bound"
    if places is None:
        return number_rows_by_group(
            *common_args, ballot_order(), "index", subgroup_cols
        )
    return number_top_rows_by_group(
        *common_args, to_units("mean"), ["domain"], places, "index", subgroup_cols
    )


def build_ballot_report(
    ballots: DataFrame, rules: VoteRules = DEFAULT_RULES
) -> DataFrame:
    """Format ballots for publication, adding each position's weighted points as `borda`."""
    borda = (borda_points(rules.ballot_length) * F.col("weight")).alias("borda")
    index = F.col("index").cast("int").alias("index")
    return ballots.select("pdate", "domain", "ip", "mean", index, "weight", borda)


def weighted(points: Column) -> Column:
    """Multiply integer points by the client's weight, in fixed-point units."""
    return points * to_units("weight")


def borda_score(ballot_length: int) -> Column:
    """Aggregate ballot rows into their exact weighted Borda score."""
    return exact_sum(weighted(borda_points(ballot_length)))


def tally_ballots(ballots: DataFrame, rules: VoteRules = DEFAULT_RULES) -> DataFrame:
    """Compute each domain's exact decimal `score`; 0 if all its positions exceed the ballot length."""
    return ballots.groupBy(*DOMAIN_KEY).agg(
        borda_score(rules.ballot_length).alias("score")
    )


def rank_by_exact_score(scores: DataFrame, by: Sequence[str] = ("pdate",)) -> DataFrame:
    """Add `rank` (1..n within each group) by descending score, breaking ties by domain.

    `score` is cast to double and the decimal is kept as `exact_score`. The doubles resolve most
    comparisons and are much faster to compare.
    """
    return number_sorted_partitions(_sort_by_score(scores, by), by, "rank")


def rank_by_score(scores: DataFrame, by: Sequence[str] = ("pdate",)) -> DataFrame:
    """Rank like `rank_by_exact_score`, but drop the `exact_score` column."""
    return number_sorted_partitions(
        _sort_by_score(scores, by).drop("exact_score"), by, "rank"
    )


def _sort_by_score(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Range-partition and sort by the double and exact scores, shuffling only the exact one."""
    exact_score = F.col("score")
    double_score = F.col("score").cast("double")
    partitioned = scores.repartitionByRange(
        *by, double_score.desc(), exact_score.desc(), "domain"
    )
    partitioned = partitioned.withColumns(
        {"exact_score": exact_score, "score": double_score}
    )
    return partitioned.sortWithinPartitions(
        *by, F.desc("score"), F.desc("exact_score"), "domain"
    )


def truncate_ranking(ranking: DataFrame, rules: VoteRules = DEFAULT_RULES) -> DataFrame:
    """Keep the top `rules.list_length` ranks for the published list."""
    return ranking.filter(F.col("rank") <= rules.list_length)

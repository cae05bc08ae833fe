"""Alternative rankings computed from the same vote."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namepoll.functions.scoring import (
    UNITS_PER_POINT,
    borda_points,
    exact_sum,
    geometric_mean,
    to_units,
    integer_divide,
)
from namepoll.functions.slots import active_share
from namepoll.operators.locations import locate_addresses
from namepoll.operators.ordering import number_rows
from namepoll.operators.traffic import (
    CLIENT_KEY,
    DOMAIN_KEY,
    PAIR_KEY,
    Traffic,
    move_date_last,
)
from namepoll.operators.vote import (
    Vote,
    ballot_order,
    borda_score,
    cast_ballots,
    rank_by_score,
    weighted,
)
from namepoll.rules import MAX_BALLOT_LENGTH, VoteRules
from namepoll.sources.buckets import store_bucketed
from namepoll.sources.days import Days, filter_days
from namepoll.sources.scratch import store

UNKNOWN_AREA = "unknown"

_HARMONIC_SCALE = 1_000_000
_MAX_CANDIDATES = 63


def rank_by_area(vote: Vote, ip_blocks: DataFrame) -> DataFrame:
    """Rank domains per day and area, using the original ballots of the clients in that area."""
    area = F.coalesce("area", F.lit(UNKNOWN_AREA)).alias("area")
    client_areas = locate_addresses(vote.clients, ip_blocks).select("ip", area)
    ballots = vote.with_client_details(client_areas).ballots_up_to(
        vote.rules.ballot_length
    )
    scores = ballots.groupBy("pdate", "area", "domain").agg(
        F.count("*").alias("voter_cnt"),
        borda_score(vote.rules.ballot_length).alias("score"),
    )
    return rank_by_score(scores, ["pdate", "area"])


def rank_over_window(
    scores: DataFrame, window_days: int, days: Days = None, buckets: int = 0
) -> DataFrame:
    """Rank domains by their rolling `window_days` score sum for each of `days` that has scores.

    If `buckets` is set, scores are bucketed by domain so the aggregation needs no shuffle.
    """
    scores = store_bucketed(scores, ["domain"], buckets)
    target_days = filter_days(scores, days).select("pdate").distinct()
    window_end_dates = F.sequence("pdate", F.date_add("pdate", window_days - 1))
    exploded = scores.withColumn("pdate", F.explode(window_end_dates))
    exploded = exploded.join(F.broadcast(target_days), "pdate")
    totals = exploded.groupBy(*DOMAIN_KEY).agg(
        F.sum("score").alias("score"), F.count("*").cast("int").alias("days_ranked")
    )
    return rank_by_score(totals)


def recount(
    ballots: DataFrame, variant_col: str, units: Mapping[int | str, Column]
) -> DataFrame:
    """Rank domains per day and scoring variant, aggregating all variants in a single shuffle.

    `units` maps each variant to its score per ballot row. Its keys are written to `variant_col`.
    """
    return _rank_tallies(
        ballots.groupBy(*DOMAIN_KEY).agg(*_tally_aggregates(units)),
        variant_col,
        list(units),
    )


def _tally_aggregates(units: Mapping[int | str, Column]) -> list[Column]:
    return [
        exact_sum(row_score).alias(f"tally_{i}")
        for i, row_score in enumerate(units.values())
    ]


def _rank_tallies(
    totals: DataFrame, variant_col: str, variants: Sequence[int | str], *extra_cols: str
) -> DataFrame:
    """Unpivot the `_tally_aggregates` columns, rank per day and variant, and append `extra_cols`."""
    tallies = [
        F.struct(F.lit(variant).alias(variant_col), F.col(f"tally_{i}").alias("score"))
        for i, variant in enumerate(variants)
    ]
    output_cols = ["pdate", variant_col, "domain", "score"]
    scores = totals.select(*DOMAIN_KEY, *extra_cols, F.inline(F.array(*tallies)))
    return rank_by_score(scores, ["pdate", variant_col]).select(
        *output_cols, "rank", *extra_cols
    )


def rank_by_ballot_length(ballots: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Rank domains per day and `ballot_length`."""
    if max(lengths) > MAX_BALLOT_LENGTH:
        raise ValueError(f"a ballot has at most {MAX_BALLOT_LENGTH} places")
    units = {length: weighted(borda_points(length)) for length in lengths}
    return recount(ballots, "ballot_length", units)


def rank_by_voting_rule(ballots: DataFrame, ballot_length: int) -> DataFrame:
    """Rank domains per day and `voting_rule`, including the weighted Borda rank as `borda_rank`."""
    position = F.col("index")
    points = borda_points(ballot_length)
    is_approved = (position <= ballot_length).cast("int")
    units = {
        "plurality": weighted((position == 1).cast("int")),
        "approval": weighted(is_approved),
        "harmonic": weighted(
            is_approved * integer_divide(F.lit(_HARMONIC_SCALE), position)
        ),
        "unweighted": points * UNITS_PER_POINT,
    }
    totals = ballots.groupBy(*DOMAIN_KEY).agg(
        borda_score(ballot_length).alias("score"), *_tally_aggregates(units)
    )
    ranked = rank_by_score(totals).withColumnRenamed("rank", "borda_rank")
    return _rank_tallies(ranked, "voting_rule", list(units), "borda_rank")


def revote(
    vote: Vote, variant_col: str, preferences: Mapping[int | str, Column]
) -> DataFrame:
    """Rebuild ballots and rank domains per day and preference measure, labeled in `variant_col`."""
    preference_structs = [
        F.struct(F.lit(variant).alias(variant_col), preference.alias("mean"))
        for variant, preference in preferences.items()
    ]
    entries = vote.preferences.select(*PAIR_KEY, F.inline(F.array(*preference_structs)))
    row_score = weighted(borda_points(vote.rules.ballot_length))
    units = {
        variant: F.when(F.col(variant_col) == variant, row_score).otherwise(0)
        for variant in preferences
    }
    ballots = cast_ballots(
        entries, vote.weights, [variant_col], vote.rules.ballot_length
    )
    return recount(ballots, variant_col, units)


def preference_formulas() -> dict[str, Column]:
    """Return the formulas that derive a preference score from volume and duration, by name."""
    volume = F.col("nor_cnt")
    duration = F.col("nor_ad")
    return {
        "volume": volume,
        "duration": duration,
        "arithmetic": (volume + duration) / 2,
        "geometric": F.col("mean"),
    }


def rank_by_preference_formula(vote: Vote) -> DataFrame:
    """Rank domains per day for each `formula` in `preference_formulas`."""
    return revote(vote, "formula", preference_formulas())


def rank_by_slot_length(
    traffic: Traffic, rules: VoteRules, lengths: Sequence[int]
) -> DataFrame:
    """Rank domains per day and `slot_minutes`, the slot size used to measure active duration."""
    share_cols = {minutes: f"share_by_{minutes}" for minutes in lengths}
    measures = [
        active_share(minutes).alias(column) for minutes, column in share_cols.items()
    ]
    vote = Vote.on(traffic, rules, measures, ballots_each=len(share_cols))
    means = {
        minutes: geometric_mean(column, "nor_cnt")
        for minutes, column in share_cols.items()
    }
    return revote(vote, "slot_minutes", means)


def rank_by_volume(vote: Vote) -> DataFrame:
    """Return each domain's vote rank alongside its ranks by raw request count and client count."""
    volumes = vote.pairs.groupBy(*DOMAIN_KEY).agg(
        F.sum("req").alias("request_cnt"), F.count("*").alias("client_cnt")
    )
    ranked = vote.ranking.drop("score").join(volumes, DOMAIN_KEY)
    for count_col, rank_col in (
        ("request_cnt", "request_rank"),
        ("client_cnt", "client_rank"),
    ):
        ranked = number_rows(
            ranked, ["pdate"], [F.col(count_col).desc(), "domain"], rank_col
        )
    return ranked.select(
        *DOMAIN_KEY, "rank", "request_cnt", "request_rank", "client_cnt", "client_rank"
    )


def compare_head_to_head(vote: Vote, candidates: int) -> DataFrame:
    """Sum the voter weight preferring each side for all pairs of a day's top `candidates` domains.

    To avoid a self-join of the ballots, each entry carries a bitmask of the candidates at or above
    its ballot position, and counts as a win over every candidate not in the mask.
    """
    if not 1 <= candidates <= _MAX_CANDIDATES:
        raise ValueError(f"candidates must lie between 1 and {_MAX_CANDIDATES}")
    top_domains = vote.ranking.filter(F.col("rank") <= candidates)
    top_domains = F.broadcast(
        store(top_domains.select(*DOMAIN_KEY, F.col("rank").cast("int")))
    )
    ballot_window = Window.partitionBy(*move_date_last(CLIENT_KEY)).orderBy(
        *ballot_order()
    )
    entries = vote.preferences.join(top_domains, DOMAIN_KEY)
    entries = entries.withColumn(
        "ahead", F.bit_or(F.expr("shiftleft(1L, rank)")).over(ballot_window)
    )
    voters = vote.weights.withColumn("units", to_units("weight"))
    entries = entries.join(voters.hint("merge"), move_date_last(CLIENT_KEY))

    wins = entries.withColumn(
        "rival", F.explode(F.sequence(F.lit(1), F.lit(candidates)))
    )
    wins = wins.filter(F.getbit("ahead", "rival") == 0)
    is_higher = (F.col("rank") < F.col("rival")).cast("int")
    pairwise = wins.groupBy(
        "pdate",
        F.least("rank", "rival").alias("higher_rank"),
        F.greatest("rank", "rival").alias("lower_rank"),
    ).agg(
        exact_sum(F.col("units") * is_higher).alias("higher_support"),
        exact_sum(F.col("units") * (1 - is_higher)).alias("lower_support"),
    )
    for side in ("higher", "lower"):
        pairwise = pairwise.join(
            top_domains.toDF("pdate", side, f"{side}_rank"), ["pdate", f"{side}_rank"]
        )
    return pairwise.select(
        "pdate",
        "higher",
        "lower",
        F.col("higher_support").cast("double"),
        F.col("lower_support").cast("double"),
        (F.col("lower_support") > F.col("higher_support")).alias("upset"),
    )

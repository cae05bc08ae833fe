"""Score attribution, rank uncertainty and the cost of manipulating a domain's rank."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepoll.functions.addresses import subnet_key
from namepoll.functions.scoring import (
    UNITS_PER_POINT,
    borda_points,
    exact_sum,
    from_units,
    to_units,
    integer_divide,
)
from namepoll.operators.ordering import (
    top_n_per_group,
    number_rows,
    running_sums,
    running_sums_by_group,
)
from namepoll.operators.skew import with_daily_totals
from namepoll.operators.traffic import CLIENT_KEY, DOMAIN_KEY, PAIR_KEY, move_date_last
from namepoll.operators.vote import (
    Vote,
    borda_score,
    rank_by_score,
    rank_by_exact_score,
    weighted,
)
from namepoll.sources.buckets import store_bucketed
from namepoll.sources.scratch import store

# Interval bounds and scores are compared to six decimal places.
_LEVELS_PER_POINT = 10**6


def compute_contributions(vote: Vote) -> DataFrame:
    """Return ballot rows with positive `points` and their weighted contribution in `units`."""
    points = borda_points(vote.rules.ballot_length)
    return vote.ballots.filter(points > 0).withColumns(
        {"points": points, "units": weighted(points)}
    )


def get_top_contributors(vote: Vote, count: int) -> DataFrame:
    """Return each domain's top `count` contributing clients and their shares of its score."""
    contributions = store(
        compute_contributions(vote).select(
            *PAIR_KEY, F.col("index").cast("int"), "units"
        )
    )
    scores = contributions.groupBy(*DOMAIN_KEY).agg(
        exact_sum(F.col("units")).cast("double").alias("score")
    )
    order = [F.col("units").desc(), "ip"]
    top_contributors = top_n_per_group(
        contributions, move_date_last(DOMAIN_KEY), order, count, "contributor_rank"
    )
    contribution = from_units(F.col("units")).cast("double")
    return top_contributors.join(scores, DOMAIN_KEY).select(
        *DOMAIN_KEY,
        "contributor_rank",
        "ip",
        "index",
        contribution.alias("contribution"),
        (contribution / F.col("score")).alias("score_share"),
    )


def concentration(vote: Vote) -> DataFrame:
    """Compute each domain's score concentration across subnets (Herfindahl-Hirschman index).

    `voters_for_half` is the minimum number of clients that account for half of the score.
    """
    vote_with_subnets = replace(
        vote, clients=vote.clients.withColumn("subnet", subnet_key(F.col("ip")))
    )
    contributions = compute_contributions(vote_with_subnets).select(
        *PAIR_KEY, "subnet", "units"
    )
    contributions = store_bucketed(
        contributions, move_date_last(DOMAIN_KEY), vote.buckets
    )
    units = F.col("units").cast("decimal(19,0)")
    subnet_totals = contributions.groupBy(*DOMAIN_KEY, "subnet").agg(
        F.count("*").alias("voters"), F.sum(units).alias("subnet_units")
    )
    subnet_units = F.col("subnet_units").cast("double")
    total_units = F.sum("subnet_units").cast("double")
    domain_stats = store(
        subnet_totals.groupBy(*DOMAIN_KEY).agg(
            F.sum("voters").alias("voter_cnt"),
            F.count("*").alias("subnet_cnt"),
            (F.max(subnet_units) / total_units).alias("top_subnet_share"),
            (F.sum(subnet_units * subnet_units) / (total_units * total_units)).alias(
                "concentration"
            ),
            F.sum("subnet_units").alias("all_units"),
        )
    )
    order = [F.col("units").desc(), "ip"]
    sum_exprs = {"so_far": units, "voters_for_half": F.lit(1)}
    running_totals = running_sums_by_group(
        contributions,
        domain_stats,
        move_date_last(DOMAIN_KEY),
        "voter_cnt",
        order,
        sum_exprs,
    )
    doubled_prev_sum = 2 * (F.col("so_far") - units)
    doubled_sum = 2 * F.col("so_far")
    halfway_rows = running_totals.filter(
        (doubled_prev_sum < F.col("all_units")) & (doubled_sum >= F.col("all_units"))
    )
    return halfway_rows.select(*domain_stats.columns, "voters_for_half").drop(
        "all_units"
    )


def compute_rank_costs(vote: Vote, target_ranks: Sequence[int]) -> DataFrame:
    """Count the first-place votes needed to beat each target rank at min, median and max weight."""
    targets = rank_by_exact_score(vote.scores).filter(
        F.col("rank").isin(list(target_ranks))
    )
    first_place_score = from_units(F.col("units") * vote.rules.ballot_length)
    return targets.join(_get_representative_weights(vote.weights), "pdate").select(
        "pdate",
        F.col("rank").cast("int").alias("target_rank"),
        "voter_kind",
        "score",
        from_units(F.col("units")).cast("double").alias("weight"),
        (integer_divide(F.col("exact_score"), first_place_score) + 1).alias(
            "voters_needed"
        ),
    )


def compute_rank_intervals(vote: Vote, errors: float) -> DataFrame:
    """Compute each domain's rank at its score plus or minus `errors` standard errors.

    Under a Poisson bootstrap of the clients, a score's variance is the sum of its squared
    contributions, so no resampling is needed. Scores and interval bounds are sorted together, and
    a running count of the scores gives the rank at each bound.
    """
    ballot_length = vote.rules.ballot_length
    contribution = weighted(borda_points(ballot_length)) / UNITS_PER_POINT
    standard_error = F.sqrt(F.sum(contribution * contribution)).alias("score_error")
    grouped_ballots = vote.ballots_up_to(ballot_length).groupBy(*DOMAIN_KEY)
    ranking = rank_by_score(
        grouped_ballots.agg(borda_score(ballot_length).alias("score"), standard_error)
    )

    is_upper_bound, is_estimate, is_lower_bound = (
        F.col("side") == side for side in (1, 0, -1)
    )
    shifted_score = F.col("score") + F.col("side") * errors * F.col("score_error")
    # Rank uniquely identifies a domain within a day and is much cheaper to shuffle.
    join_key = ["rank", "pdate"]
    score_levels = ranking.withColumn("side", F.explode(F.lit([1, 0, -1])))
    score_levels = score_levels.select(
        *join_key,
        "side",
        F.floor(shifted_score * _LEVELS_PER_POINT + 0.5).alias("level"),
    )
    order = [F.col("level").desc(), F.col("side").desc(), "rank"]
    running_counts = running_sums(
        score_levels, ["pdate"], order, {"scores": is_estimate.cast("int")}
    )
    grouped_bounds = running_counts.filter(~is_estimate).groupBy(*join_key)
    intervals = grouped_bounds.agg(
        F.max(F.when(is_upper_bound, F.col("scores") + 1)).alias("best_rank"),
        F.max(F.when(is_lower_bound, F.col("scores"))).alias("worst_rank"),
    )
    return ranking.join(intervals, join_key).select(
        *ranking.columns, "best_rank", "worst_rank"
    )


def _get_representative_weights(weights: DataFrame) -> DataFrame:
    """Return three rows per day: the minimum, median and maximum voter weight in `units`."""
    voters = weights.select(*CLIENT_KEY, to_units("weight").alias("units"))
    ranked_voters = number_rows(voters, ["pdate"], ["units", "ip"], "position")
    ranked_voters = with_daily_totals(ranked_voters, F.count("*").alias("voters"))
    target_positions = F.expr(
        "map('lightest', 1L, 'median', (voters + 1) div 2, 'heaviest', voters)"
    )
    exploded = ranked_voters.select(
        "*", F.explode(target_positions).alias("voter_kind", "wanted")
    )
    return exploded.filter(F.col("position") == F.col("wanted")).select(
        "pdate", "voter_kind", "units"
    )

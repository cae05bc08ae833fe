"""Attribute each domain's day-over-day score change to its causes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namepoll.functions.scoring import borda_points, exact_sum, to_units
from namepoll.operators.history import build_release_calendar
from namepoll.operators.traffic import CLIENT_KEY, DOMAIN_KEY, PAIR_KEY, move_date_last
from namepoll.operators.vote import Vote, cast_ballots
from namepoll.sources.buckets import bucket_if_needed
from namepoll.sources.scratch import store


def attribute_score_changes(vote: Vote) -> DataFrame:
    """Decompose each domain's daily score change into four effects that sum to it exactly.

    Covers every domain on a ballot that day or the previous day. A client's contribution goes to
    `turnover_effect` if it voted on only one of the two days, and to `choice_effect` if it voted
    on both but listed the domain on only one. Otherwise, `place_effect` is the change in points at
    the old weight, and `weight_effect` is the change in weight at the new points.
    """
    clients_with_ballots = vote.preferences.select(*CLIENT_KEY).distinct()
    voters = store(
        vote.weights.join(clients_with_ballots, move_date_last(CLIENT_KEY), "left_semi")
    )
    calendar = F.broadcast(store(build_release_calendar(voters)))
    ballots = cast_ballots(
        vote.preferences, store(_with_retention_flags(voters, calendar))
    )

    points = borda_points(vote.rules.ballot_length).alias("points")
    entries = ballots.select(
        *PAIR_KEY, points, to_units("weight").alias("units"), "returned", "stays"
    )
    contributions = _pair_with_previous_day(
        bucket_if_needed(entries, ["domain"], vote.buckets), calendar
    )
    listed_both_days = F.expr("old_points is not null and new_points is not null")
    contributions = contributions.withColumn("named_twice", listed_both_days).fillna(0)

    change_expr = "new_points * new_units - old_points * old_units"
    effects = {
        "score_change": change_expr,
        "turnover_effect": f"if(voted_twice, 0, {change_expr})",
        "choice_effect": f"if(voted_twice and not named_twice, {change_expr}, 0)",
        "place_effect": "if(named_twice, (new_points - old_points) * old_units, 0)",
        "weight_effect": "if(named_twice, new_points * (new_units - old_units), 0)",
    }
    agg_exprs = (
        exact_sum(F.expr(expr)).cast("double").alias(name)
        for name, expr in effects.items()
    )
    domain_effects = (
        contributions.groupBy(*DOMAIN_KEY).agg(*agg_exprs).join(calendar, "pdate")
    )
    return domain_effects.select(*DOMAIN_KEY, "prev_date", *effects)


def _with_retention_flags(voters: DataFrame, calendar: DataFrame) -> DataFrame:
    """Flag whether each voter also voted on the previous day (`returned`) and the next (`stays`)."""
    client_window = Window.partitionBy("ip").orderBy("pdate")
    voted_prev_day = (
        F.lag("pdate")
        .over(client_window)
        .eqNullSafe(F.col("prev_date"))
        .alias("returned")
    )
    voted_next_day = (
        F.lead("pdate")
        .over(client_window)
        .eqNullSafe(F.col("next_date"))
        .alias("stays")
    )
    return voters.join(calendar, "pdate").select(
        *CLIENT_KEY, "name_bound", "weight", voted_prev_day, voted_next_day
    )


def _pair_with_previous_day(entries: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each client-domain pair's current and previous-day values, or null where missing.

    The first day is excluded.
    """
    stack_expr = "stack(2, if(prev_date is null, null, pdate), true, next_date, false) as (day, is_new)"
    stacked = (
        entries.join(calendar, "pdate")
        .selectExpr("*", stack_expr)
        .dropna(subset=["day"])
    )
    agg_exprs = [
        F.max(F.when(condition, F.col(column))).alias(f"{prefix}_{column}")
        for prefix, condition in (("old", ~F.col("is_new")), ("new", F.col("is_new")))
        for column in ("points", "units")
    ]
    voted_both_days = F.expr("any(if(is_new, returned, stays)) as voted_twice")
    return stacked.groupBy(F.col("day").alias("pdate"), "domain", "ip").agg(
        *agg_exprs, voted_both_days
    )

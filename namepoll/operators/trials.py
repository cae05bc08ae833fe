"""Simulate the rank a new domain would reach with forged traffic.

Attackers share no domains with real clients, so they affect the real vote only through the three
daily maxima used for normalization. Real ballots are therefore rescored with the adjusted maxima,
which avoids generating the forged rows (up to a thousand domains per attacker).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepoll.functions.scoring import from_units, geometric_mean, log_scale, to_units
from namepoll.operators.preferences import compute_max_requests, score_preferences
from namepoll.operators.traffic import DOMAIN_KEY
from namepoll.operators.vote import Vote, borda_score, cast_ballots
from namepoll.sources.scratch import store

_VARIANT_KEY = ["pdate", "requests", "cover_names"]


@dataclass(frozen=True)
class AttackScenarios:
    """Grid of attack parameters. Every combination is simulated for every day.

    Each of the `attackers` sends `requests` for the target, its only eligible domain, and one
    request for each of the `cover_names`, which have distinct SLDs and so increase its weight.
    """

    attackers: Sequence[int]
    requests: Sequence[int]
    cover_names: Sequence[int]


def simulate_attacks(vote: Vote, scenarios: AttackScenarios) -> DataFrame:
    """Compute the target's score and its ranks by vote, requests and clients. It loses all ties."""
    maxima = F.broadcast(store(_compute_attack_maxima(vote, scenarios)))
    attacker_totals = {
        "sum_cnt": F.expr("bigint(requests) + cover_names"),
        "sld_cnt": F.col("cover_names") + 1,
    }
    targets = maxima.withColumns(attacker_totals).transform(_with_weight)
    targets = targets.withColumn("attackers", _explode_distinct(scenarios.attackers))
    score_per_attacker = from_units(to_units("weight") * vote.rules.ballot_length).cast(
        "decimal(20,12)"
    )
    targets = targets.withColumn("score", score_per_attacker * F.col("attackers"))
    targets = F.broadcast(targets.select(*_VARIANT_KEY, "attackers", "weight", "score"))

    domain_totals = vote.pairs.groupBy(*DOMAIN_KEY).agg(
        F.sum("req").alias("request_cnt"), F.count("*").alias("client_cnt")
    )
    real_domains = (
        _recompute_scores(vote, maxima)
        .join(domain_totals, DOMAIN_KEY)
        .join(targets, _VARIANT_KEY)
    )
    rank_conditions = {
        "rank": "rival_score >= score",
        "request_rank": "request_cnt >= bigint(attackers) * requests",
        "client_rank": "client_cnt >= attackers",
    }
    rank_exprs = (
        F.expr(f"1 + count_if({condition}) as {name}")
        for name, condition in rank_conditions.items()
    )
    results = real_domains.groupBy(
        "pdate", "attackers", *_VARIANT_KEY[1:], "weight", "score"
    ).agg(*rank_exprs)
    results = results.withColumn("score", F.col("score").cast("double"))
    return results.withColumnRenamed("weight", "attacker_weight")


def _compute_attack_maxima(vote: Vote, scenarios: AttackScenarios) -> DataFrame:
    """Compute the three maxima per day and attack variant, counting the attacker as a client."""
    clients = vote.clients.groupBy("pdate")
    baseline = clients.agg(
        F.max("sum_cnt").alias("max_sum"), F.max("sld_cnt").alias("max_sld")
    )
    baseline = baseline.join(compute_max_requests(vote.pairs), "pdate")
    variants = baseline.withColumn("requests", _explode_distinct(scenarios.requests))
    return variants.withColumn(
        "cover_names", _explode_distinct(scenarios.cover_names)
    ).selectExpr(
        *_VARIANT_KEY,
        "greatest(max_cnt, requests) as max_cnt",
        "greatest(max_sum, bigint(requests) + cover_names) as max_sum",
        "greatest(max_sld, cover_names + 1) as max_sld",
    )


def _recompute_scores(vote: Vote, maxima: DataFrame) -> DataFrame:
    """Recompute each real domain's score (`rival_score`) using each variant's maxima."""
    request_maxima = maxima.select("pdate", "requests", "max_cnt").distinct()
    ballots = cast_ballots(
        score_preferences(vote.pairs, request_maxima), vote.weights, ["requests"]
    )
    reweighted = ballots.join(maxima, ["pdate", "requests"]).transform(_with_weight)
    score = borda_score(vote.rules.ballot_length).alias("rival_score")
    return reweighted.groupBy(*_VARIANT_KEY, "domain").agg(score)


def _with_weight(clients: DataFrame) -> DataFrame:
    normalized_cols = {
        "nor_sld": log_scale("sld_cnt", "max_sld"),
        "nor_sum": log_scale("sum_cnt", "max_sum"),
    }
    return clients.withColumns(normalized_cols).withColumn(
        "weight", geometric_mean(*normalized_cols)
    )


def _explode_distinct(values: Sequence[int]) -> Column:
    return F.explode(F.lit(sorted(set(values))))

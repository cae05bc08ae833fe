"""Jobs for score attribution and for detecting and mitigating vote manipulation."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepoll.operators import abuse, electorates, influence
from namepoll.operators.attribution import attribute_score_changes
from namepoll.operators.similarity import find_similar_groups, find_similar_pairs
from namepoll.operators.traffic import DOMAIN_KEY, forward_access
from namepoll.operators.trials import AttackScenarios, simulate_attacks
from namepoll.operators.vote import Vote
from namepoll.plans.inputs import (
    load_vote,
    read_access,
    read_traffic,
    with_lookback_days,
)
from namepoll.rules import DEFAULT_RULES, VoteRules
from namepoll.session import run_concurrently
from namepoll.sources.days import Days, filter_days
from namepoll.sources.tables import read_table


def score_explanations(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
    count: int = 3,
) -> DataFrame:
    """Return the `count` clients that contributed most to each domain's score."""
    return influence.get_top_contributors(
        load_vote(spark, data_dir, days, rules), count
    )


def score_change_attribution(
    spark: SparkSession, data_dir: str, rules: VoteRules = DEFAULT_RULES
) -> DataFrame:
    """Attribute day-over-day score changes to client churn, choices, positions and weights."""
    return attribute_score_changes(load_vote(spark, data_dir, rules=rules))


def vote_concentration(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Measure how concentrated each domain's score is in a few clients or subnets."""
    return influence.concentration(load_vote(spark, data_dir, days, rules))


def manipulation_cost(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
    target_ranks: Sequence[int] = (1, 10, 100, 1000, 10_000, 100_000, 1_000_000),
) -> DataFrame:
    """Estimate how many additional voters a new domain would need to reach each target rank."""
    return influence.compute_rank_costs(
        load_vote(spark, data_dir, days, rules), target_ranks
    )


def forged_traffic_trials(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
    attackers: Sequence[int] = (15, 150),
    requests: Sequence[int] = (10, 1_000_000),
    cover_names: Sequence[int] = (0, 1000),
) -> DataFrame:
    """Simulate forged traffic for a new domain and return its rank by vote and by raw counts."""
    scenarios = AttackScenarios(attackers, requests, cover_names)
    return simulate_attacks(load_vote(spark, data_dir, days, rules), scenarios)


def subnet_voter_ranking(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Rank domains with one ballot per /24 or /48 subnet, so extra IPs in a subnet add no votes."""
    return Vote.on(
        electorates.aggregate_by_subnet(read_traffic(spark, data_dir, days, rules)),
        rules,
    ).ranking


def ranking_without_flagged_clients(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Return ranks before and after excluding clients flagged as automated as of each day."""
    reviews = read_table(spark, data_dir, "client_reviews")
    vote = load_vote(spark, data_dir, days, rules)
    old_ranking, new_ranking = run_concurrently(
        spark,
        lambda: vote.ranking,
        lambda: electorates.exclude_flagged_clients(vote, reviews).ranking,
    )
    return old_ranking.select(*DOMAIN_KEY, F.col("rank").alias("old_rank")).join(
        new_ranking, DOMAIN_KEY, "left"
    )


def traffic_surges(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    min_clients: int = 15,
    factor: int = 5,
) -> DataFrame:
    """Flag domains with a spike in daily client count for review before release."""
    input_days = with_lookback_days(spark, data_dir, days, abuse.BASELINE_DAYS)
    daily_trends = read_table(spark, data_dir, "daily_trends", input_days)
    return filter_days(
        abuse.detect_audience_surges(daily_trends, min_clients, factor), days
    )


def subdomain_floods(
    spark: SparkSession, data_dir: str, min_throwaway: int = 15
) -> DataFrame:
    """Detect second-level domains flooded with disposable subdomains."""
    return abuse.detect_subdomain_floods(read_access(spark, data_dir), min_throwaway)


def voter_rings(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    min_names: int = 8,
    similarity: Fraction = Fraction(4, 5),
    min_members: int = 5,
) -> DataFrame:
    """Find groups of clients that query near-identical domain sets, a sign of coordinated voting.

    Each ring is identified by its first member.
    """
    access = forward_access(read_access(spark, data_dir, days))
    groups = find_similar_groups(
        access, ["pdate"], "ip", "domain", min_names, similarity
    )
    rings = groups.withColumnsRenamed(
        {"first_owner": "ring", "group_size": "ring_size"}
    )
    return rings.filter(F.col("ring_size") >= min_members)


def approx_companion_domains(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    min_clients: int = 15,
    similarity: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Find domain pairs with similar client sets, such as a site and its supporting domains."""
    access = forward_access(read_access(spark, data_dir, days))
    pairs = find_similar_pairs(access, "domain", "ip", min_clients, similarity)
    return pairs.withColumnsRenamed(
        {"a": "domain_a", "b": "domain_b", "shared": "shared_clients"}
    )

"""Sensitivity analyses for the voting method's parameters and design choices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from namepoll.operators import graphs, recounts
from namepoll.operators.influence import compute_rank_intervals
from namepoll.operators.profiles import compute_threshold_effects
from namepoll.operators.reinforcement import compute_reinforced_scores
from namepoll.operators.traffic import forward_access
from namepoll.plans.inputs import load_vote, read_access, read_traffic
from namepoll.rules import DEFAULT_RULES, VoteRules
from namepoll.sources.days import Days
from namepoll.sources.tables import read_table


def ballot_length_sweep(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
    lengths: Sequence[int] = (10, 100, 1000, 10_000),
) -> DataFrame:
    """Recompute the ranking for each ballot length to measure its effect."""
    ballots = load_vote(spark, data_dir, days, rules).ballots_up_to(max(1, *lengths))
    return recounts.rank_by_ballot_length(ballots, lengths)


def eligibility_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    thresholds: Sequence[int] = (1, 5, 15, 50, 100, 1000),
) -> DataFrame:
    """Count the domains, pairs, clients and requests retained at each eligibility threshold."""
    daily_trends = read_table(spark, data_dir, "daily_trends", days)
    return compute_threshold_effects(
        daily_trends, read_access(spark, data_dir, days), thresholds
    )


def voting_rule_comparison(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Recompute the ranking under plurality, approval, harmonic and unweighted voting rules."""
    ballots = load_vote(spark, data_dir, days, rules).ballots_up_to(rules.ballot_length)
    return recounts.rank_by_voting_rule(ballots, rules.ballot_length)


def slot_length_sweep(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
    minutes: Sequence[int] = (10, 30, 60, 240),
) -> DataFrame:
    """Recompute the ranking for each slot length to test whether coarser, cheaper data suffices."""
    return recounts.rank_by_slot_length(
        read_traffic(spark, data_dir, days, rules), rules, minutes
    )


def preference_formula_comparison(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Recompute the ranking with ballots ordered by volume, by duration and by means of the two."""
    vote = load_vote(
        spark, data_dir, days, rules, ballots_each=len(recounts.preference_formulas())
    )
    return recounts.rank_by_preference_formula(vote)


def rank_confidence_intervals(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
    errors: float = 1.96,
) -> DataFrame:
    """Compute a confidence interval for each rank, reflecting client sampling error."""
    return compute_rank_intervals(load_vote(spark, data_dir, days, rules), errors)


def volume_baseline_comparison(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each vote-based rank with baseline ranks from raw request and client counts."""
    return recounts.rank_by_volume(load_vote(spark, data_dir, days, rules))


def pairwise_majorities(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
    candidates: int = 50,
) -> DataFrame:
    """Compare top domains by pairwise majority; `upset` flags results that contradict the ranks."""
    return recounts.compare_head_to_head(
        load_vote(spark, data_dir, days, rules), candidates
    )


def mutual_reinforcement_scores(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
    passes: int = 10,
) -> DataFrame:
    """Iteratively refine scores by down-weighting clients whose top domains few others share."""
    return compute_reinforced_scores(load_vote(spark, data_dir, days, rules), passes)


def dense_voting_core(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
    min_names: Sequence[int] = (3, 15),
) -> DataFrame:
    """Find domains that retain enough clients after pruning clients that query too few domains."""
    access = forward_access(read_access(spark, data_dir, days, rules))
    return graphs.find_dense_cores(access, rules.min_clients, min_names)

"""Standalone jobs that run each stage of the vote over any number of days."""

from pyspark.sql import DataFrame, SparkSession

from namepoll.operators import preferences, weights
from namepoll.operators.profiles import compute_turnout
from namepoll.operators.traffic import (
    compute_active_durations,
    counted_slots,
    filter_eligible,
    aggregate_pair_requests,
)
from namepoll.operators.vote import build_ballot_report
from namepoll.plans.inputs import load_vote, read_access, read_eligible, read_traffic
from namepoll.plans.summaries import VoteSummaries
from namepoll.rules import DEFAULT_RULES, VoteRules
from namepoll.session import run_concurrently
from namepoll.sources import tables
from namepoll.sources.days import Days, materialize_days
from namepoll.sources.releases import ReleaseStore
from namepoll.sources.scratch import resolve_output_folder, store
from namepoll.sources.text import ELIGIBLE_FIELDS, read_lists, write_lists


def eligible_domains(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Select the domains that meet the daily eligibility thresholds and write them as text."""
    root = f"{resolve_output_folder(spark, out_dir)}/eligible_domains"
    write_lists(
        read_eligible(spark, data_dir, days, rules), root, ELIGIBLE_FIELDS, days
    )
    return read_lists(spark, root, ELIGIBLE_FIELDS, days)


def eligible_access(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Return daily request counts per client and eligible domain."""
    pairs = aggregate_pair_requests(read_access(spark, data_dir, days, rules))
    return filter_eligible(pairs, read_eligible(spark, data_dir, days, rules))


def active_duration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Count active ten-minute slots per day, client and domain.

    Input is read from day and slot partitions. An unpartitioned table is first staged in that
    layout under `out_dir`.
    """
    slots = tables.read_table(spark, data_dir, "interval_access", days, rules)
    if tables.is_flat_layout(
        spark, tables.require_table(spark, data_dir, "interval_access")
    ):
        root = f"{resolve_output_folder(spark, out_dir)}/inputs/interval_access"
        slots = tables.materialize_traffic_partitions(slots, root, days)
    return compute_active_durations(counted_slots(slots, rules))


def client_preferences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Score each client's preference for each eligible domain by volume and active duration."""
    out_dir = resolve_output_folder(spark, out_dir)
    pairs = store(
        preferences.get_eligible_pairs(read_traffic(spark, data_dir, days, rules))
    )
    max_requests = materialize_days(
        preferences.compute_max_requests(pairs), f"{out_dir}/request_maximum", days
    )
    scored_pairs = preferences.score_preferences(pairs, max_requests).select(
        *preferences.PREFERENCE_COLUMNS
    )
    return materialize_days(scored_pairs, f"{out_dir}/client_preferences", days)


def client_request_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each client's daily request total, domain count and maximum requests per domain."""
    stats = weights.request_stats(
        aggregate_pair_requests(read_access(spark, data_dir, days, rules))
    )
    return materialize_days(
        stats, f"{resolve_output_folder(spark, out_dir)}/client_request_stats", days
    )


def client_sld_diversity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the distinct second-level domains queried per client and day."""
    sld_diversity = weights.sld_diversity(read_access(spark, data_dir, days, rules))
    return materialize_days(
        sld_diversity,
        f"{resolve_output_folder(spark, out_dir)}/client_sld_diversity",
        days,
    )


def client_weights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute client weights from request stats and SLD diversity, writing all three tables."""
    out_dir = resolve_output_folder(spark, out_dir)
    stats = run_concurrently(
        spark,
        lambda: client_request_stats(spark, data_dir, out_dir, days, rules),
        lambda: client_sld_diversity(spark, data_dir, out_dir, days, rules),
    )
    weighted_clients = weights.compute_weights_from_stats(*stats)
    return materialize_days(
        weighted_clients.select(*weights.WEIGHT_COLUMNS),
        f"{out_dir}/client_weights",
        days,
    )


def daily_normalizers(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Report the three daily maxima that normalize preferences and weights, and their sources."""
    access = read_access(spark, data_dir, days, rules)
    return weights.compute_normalizers(
        access, read_eligible(spark, data_dir, days, rules)
    )


def vote_summaries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Pre-aggregate traffic for reuse by all voting jobs and return the daily turnout.

    If `out_dir` is set to `data_dir`, those jobs read the summaries as long as they are up to date.
    """
    summaries = VoteSummaries(
        spark, data_dir, resolve_output_folder(spark, out_dir), rules
    )
    return compute_turnout(summaries.refresh(days))


def weighted_ballots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Write each client's ranked ballot with its weight and the points for each position."""
    ballots = build_ballot_report(
        load_vote(spark, data_dir, days, rules).ballots, rules
    )
    return materialize_days(
        ballots, f"{resolve_output_folder(spark, out_dir)}/weighted_ballots", days
    )


def daily_full_ranking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Rank all domains with votes in one job and publish each day's full ranking and top list."""
    ranking = load_vote(spark, data_dir, days, rules).ranking
    ReleaseStore(spark, resolve_output_folder(spark, out_dir)).publish(
        ranking, rules.list_length, days
    )
    return ranking

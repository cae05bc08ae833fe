"""Variants of the daily top list: filtered, regional, weekly, or over other candidate types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepoll.operators import categories, comparisons, electorates, recounts
from namepoll.operators.vote import Vote, truncate_ranking
from namepoll.plans.inputs import (
    load_vote,
    read_access,
    read_slots,
    read_suffix_rules,
    read_traffic,
    with_lookback_days,
)
from namepoll.rules import DEFAULT_RULES, VoteRules
from namepoll.session import compact_files, short_scans
from namepoll.sources.days import Days, write_days
from namepoll.sources.scratch import resolve_output_folder
from namepoll.sources.tables import read_table, read_tables
from namepoll.sources.text import write_top_lists


def custom_ranking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
    unwanted: Sequence[str] = categories.INFRASTRUCTURE_CATEGORIES,
) -> DataFrame:
    """Publish daily top lists re-ranked without `unwanted` categories (CDN and API by default)."""
    domain_categories = read_table(spark, data_dir, "domain_categories")
    ranking = load_vote(spark, data_dir, days, rules).ranking
    top_lists = truncate_ranking(
        categories.exclude_categories(ranking, domain_categories, unwanted), rules
    )
    write_top_lists(
        top_lists, f"{resolve_output_folder(spark, out_dir)}/custom_ranking", days=days
    )
    return top_lists


def category_top_lists(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
    count: int = 100,
) -> DataFrame:
    """Return the top `count` domains per category and day."""
    domain_categories = read_table(spark, data_dir, "domain_categories")
    ranking = load_vote(spark, data_dir, days, rules).ranking
    return categories.select_top_per_category(ranking, domain_categories, count)


def one_name_per_site_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish daily top lists for crawlers, deduplicated to each site's top-ranked domain."""
    suffix_rules = read_suffix_rules(spark, data_dir)
    ranking = load_vote(spark, data_dir, days, rules).ranking
    top_lists = truncate_ranking(
        categories.select_top_per_site(ranking, suffix_rules), rules
    )
    write_top_lists(
        top_lists,
        f"{resolve_output_folder(spark, out_dir)}/one_name_per_site_list",
        days=days,
    )
    return top_lists


def consensus_top_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish a consensus of the vote's top list and peer lists to offset each source's bias."""
    peer_lists = comparisons.normalize_peer_lists(
        read_table(spark, data_dir, "peer_lists", days)
    )
    own_lists = comparisons.normalize_lists(
        load_vote(spark, data_dir, days, rules).top_list
    )
    top_lists = truncate_ranking(
        comparisons.build_consensus_ranking(own_lists, peer_lists), rules
    )
    write_top_lists(
        top_lists,
        f"{resolve_output_folder(spark, out_dir)}/consensus_top_list",
        days=days,
    )
    return top_lists


def sld_ranking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Rank second-level domains (SLDs) instead of FQDNs and publish the daily top lists."""
    access = read_access(spark, data_dir, days, rules)
    vote = electorates.build_sld_vote(
        access, read_slots(spark, data_dir, days, rules), rules
    )
    write_top_lists(
        vote.top_list, f"{resolve_output_folder(spark, out_dir)}/sld_ranking", days=days
    )
    return vote.ranking.withColumnRenamed("domain", "sld")


def rolling_week_ranking(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
    window_days: int = 7,
) -> DataFrame:
    """Rank domains by their rolling score sum over `window_days` for a more stable list."""
    input_days = with_lookback_days(spark, data_dir, days, window_days - 1)
    vote = load_vote(spark, data_dir, input_days, rules)
    return recounts.rank_over_window(vote.scores, window_days, days, vote.buckets)


def area_rankings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Rank domains per client area and write the rankings partitioned by day and area."""
    ip_blocks = read_table(spark, data_dir, "ip_blocks")
    rankings = recounts.rank_by_area(load_vote(spark, data_dir, days, rules), ip_blocks)
    with short_scans(spark), compact_files(spark):
        write_days(
            rankings,
            f"{resolve_output_folder(spark, out_dir)}/area_rankings",
            days,
            ["area"],
        )
    return rankings


def sampled_voter_ranking(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
    sixteenths: int = 2,
) -> DataFrame:
    """Approximate the ranking cheaply from a deterministic client sample (1/8 by default)."""
    traffic = read_traffic(spark, data_dir, days, rules)
    return Vote.on(electorates.sample_clients(traffic, sixteenths), rules).ranking


def purchase_vote_ranking(
    spark: SparkSession, data_dir: str, rules: VoteRules = DEFAULT_RULES
) -> DataFrame:
    """Rank parts from purchase data with nations as voters, yielding a few very long ballots."""
    tables = read_tables(spark, data_dir, "lineitem", "orders", "customer", "part")
    ranking = electorates.build_purchase_vote(*tables, rules).ranking
    return ranking.select(F.col("domain").alias("partkey"), "score", "rank")

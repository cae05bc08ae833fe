"""Input readers shared by the batch jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepoll.operators.request_log import usable_requests
from namepoll.operators.suffixes import SuffixRules
from namepoll.operators.traffic import (
    Traffic,
    filter_valid_access,
    counted_slots,
    eligible_names,
)
from namepoll.operators.vote import Vote
from namepoll.plans.summaries import VoteSummaries
from namepoll.rules import DEFAULT_RULES, VoteRules
from namepoll.sources.days import Days, filter_days
from namepoll.sources.releases import ReleaseStore
from namepoll.sources.schemas import TRAFFIC_TABLES
from namepoll.sources.tables import find_table, read_table, read_tables, list_table_days


def read_eligible(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Read the domains eligible for each day's vote."""
    return eligible_names(
        read_table(spark, data_dir, "daily_trends", days, rules), rules
    )


def read_access(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Read the valid rows of `daily_access`."""
    return filter_valid_access(
        read_table(spark, data_dir, "daily_access", days, rules), rules
    )


def read_slots(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Read the valid rows of `interval_access`."""
    return counted_slots(
        read_table(spark, data_dir, "interval_access", days, rules), rules
    )


def read_traffic(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> Traffic:
    """Read and filter the three traffic tables needed for a vote."""
    tables = read_tables(spark, data_dir, *TRAFFIC_TABLES, days=days, rules=rules)
    return Traffic.from_tables(*tables, rules)


def load_vote(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
    ballots_each: int = 1,
) -> Vote:
    """Load the vote for `days`, reusing the summaries in `data_dir` if they are up to date."""
    stored_vote = VoteSummaries(spark, data_dir, data_dir, rules).stored_vote(days)
    return stored_vote or Vote.on(
        read_traffic(spark, data_dir, days, rules), rules, (), ballots_each
    )


def read_requests(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Read valid requests from the raw log whose event date is in `days`."""
    requests = usable_requests(read_table(spark, data_dir, "dns_requests"))
    if days:
        # Unlike a list of days, a range predicate is pushed down as a filter on the request time.
        requests = requests.filter(F.col("pdate").between(min(days), max(days)))
    return filter_days(requests, days)


def read_archive(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Read release lines published in `data_dir`, falling back to `ranking_archive` for other days."""
    releases = ReleaseStore(spark, data_dir)
    published_days = releases.days()
    lines = releases.lines(days=days)
    if published_days and not find_table(spark, data_dir, "ranking_archive"):
        return lines
    archived = read_table(spark, data_dir, "ranking_archive", days)
    return (
        archived.filter(~F.col("pdate").isin(published_days)).union(lines)
        if published_days
        else archived
    )


def list_archive_days(spark: SparkSession, data_dir: str) -> list[date]:
    """Return the sorted days available to `read_archive`, without reading the release contents."""
    published_days = ReleaseStore(spark, data_dir).days()
    if published_days and not find_table(spark, data_dir, "ranking_archive"):
        return published_days
    return sorted(
        {*published_days, *list_table_days(spark, data_dir, "ranking_archive")}
    )


def read_suffix_rules(spark: SparkSession, data_dir: str) -> SuffixRules:
    """Read the public suffix rules."""
    return SuffixRules(read_table(spark, data_dir, "suffix_rules"))


def with_lookback_days(
    spark: SparkSession, data_dir: str, days: Days, lookback: int
) -> Days:
    """Extend `days` with the `lookback` days before each one, keeping only days with traffic."""
    if days is None:
        return None
    available_days = list_table_days(spark, data_dir, "daily_trends")
    return [
        day
        for day in available_days
        if any(0 <= (target_day - day).days <= lookback for target_day in days)
    ]

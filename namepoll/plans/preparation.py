"""Jobs that build the traffic tables from a raw request log.

The tables are partitioned by day, so `out_dir` can serve as the `data_dir` of other jobs.
An existing partition is overwritten only if it is listed in `days`, because a later log may contain
only late-arriving requests for that day. Use `late_traffic` to merge those.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepoll.operators import request_log
from namepoll.operators.traffic import Traffic
from namepoll.operators.vote import Vote
from namepoll.plans.inputs import read_requests, read_suffix_rules
from namepoll.rules import DEFAULT_RULES, VoteRules
from namepoll.session import run_concurrently
from namepoll.sources.days import (
    Days,
    collect_distinct_days,
    append_to_partitions,
    read_days,
    list_stored_days,
)
from namepoll.sources.releases import TOP_LIST, ReleaseStore
from namepoll.sources.schemas import SCHEMAS, TRAFFIC_TABLES
from namepoll.sources.scratch import resolve_output_folder
from namepoll.sources.tables import (
    materialize_traffic_partitions,
    read_table,
    read_traffic_partitions,
)


def request_log_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid requests partitioned by day and quarantine invalid ones with a reason.

    Rows are appended under `verdict=accepted` and `verdict=rejected`, skipping request IDs that are
    already stored. Returns the ID, raw query name and reason of every request rejected so far.
    """
    root = f"{resolve_output_folder(spark, out_dir)}/validated_requests"
    validated = request_log.validate_requests(
        read_table(spark, data_dir, "dns_requests")
    )
    schema = validated.drop("verdict").schema
    accepted_path = f"{root}/verdict=accepted"
    rejected_path = f"{root}/verdict=rejected"
    if list_stored_days(spark, accepted_path) or list_stored_days(spark, rejected_path):
        days = collect_distinct_days(validated)
        stored_accepted, stored_rejected = (
            read_days(spark, path, schema, days)
            for path in (accepted_path, rejected_path)
        )
        validated = validated.join(
            stored_accepted.union(stored_rejected), "request_id", "left_anti"
        )
    append_to_partitions(validated, root, ["verdict", "pdate"])
    return read_days(spark, rejected_path, schema).select(
        "request_id", "qname", "reason"
    )


def access_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days: Days = None
) -> DataFrame:
    """Aggregate the log into `daily_access`: request counts per domain and client, with the SLD."""
    roll_up = partial(
        request_log.roll_up_access, suffixes=read_suffix_rules(spark, data_dir)
    )
    return _prepare_traffic_table(
        spark,
        data_dir,
        f"{resolve_output_folder(spark, out_dir)}/daily_access",
        days,
        roll_up,
    )


def interval_slots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days: Days = None
) -> DataFrame:
    """Aggregate the log into `interval_access`: client-domain pairs per ten-minute slot."""
    root = f"{resolve_output_folder(spark, out_dir)}/interval_access"
    return _prepare_traffic_table(
        spark, data_dir, root, days, request_log.roll_up_slots
    )


def trends_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days: Days = None
) -> DataFrame:
    """Aggregate the log into `daily_trends`: request and distinct client counts per domain."""

    def roll_up(requests: DataFrame) -> DataFrame:
        return request_log.roll_up_trends(request_log.count_requests(requests))

    return _prepare_traffic_table(
        spark,
        data_dir,
        f"{resolve_output_folder(spark, out_dir)}/daily_trends",
        days,
        roll_up,
    )


def ranking_from_request_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the three traffic tables from the raw log, then publish the daily top lists.

    If `days` is None, only the log's unreleased days are published and returned.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    rollup_jobs = (trends_rollup, access_rollup, interval_slots)
    run_concurrently(
        spark, *(partial(job, spark, data_dir, out_dir, days) for job in rollup_jobs)
    )
    releases = ReleaseStore(spark, out_dir)
    pending_days = _days_to_prepare(spark, data_dir, releases.days(TOP_LIST), days)
    tables = (
        read_traffic_partitions(spark, f"{out_dir}/{name}", SCHEMAS[name], pending_days)
        for name in TRAFFIC_TABLES
    )
    vote = Vote.on(Traffic.from_tables(*tables, rules), rules)
    releases.publish(vote.ranking, rules.list_length, pending_days)
    return vote.top_list


def _days_to_prepare(
    spark: SparkSession, data_dir: str, done: list[date], days: Days
) -> Days:
    """Return `days` if given, otherwise the log's days not in `done` (None means all days)."""
    if days is not None or not done:
        return days
    return collect_distinct_days(
        read_requests(spark, data_dir).filter(~F.col("pdate").isin(done))
    )


def _prepare_traffic_table(
    spark: SparkSession,
    data_dir: str,
    root: str,
    days: Days,
    roll_up: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    days = _days_to_prepare(spark, data_dir, list_stored_days(spark, root), days)
    return materialize_traffic_partitions(
        roll_up(read_requests(spark, data_dir, days)), root, days
    )

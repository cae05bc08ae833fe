"""Process late-arriving requests for days that were already prepared or released."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepoll.operators import late_requests
from namepoll.operators.request_log import roll_up_access, roll_up_slots
from namepoll.operators.traffic import DOMAIN_KEY, Traffic
from namepoll.operators.vote import Vote
from namepoll.plans.inputs import load_vote, read_requests, read_suffix_rules
from namepoll.rules import DEFAULT_RULES, VoteRules
from namepoll.session import run_concurrently
from namepoll.sources.days import collect_distinct_days, filter_days
from namepoll.sources.deliveries import RequestLedger
from namepoll.sources.journal import compute_fingerprint
from namepoll.sources.releases import TOP_LIST, ReleaseStore
from namepoll.sources.schemas import TRAFFIC_TABLES
from namepoll.sources.scratch import resolve_output_folder
from namepoll.sources.tables import read_table, read_tables, list_table_days
from namepoll.sources.upserts import StoredTable


def late_requests_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge logged requests for already prepared days into a persisted access table.

    Each day is initialized from `daily_access`. Only partitions with late requests are rewritten,
    and redelivered requests are deduplicated. `added_cnt` is the late-arriving part of each count.
    """
    table_path = f"{resolve_output_folder(spark, out_dir)}/merged_access"
    prepared_days = list_table_days(spark, data_dir, "daily_access")
    requests = read_requests(spark, data_dir, prepared_days)
    suffix_rules = read_suffix_rules(spark, data_dir)
    table = StoredTable(spark, table_path, late_requests.MERGED_ACCESS_SCHEMA)
    table.finish_pending()
    if new_days := sorted(set(prepared_days) - set(table.days())):
        initial_access = late_requests.aggregate_access_by_key(
            read_table(spark, data_dir, "daily_access", new_days)
        )
        table.apply(
            f"days-{compute_fingerprint(new_days)}", lambda _: initial_access, new_days
        )

    batch_label = late_requests.compute_batch_label(requests)
    if not table.has_applied(batch_label):
        ledger = RequestLedger(spark, f"{table_path}/ledger")
        new_requests = ledger.admit(
            batch_label, requests, completed=table.applied_labels()
        )
        late_access = roll_up_access(new_requests, suffix_rules)
        table.apply(
            batch_label,
            lambda df: late_requests.merge_late_requests(df, late_access),
            collect_distinct_days(new_requests),
        )
    return table.read()


def late_day_rerelease(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Recompute and republish the lists for days with late-arriving requests in the log.

    Unreleased days are first published from the prepared tables; all other days are left unchanged.
    Returns the new rankings, with each domain's `old_rank` from before the late requests.
    """
    releases = ReleaseStore(spark, resolve_output_folder(spark, out_dir))
    prepared_days = list_table_days(spark, data_dir, "daily_access")
    unreleased_days = sorted(set(prepared_days) - set(releases.days(TOP_LIST)))
    requests = read_requests(spark, data_dir, prepared_days)
    suffix_rules = read_suffix_rules(spark, data_dir)
    affected_days = collect_distinct_days(requests)

    def rank_and_publish_baseline() -> DataFrame:
        ranking = load_vote(
            spark, data_dir, sorted({*unreleased_days, *affected_days}), rules
        ).ranking
        unreleased_ranking = filter_days(ranking, unreleased_days)
        releases.publish(
            unreleased_ranking,
            rules.list_length,
            collect_distinct_days(unreleased_ranking),
        )
        return ranking

    def rank_with_late_requests() -> DataFrame:
        trends, access, slots = read_tables(
            spark, data_dir, *TRAFFIC_TABLES, days=affected_days, rules=rules
        )
        access = access.union(
            roll_up_access(requests, suffix_rules).select(*access.columns)
        )
        slots = slots.union(roll_up_slots(requests).select(*slots.columns))
        return Vote.on(Traffic.from_tables(trends, access, slots, rules), rules).ranking

    old_ranking, new_ranking = run_concurrently(
        spark, rank_and_publish_baseline, rank_with_late_requests
    )
    releases.publish(new_ranking, rules.list_length, affected_days)
    old_ranks = filter_days(old_ranking, affected_days).select(
        *DOMAIN_KEY, F.col("rank").alias("old_rank")
    )
    return new_ranking.join(old_ranks, DOMAIN_KEY, "left")

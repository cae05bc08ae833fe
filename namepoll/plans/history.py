"""Jobs that process historical releases and compare rankings with other publishers' lists."""

from pyspark.sql import DataFrame, SparkSession

from namepoll.operators import archive, comparisons, history
from namepoll.operators.vote import truncate_ranking
from namepoll.plans.inputs import list_archive_days, load_vote, read_archive
from namepoll.rules import DEFAULT_RULES, VoteRules
from namepoll.session import run_concurrently
from namepoll.sources.days import Days, materialize_days, write_days
from namepoll.sources.scratch import resolve_output_folder, store, store_all
from namepoll.sources.tables import read_table
from namepoll.sources.text import write_top_lists
from namepoll.sources.upserts import StoredTable


def ranking_archive_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Parse archived text into typed rows and top lists, and quarantine invalid lines."""
    out_dir = resolve_output_folder(spark, out_dir)
    parsed = _parse_archive(spark, data_dir, days)
    rankings, _ = run_concurrently(
        spark,
        lambda: materialize_days(
            archive.get_listed_names(parsed), f"{out_dir}/archived_rankings", days
        ),
        lambda: write_days(
            archive.get_invalid_lines(parsed), f"{out_dir}/invalid_lines", days
        ),
    )
    write_top_lists(
        truncate_ranking(rankings, rules), f"{out_dir}/top_lists", days=days
    )
    return rankings


def release_integrity_audit(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Verify that each archived release is complete and correctly ordered."""
    return archive.check_releases(_parse_archive(spark, data_dir, days))


def list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure churn in each top-N segment between consecutive releases."""
    return comparisons.compute_churn(store(_read_releases(spark, data_dir)))


def release_deltas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish deltas between consecutive releases so subscribers can update incrementally."""
    changes = comparisons.compute_rank_changes(store(_read_releases(spark, data_dir)))
    return materialize_days(
        changes, f"{resolve_output_folder(spark, out_dir)}/release_deltas"
    )


def day_to_day_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall's tau between the full rankings of consecutive releases."""
    return comparisons.compute_rank_correlation(store(_read_releases(spark, data_dir)))


def rank_history_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days: Days = None
) -> DataFrame:
    """Upsert unprocessed releases into the per-domain rank history table."""
    table_path = f"{resolve_output_folder(spark, out_dir)}/rank_history"
    table = StoredTable(spark, table_path, history.HISTORY_SCHEMA)
    table.finish_pending()
    for day in list_archive_days(spark, data_dir):
        if (days is None or day in days) and not table.has_applied(day.isoformat()):
            parsed = _parse_archive(spark, data_dir, [day])
            # Leave a release with no valid lines unapplied so a corrected one can be loaded later.
            if not parsed.filter("reason is null").isEmpty():
                updates = history.release_to_history(archive.get_listed_names(parsed))
                table.upsert(day.isoformat(), updates, history.merge_histories)
    return table.read()


def rank_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's typical rank, rank volatility and longest streak on the list."""
    return history.compute_rank_volatility(store(_read_releases(spark, data_dir)))


def rank_tier_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse releases into date ranges spent in one popularity tier, for point-in-time lookups."""
    return history.compute_tier_periods(store(_read_releases(spark, data_dir)))


def weekend_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains with weekly seasonality; `weekend_gain` above 1 means a better weekend rank."""
    return history.compute_weekend_shift(_read_releases(spark, data_dir))


def peer_list_stability(
    spark: SparkSession, data_dir: str, rules: VoteRules = DEFAULT_RULES
) -> DataFrame:
    """Compare the day-to-day stability of the vote ranking with that of other publishers' lists."""
    return comparisons.compute_stability(
        *_read_own_and_peer_lists(spark, data_dir, None, rules)
    )


def peer_list_agreement(
    spark: SparkSession,
    data_dir: str,
    days: Days = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Measure the vote ranking's domain overlap and rank agreement with other publishers' lists."""
    return comparisons.compute_peer_agreement(
        *_read_own_and_peer_lists(spark, data_dir, days, rules)
    )


def _parse_archive(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    return archive.parse_lines(read_archive(spark, data_dir, days))


def _read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.get_listed_names(_parse_archive(spark, data_dir))


def _read_own_and_peer_lists(
    spark: SparkSession, data_dir: str, days: Days, rules: VoteRules
) -> list[DataFrame]:
    peer_lists = comparisons.normalize_peer_lists(
        read_table(spark, data_dir, "peer_lists", days)
    )
    own_lists = comparisons.normalize_lists(
        load_vote(spark, data_dir, days, rules).ranking
    )
    return store_all(own_lists, peer_lists)

"""Daily release pipeline that reads one day's traffic partitions and publishes the top list."""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepoll.operators import preferences, traffic, vote, weights
from namepoll.rules import DEFAULT_RULES, VoteRules
from namepoll.session import run_concurrently
from namepoll.sources import tables, text
from namepoll.sources.days import empty_dataframe
from namepoll.sources.journal import RunJournal
from namepoll.sources.releases import TOP_LIST, ReleaseStore
from namepoll.sources.schemas import TRAFFIC_TABLES
from namepoll.sources.scratch import resolve_output_folder, store

_LOG = logging.getLogger(__name__)

_STAGES_FROM_PAIRS = ("max_requests", "preferences", "request_stats")


def parse_release_date(year: int | str, month: int | str, day: int | str) -> date:
    """Parse a year, month and day into a date, raising `ValueError` if it is invalid."""
    try:
        return date(int(str(year)), int(str(month)), int(str(day)))
    except (ValueError, OverflowError) as error:
        raise ValueError(
            f"year {year!r}, month {month!r} and day {day!r} form no date"
        ) from error


class DailyRelease:
    """A resumable release run for one day. Each stage is written to `out_dir/STAGE/YYYY-MM-DD`.

    A stage is complete once it is recorded in `out_dir/_runs`. If the day's previous run did not
    finish and used the same inputs and rules, this run resumes it: completed stages are reused and
    any other output is overwritten without being read. Otherwise all outputs are overwritten.

    The full ranking and top list are published to the `ReleaseStore` at `out_dir`.

    Args:
        inputs: Paths to `daily_trends`, `daily_access` and `interval_access`. For an unpartitioned
            table, the day's rows are first staged as day partitions in `out_dir/inputs`.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: Mapping[str, str],
        out_dir: str,
        day: date,
        rules: VoteRules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.inputs = inputs
        self.out_dir = out_dir
        self.day = day
        self.rules = rules
        self.releases = ReleaseStore(spark, out_dir)
        versions = [
            tables.get_partition_version(spark, inputs[name], day)
            for name in TRAFFIC_TABLES
        ]
        self.journal = RunJournal(
            spark, self.folder("_runs"), premises=[rules, *versions]
        )

    def run(self) -> DataFrame:
        """Run the pending stages and return the published top list."""
        client_preferences, client_weights = self.store_preferences_and_weights()
        ballots = self._parquet_stage(
            "ballots", lambda: self.cast_ballots(client_preferences, client_weights)
        )
        self.journal.once("drafts", lambda: self._write_drafts(ballots))
        self.releases.move_into_place(self.journal.folder)
        self.journal.finish()
        _LOG.info("published the top list of %s in %s", self.day, self.folder(TOP_LIST))
        return self.read_list(TOP_LIST)

    def folder(self, stage: str) -> str:
        """Return a stage's output path for the release day."""
        return f"{self.out_dir}/{stage}/{self.day.isoformat()}"

    def read_list(self, stage: str) -> DataFrame:
        """Read the published `full_ranking` or `top_list` with columns `domain, score, rank`."""
        return self.releases.read(stage, [self.day]).drop("pdate")

    def store_preferences_and_weights(self) -> list[DataFrame]:
        """Write and return preferences and weights, sharing one shuffle by client-domain pair."""
        daily_trends, daily_access, interval_access = run_concurrently(
            self.spark, *(partial(self._read_input, name) for name in TRAFFIC_TABLES)
        )
        access = traffic.filter_valid_access(daily_access, self.rules)
        eligible_domains = traffic.eligible_names(daily_trends, self.rules)
        pairs, sld_diversity, _ = run_concurrently(
            self.spark,
            lambda: self._sum_up_pairs(
                access, traffic.counted_slots(interval_access, self.rules)
            ),
            lambda: self._parquet_stage(
                "sld_diversity", lambda: weights.sld_diversity(access)
            ),
            lambda: self._store_eligible(eligible_domains),
        )
        return run_concurrently(
            self.spark,
            lambda: self._store_preferences(pairs, eligible_domains),
            lambda: self._store_weights(pairs, sld_diversity),
        )

    def cast_ballots(
        self, client_preferences: DataFrame, client_weights: DataFrame
    ) -> DataFrame:
        """Build the `ballots` stage output from the stored preferences and weights."""
        return vote.build_ballot_report(
            vote.cast_ballots(client_preferences, client_weights), self.rules
        )

    def _read_input(self, name: str) -> DataFrame:
        schema = tables.get_required_schema(name, self.rules)
        df = tables.read_path(self.spark, self.inputs[name], schema, [self.day])
        if not tables.is_flat_layout(self.spark, self.inputs[name]):
            return df
        root = f"{self.out_dir}/inputs/{name}"
        self.journal.once(
            name, lambda: tables.write_traffic_partitions(df, root, [self.day])
        )
        return tables.read_traffic_partitions(self.spark, root, schema, [self.day])

    def _sum_up_pairs(self, access: DataFrame, slots: DataFrame) -> DataFrame:
        """Aggregate client-domain pairs, materializing them only if a pending stage needs them."""
        pairs = traffic.get_pairs_with_requests(access, slots)
        return (
            pairs
            if all(map(self.journal.is_complete, _STAGES_FROM_PAIRS))
            else store(pairs)
        )

    def _store_eligible(self, eligible_domains: DataFrame) -> None:
        writer = (
            text.to_lines(eligible_domains, text.ELIGIBLE_FIELDS)
            .drop("pdate")
            .write.mode("overwrite")
        )
        self.journal.once(
            "eligible_names", partial(writer.text, self.folder("eligible_names"))
        )

    def _store_preferences(
        self, pairs: DataFrame, eligible_domains: DataFrame
    ) -> DataFrame:
        domain_maxima = pairs.groupBy(*traffic.DOMAIN_KEY).agg(
            F.max("req").alias("req")
        )
        domain_maxima = traffic.filter_eligible(domain_maxima, eligible_domains)
        max_requests = self._parquet_stage(
            "max_requests", lambda: preferences.compute_max_requests(domain_maxima)
        )
        scored_pairs = preferences.score_preferences(
            traffic.filter_eligible(pairs, eligible_domains), max_requests
        )
        return self._parquet_stage(
            "preferences", lambda: scored_pairs[preferences.PREFERENCE_COLUMNS]
        )

    def _store_weights(self, pairs: DataFrame, sld_diversity: DataFrame) -> DataFrame:
        request_stats = self._parquet_stage(
            "request_stats", lambda: weights.request_stats(pairs)
        )
        return self._parquet_stage(
            "weights",
            lambda: weights.compute_weights_from_stats(request_stats, sld_diversity),
        )

    def _write_drafts(self, ballots: DataFrame) -> None:
        ranking = vote.rank_by_score(vote.tally_ballots(ballots, self.rules))
        self.releases.draft(
            ranking, self.rules.list_length, [self.day], self.journal.folder
        )

    def _parquet_stage(
        self, stage: str, build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        if self.journal.is_complete(stage):
            _LOG.info("reusing %s of %s", stage, self.day)
            return self.spark.read.parquet(self.folder(stage))
        df = build_df()
        df.write.mode("overwrite").parquet(self.folder(stage))
        self.journal.record(stage)
        return self.spark.read.schema(df.schema).parquet(self.folder(stage))


def open_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    day: date,
    rules: VoteRules = DEFAULT_RULES,
) -> DailyRelease:
    """Create or resume a day's release using the three traffic tables in `data_dir`."""
    inputs = {
        name: tables.require_table(spark, data_dir, name) for name in TRAFFIC_TABLES
    }
    return DailyRelease(spark, inputs, out_dir, day, rules)


def release_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    year: int | str,
    month: int | str,
    day: int | str,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the release for the given day and return the published top list."""
    return open_release(
        spark, data_dir, out_dir, parse_release_date(year, month, day), rules
    ).run()


def daily_top_list_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Release the latest day: write every stage and publish the full ranking and top list."""
    latest_day = max(
        tables.list_table_days(spark, data_dir, "daily_trends"), default=None
    )
    if latest_day is None:
        _LOG.warning("%s has no day to release", data_dir)
        return empty_dataframe(spark, text.RANKING_FIELDS)
    out_dir = resolve_output_folder(spark, out_dir)
    return release_day(
        spark,
        data_dir,
        out_dir,
        latest_day.year,
        latest_day.month,
        latest_day.day,
        rules,
    )

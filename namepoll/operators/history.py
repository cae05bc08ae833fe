"""Track domain rank history across a series of releases.

`rankings` always has one row per release date and domain: `pdate, domain, rank`. A domain's row
count is therefore bounded by the number of releases, so windows partitioned by domain are safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namepoll.sources.schemas import BIGINT, DATE, DOUBLE, INT, TEXT, columns
from namepoll.sources.scratch import store

HISTORY_SCHEMA = columns(
    domain=TEXT,
    first_date=DATE,
    last_date=DATE,
    days_listed=INT,
    last_rank=BIGINT,
    last_score=DOUBLE,
    best_rank=BIGINT,
    best_date=DATE,
)

_SATURDAY = 5


def build_release_calendar(rankings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each release date with its sequence number `release`, `prev_date` and `next_date`."""
    release_dates = rankings.groupBy(*by).agg(
        F.sort_array(F.collect_set("pdate")).alias("days")
    )
    numbered = release_dates.select("*", F.posexplode("days").alias("release", "pdate"))
    adjacent_dates = {
        "prev_date": F.get("days", F.col("release") - 1),
        "next_date": F.get("days", F.col("release") + 1),
    }
    return store(numbered.withColumns(adjacent_dates).drop("days"))


def release_to_history(release: DataFrame) -> DataFrame:
    """Convert a release to a single-day history record for each domain."""
    return release.select(
        "domain",
        F.col("pdate").alias("first_date"),
        F.col("pdate").alias("last_date"),
        F.lit(1).alias("days_listed"),
        F.col("rank").alias("last_rank"),
        F.col("score").alias("last_score"),
        F.col("rank").alias("best_rank"),
        F.col("pdate").alias("best_date"),
    )


def merge_histories(histories: DataFrame) -> DataFrame:
    """Merge histories of disjoint dates into one record per domain, regardless of input order."""
    return histories.groupBy("domain").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("days_listed").cast("int").alias("days_listed"),
        F.max_by("last_rank", "last_date").alias("last_rank"),
        F.max_by("last_score", "last_date").alias("last_score"),
        F.min("best_rank").alias("best_rank"),
        F.min(F.struct("best_rank", "best_date"))["best_date"].alias("best_date"),
    )


def compute_rank_volatility(rankings: DataFrame) -> DataFrame:
    """Compute each domain's median rank, rank variability and longest consecutive release streak."""
    rank_history = rankings.join(build_release_calendar(rankings), "pdate").withColumn(
        "run", _run_id("domain")
    )
    run_window = Window.partitionBy("domain", "run").orderBy("release")
    run_metrics = {
        "move": F.abs(F.col("rank") - F.lag("rank").over(run_window)),
        "streak": F.row_number().over(run_window),
    }
    grouped = rank_history.withColumns(run_metrics).groupBy("domain")
    return grouped.agg(
        F.count("*").cast("int").alias("days_listed"),
        F.median("rank").alias("median_rank"),
        F.stddev_pop("rank").alias("rank_stddev"),
        F.avg("move").alias("mean_move"),
        F.max("streak").alias("longest_streak"),
    )


def compute_tier_periods(rankings: DataFrame) -> DataFrame:
    """Return the contiguous periods each domain spent in one tier (top 10, 100, 1000, etc.)."""
    tier_exponent = F.length((F.col("rank") - 1).cast("string"))
    tier = F.concat(F.lit("1"), F.repeat(F.lit("0"), tier_exponent)).cast("bigint")
    rank_history = rankings.join(build_release_calendar(rankings), "pdate").withColumn(
        "tier", tier
    )
    runs = rank_history.withColumn("run", _run_id("domain", "tier")).groupBy(
        "domain", "tier", "run"
    )
    periods = runs.agg(
        F.min("pdate").alias("valid_from"),
        F.max_by("next_date", "pdate").alias("valid_to"),
        F.count("*").cast("int").alias("release_cnt"),
    )
    return periods.select("domain", "valid_from", "valid_to", "tier", "release_cnt")


def compute_weekend_shift(rankings: DataFrame) -> DataFrame:
    """Compute weekday and weekend geometric mean ranks for the domains listed on both."""
    is_weekend = F.weekday("pdate") >= _SATURDAY
    domain_stats = rankings.groupBy("domain").agg(
        F.count_if(~is_weekend).cast("int").alias("weekday_cnt"),
        F.count_if(is_weekend).cast("int").alias("weekend_cnt"),
        F.exp(F.avg(F.when(~is_weekend, F.log("rank")))).alias("weekday_rank"),
        F.exp(F.avg(F.when(is_weekend, F.log("rank")))).alias("weekend_rank"),
    )
    return domain_stats.dropna().withColumn(
        "weekend_gain", F.col("weekday_rank") / F.col("weekend_rank")
    )


def _run_id(*by: str) -> Column:
    """Return an ID for each run of consecutive releases within a group (gaps and islands)."""
    return F.col("release") - F.row_number().over(
        Window.partitionBy(*by).orderBy("release")
    )

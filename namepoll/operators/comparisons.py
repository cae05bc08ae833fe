"""Compare ranked lists across consecutive releases and across publishers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from namepoll.functions.names import ascii_lower
from namepoll.functions.scoring import UNITS_PER_POINT, exact_sum, integer_divide
from namepoll.operators.correlation import compute_kendall, compute_spearman
from namepoll.operators.history import build_release_calendar
from namepoll.operators.traffic import DOMAIN_KEY
from namepoll.operators.vote import rank_by_score

# Top-N cutoffs at which lists are compared.
DEPTHS = (10, 100, 1000, 10_000, 100_000, 1_000_000)


def join_previous_ranks(
    rankings: DataFrame, calendar: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Full outer join each release (`new_rank`) to its `prev_date` release (`old_rank`)."""
    date_pairs = calendar.dropna(subset=["prev_date"]).select(*by, "pdate", "prev_date")
    ranks = rankings.select(*by, *DOMAIN_KEY, "rank")
    new_ranks = ranks.withColumnRenamed("rank", "new_rank").join(
        date_pairs, [*by, "pdate"]
    )
    old_ranks = ranks.withColumnsRenamed({"rank": "old_rank", "pdate": "prev_date"})
    return old_ranks.join(date_pairs, [*by, "prev_date"]).join(
        new_ranks, [*by, *DOMAIN_KEY, "prev_date"], "full"
    )


def compute_rank_changes(rankings: DataFrame) -> DataFrame:
    """Return the domains that entered, left or changed rank between consecutive releases."""
    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    movement = (
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "up")
        .otherwise("down")
    )
    changed = join_previous_ranks(rankings, build_release_calendar(rankings)).filter(
        ~old_rank.eqNullSafe(new_rank)
    )
    return changed.select(*DOMAIN_KEY, old_rank, new_rank, movement.alias("movement"))


def compute_turnover(rankings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the domains that stayed in, entered and left the top N, per release and depth."""
    was_in_top_n = _is_within_depth("old_rank")
    is_in_top_n = _is_within_depth("new_rank")
    rank_pairs = join_previous_ranks(rankings, build_release_calendar(rankings, by), by)
    return _group_by_depth(rank_pairs, [*by, "pdate"]).agg(
        F.max("prev_date").alias("prev_date"),
        F.count_if(was_in_top_n & is_in_top_n).alias("kept_cnt"),
        F.count_if(~was_in_top_n & is_in_top_n).alias("entered_cnt"),
        F.count_if(was_in_top_n & ~is_in_top_n).alias("left_cnt"),
    )


def compute_churn(rankings: DataFrame) -> DataFrame:
    """Compute turnover for one release series, with the Jaccard similarity at each depth."""
    union_size = F.col("kept_cnt") + F.col("entered_cnt") + F.col("left_cnt")
    return compute_turnover(rankings).withColumn(
        "jaccard", F.try_divide("kept_cnt", union_size)
    )


def compute_rank_correlation(rankings: DataFrame) -> DataFrame:
    """Compute Kendall's tau between consecutive releases over their shared domains."""
    calendar = build_release_calendar(rankings)
    correlations = compute_kendall(
        join_previous_ranks(rankings, calendar).dropna(),
        ["pdate"],
        "old_rank",
        "new_rank",
    )
    report = (
        calendar.select("pdate", "prev_date")
        .dropna()
        .join(correlations, "pdate", "left")
    )
    return report.fillna(0, ["shared_cnt", "concordant", "discordant"])


def normalize_lists(rankings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lowercase and deduplicate the domains in each list, keeping the best rank."""
    grouped = rankings.groupBy(
        *by, "pdate", ascii_lower(F.col("domain")).alias("domain")
    )
    return grouped.agg(F.min("rank").alias("rank"))


def normalize_peer_lists(peer_lists: DataFrame) -> DataFrame:
    """Drop invalid rows from other publishers' lists and apply `normalize_lists`."""
    rankings = peer_lists.withColumnsRenamed(
        {"listed_name": "domain", "list_rank": "rank"}
    )
    valid_rows = rankings.filter(F.col("domain").isNotNull() & (F.col("rank") >= 1))
    return normalize_lists(valid_rows, ["list_name"])


def compute_stability(own_rankings: DataFrame, peer_rankings: DataFrame) -> DataFrame:
    """Compute the top-N retention rate from the previous release for our list and each peer's."""
    rankings = own_rankings.withColumn("list_name", F.lit("own")).unionByName(
        peer_rankings.withColumn("list_name", F.concat(F.lit("peer:"), "list_name"))
    )
    listed_count = F.col("kept_cnt") + F.col("entered_cnt")
    return compute_turnover(rankings, ["list_name"]).select(
        "list_name",
        "pdate",
        "depth",
        "prev_date",
        listed_count.alias("listed_cnt"),
        "kept_cnt",
        F.try_divide("kept_cnt", listed_count).alias("kept_share"),
    )


def compute_peer_agreement(
    own_rankings: DataFrame, peer_rankings: DataFrame
) -> DataFrame:
    """Compute domain overlap and Spearman's rho against our list, per peer, day and depth."""
    segment_key = ["list_name", "pdate", "depth"]
    segment_size = F.count_if(_is_within_depth("rank"))
    own_sizes = _group_by_depth(own_rankings, ["pdate"]).agg(
        segment_size.alias("own_cnt")
    )
    peer_sizes = _group_by_depth(peer_rankings, ["list_name", "pdate"]).agg(
        segment_size.alias("peer_cnt")
    )
    joined = _explode_depths(
        peer_rankings.join(
            own_rankings.withColumnRenamed("rank", "own_rank"), DOMAIN_KEY
        )
    )
    shared_domains = joined.filter(
        _is_within_depth("rank") & _is_within_depth("own_rank")
    )
    correlations = compute_spearman(
        shared_domains, segment_key, "own_rank", "rank", "domain"
    )
    report = peer_sizes.join(own_sizes, ["pdate", "depth"]).join(
        correlations, segment_key, "left"
    )
    report = report.fillna(0, ["shared_cnt"])
    return report.select(*segment_key, "own_cnt", "peer_cnt", "shared_cnt", "spearman")


def build_consensus_ranking(
    own_rankings: DataFrame, peer_rankings: DataFrame
) -> DataFrame:
    """Combine each day's lists into one ranking using the Dowdall rule: rank r scores 1/r.

    Under this rule, the top ranks carry the same weight regardless of list length.
    """
    entries = own_rankings.unionByName(peer_rankings.drop("list_name"))
    score_units = integer_divide(F.lit(UNITS_PER_POINT), F.col("rank"))
    domain_scores = entries.groupBy(*DOMAIN_KEY).agg(
        F.count("*").alias("list_cnt"),
        F.min("rank").alias("best_rank"),
        exact_sum(score_units).alias("score"),
    )
    return rank_by_score(domain_scores)


def _explode_depths(df: DataFrame) -> DataFrame:
    return df.withColumn("depth", F.explode(F.lit(list(DEPTHS))))


def _group_by_depth(df: DataFrame, by: Sequence[str]) -> GroupedData:
    return _explode_depths(df).groupBy(*by, "depth")


def _is_within_depth(rank_col: str) -> Column:
    return F.col(rank_col).isNotNull() & (F.col(rank_col) <= F.col("depth"))

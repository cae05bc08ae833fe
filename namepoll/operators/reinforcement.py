"""Iterative mutual reinforcement of domain scores and client trust."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepoll.operators.influence import compute_contributions
from namepoll.operators.skew import shard_count, with_daily_totals
from namepoll.operators.traffic import DOMAIN_KEY, move_date_last
from namepoll.operators.vote import Vote
from namepoll.session import temporary_setting
from namepoll.sources.buckets import compute_bucket_count, store_bucketed
from namepoll.sources.scratch import store, store_with_ids

_CHECKPOINT_INTERVAL = 3
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def compute_reinforced_scores(vote: Vote, num_iterations: int) -> DataFrame:
    """Compute each domain's `first_score` and final `score`, normalized to a daily maximum of 1.

    A score is the sum of points times trust. Trust starts as the client's weight and is then scaled
    by the points-weighted mean score of its domains. Both updates are linear, so normalization can
    be deferred until the scores are checkpointed.

    Votes are encoded with numeric IDs and stored twice: bucketed by client, and by domain with hot
    keys salted. Each iteration then shuffles only IDs and their sums, not the votes.
    """
    spark = vote.pairs.sparkSession
    vote = replace(
        vote, buckets=vote.buckets or compute_bucket_count(spark, vote.pairs.count())
    )
    domains, by_domain, by_voter = _index_votes(vote)
    initial = _normalize_by_max(domains, "first_score")
    scores = initial.select("name", "shards", F.col("first_score").alias("score"))
    all_shards = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    # Use one shuffle partition per bucket so the sums are co-partitioned with the votes they join.
    num_partitions = vote.buckets or spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
    with temporary_setting(spark, _SHUFFLE_PARTITIONS_SETTING, str(num_partitions)):
        for remaining in reversed(range(num_iterations - 1)):
            replicated = scores.select("name", "score", all_shards.alias("shard"))
            voter_groups = by_domain.join(
                replicated.hint("shuffle_hash"), ["name", "shard"]
            ).groupBy("voter")
            support = voter_groups.agg(F.expr("sum(points * score) as support")).hint(
                "shuffle_hash"
            )
            domain_groups = by_voter.join(support, "voter").groupBy(
                "name", "shards", "pdate"
            )
            scores = domain_groups.agg(
                F.expr("sum(points * weight_per_point * support) as score")
            )
            if remaining % _CHECKPOINT_INTERVAL == 0:
                scores = _normalize_by_max(store(scores), "score")
    return initial.join(scores.select("name", "score"), "name").select(
        *DOMAIN_KEY, "first_score", "score"
    )


def _index_votes(vote: Vote) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Assign `name` and `voter` IDs; return the domains, votes by domain and votes by voter."""
    indexed_vote = replace(vote, clients=store_with_ids(vote.clients, "voter"))
    votes = compute_contributions(indexed_vote).select(
        *DOMAIN_KEY, "voter", "points", "weight"
    )
    votes = store_bucketed(votes, move_date_last(DOMAIN_KEY), vote.buckets)
    num_shards = shard_count(votes.sparkSession, F.count("*")).alias("shards")
    domains = votes.groupBy(*DOMAIN_KEY).agg(
        num_shards, F.expr("sum(points * weight) as first_score")
    )
    domains = store_with_ids(domains, "name")

    shard = F.pmod(F.xxhash64("voter"), "shards").alias("shard")
    votes = votes.join(domains, move_date_last(DOMAIN_KEY)).select(
        "pdate", "name", "shards", "voter", "points"
    )
    by_domain = store_bucketed(
        votes.select("*", shard), ["name", "shard"], vote.buckets
    )
    by_voter = store_bucketed(by_domain.drop("shard"), ["voter"], vote.buckets)
    totals = by_voter.groupBy("voter").agg(F.sum("points").alias("total"))
    voters = totals.join(indexed_vote.weights, "voter")
    voters = voters.selectExpr("voter", "weight / total as weight_per_point")
    voters = store_bucketed(voters, ["voter"], vote.buckets)
    return domains, by_domain, by_voter.join(voters.hint("shuffle_hash"), "voter")


def _normalize_by_max(scores: DataFrame, score_col: str) -> DataFrame:
    with_max = with_daily_totals(scores, F.max(score_col).alias("best"))
    return with_max.withColumn(score_col, F.col(score_col) / F.col("best")).drop("best")

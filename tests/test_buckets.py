"""Test that bucketing the tables of large votes avoids shuffles without changing results."""

import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from namepoll.definitions import load_sql_definition
from namepoll.operators import (
    anomalies,
    attribution,
    electorates,
    influence,
    recounts,
    trials,
)
from namepoll.operators.profiles import (
    _compute_marginal_coverage,
    compute_list_coverage,
)
from namepoll.operators.reinforcement import _index_votes, compute_reinforced_scores
from namepoll.plans import lists, method
from namepoll.plans.inputs import load_vote, read_access
from namepoll.sources.buckets import BUCKET_ROWS_SETTING, store_bucketed
from namepoll.sources.schemas import TRAFFIC_TABLES
from namepoll.sources.tables import read_table
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    create_session,
)


@pytest.fixture(scope="module")
def cluster(spark):
    """Create a session with a bucket size small enough to trigger bucketing of the edge-case data."""
    row_count = sum(len(awkward.tables()[name]) for name in TRAFFIC_TABLES)
    settings = {
        BUCKET_ROWS_SETTING: str(row_count // 2),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return create_session(spark, settings)


@pytest.fixture(scope="module")
def vote(cluster, awkward_dir):
    return load_vote(cluster, awkward_dir)


def count_shuffles_by(column, df):
    return get_final_plan(df).count(f"Exchange hashpartitioning({column}#")


@pytest.mark.parametrize(("keys", "shuffles"), [(1000, 0), (1, 1)])
def test_bucketing_avoids_shuffle_unless_keys_are_skewed(spark, keys, shuffles):
    session = create_session(spark, {BUCKET_ROWS_SETTING: "200"})
    stored_df = store_bucketed(
        session.range(1000).withColumn("key", F.col("id") % keys), ["key"], 5
    )
    assert count_shuffles_by("key", stored_df.groupBy("key").count()) == shuffles
    assert stored_df.count() == 1000 and not session.catalog.listTables(
        pattern="namepoll_*"
    )


def test_building_ballots_shuffles_only_clients(vote, awkward_dir):
    assert (
        count_shuffles_by("ip", vote.ballots) == 1
        and count_shuffles_by("_lead", vote.ballots) == 0
    )
    assert assert_matches_sql(
        vote.ranking, awkward_dir, load_sql_definition("daily_full_ranking")
    )


def test_reinforcement_aggregates_indexed_votes_without_shuffle(
    spark, vote, awkward_dir
):
    _, by_name_df, by_voter_df = _index_votes(vote)
    assert "Exchange" not in get_final_plan(by_name_df.groupBy("name", "shard").count())
    assert "Exchange" not in get_final_plan(by_voter_df.groupBy("voter").count())
    unbucketed_df = compute_reinforced_scores(load_vote(spark, awkward_dir), 2)
    assert_same_rows(
        compute_reinforced_scores(vote, 2).collect(), unbucketed_df.collect()
    )


def test_score_change_attribution_avoids_hash_repartitioning(vote, awkward_dir):
    changes_df = attribution.attribute_score_changes(vote)
    assert "Exchange hashpartitioning" not in get_final_plan(changes_df)
    assert assert_matches_sql(
        changes_df, awkward_dir, load_sql_definition("score_change_attribution")
    )


def test_revote_does_not_shuffle_pairs(vote, monkeypatch):
    monkeypatch.setattr(recounts, "recount", lambda ballots, *_: ballots)
    ballots_df = recounts.revote(vote, "way", {1: F.col("nor_ad"), 2: F.col("nor_cnt")})
    assert (
        count_shuffles_by("ip", ballots_df) == 1
        and count_shuffles_by("_lead", ballots_df) == 0
    )
    assert (
        ballots_df.filter("index = 1").count()
        == 2 * vote.ballots.filter("index = 1").count()
    )


def test_anomaly_signals_are_computed_without_shuffle(cluster, vote, awkward_dir):
    vote_with_slots = replace(vote, pairs=vote.pairs.withColumn("first_slot", F.lit(0)))
    signals_df = anomalies._compute_signals(
        vote_with_slots, read_table(cluster, awkward_dir, "ip_blocks")
    )
    assert "Exchange" not in get_final_plan(signals_df.drop("rise"))


def test_concentration_shuffles_only_domain_totals(vote, awkward_dir):
    concentration_df = influence.concentration(vote)
    assert get_final_plan(concentration_df).count("Exchange") == 1
    assert assert_matches_sql(
        concentration_df, awkward_dir, load_sql_definition("vote_concentration")
    )


def test_attack_simulation_does_not_shuffle_pairs(vote, awkward_dir):
    outcomes_df = trials.simulate_attacks(
        vote, trials.AttackScenarios((15, 150), (10, 1_000_000), (0, 1000))
    )
    assert (
        count_shuffles_by("ip", outcomes_df) == 1
        and count_shuffles_by("_lead", outcomes_df) == 0
    )
    assert assert_matches_sql(
        outcomes_df, awkward_dir, load_sql_definition("forged_traffic_trials")
    )


def test_excluding_flagged_clients_preserves_pair_partitioning(
    cluster, vote, awkward_dir
):
    filtered_vote = electorates.exclude_flagged_clients(
        vote, read_table(cluster, awkward_dir, "client_reviews")
    )
    assert count_shuffles_by("ip", filtered_vote.ballots) == 1
    assert 0 < filtered_vote.pairs.count() < vote.pairs.count()


@pytest.mark.parametrize(
    "job", [method.preference_formula_comparison, method.slot_length_sweep]
)
def test_bucket_count_allows_for_four_ballots_per_client(
    spark, awkward_dir, monkeypatch, job
):
    access_row_count = read_access(spark, awkward_dir).count()
    rows_per_bucket = 3 * access_row_count // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(recounts, "revote", lambda vote, *_: vote.buckets)
    num_buckets = job(
        create_session(spark, {BUCKET_ROWS_SETTING: str(rows_per_bucket)}), awkward_dir
    )
    assert num_buckets * rows_per_bucket >= 4 * access_row_count


def test_dense_files_are_split_into_about_one_bucket_of_rows_per_task(spark, tmp_path):
    keys = np.random.default_rng(1).integers(2**31, size=40_000, dtype=np.int32)
    pq.write_table(
        pa.table({"key": keys}), tmp_path / "keys", 1000, use_dictionary=False
    )
    df = create_session(spark, {BUCKET_ROWS_SETTING: "10000"}).read.parquet(
        str(tmp_path)
    )
    stored_df = store_bucketed(
        df.withColumn("task", F.spark_partition_id()), ["key"], 4
    )
    assert (
        max(count for _, count in stored_df.groupBy("task").count().collect()) <= 11_000
    )


def test_coverage_does_not_shuffle_pairs(vote, awkward_dir):
    marginal_df = _compute_marginal_coverage(vote)
    coverage_df = compute_list_coverage(vote)
    assert (
        count_shuffles_by("domain", marginal_df) == 0
        and get_final_plan(marginal_df).count("Exchange") == 2
    )
    assert assert_matches_sql(
        coverage_df, awkward_dir, load_sql_definition("top_list_traffic_coverage")
    )


def test_rolling_week_totals_do_not_shuffle_by_domain(
    cluster, awkward_dir, monkeypatch
):
    def check_plan_and_rank(totals_df, original_rank=recounts.rank_by_score):
        assert not re.search(
            r"hashpartitioning\([^)]*domain", get_final_plan(totals_df)
        )
        return original_rank(totals_df)

    monkeypatch.setattr(recounts, "rank_by_score", check_plan_and_rank)
    ranking_df = lists.rolling_week_ranking(cluster, awkward_dir)
    assert assert_matches_sql(
        ranking_df, awkward_dir, load_sql_definition("rolling_week_ranking")
    )

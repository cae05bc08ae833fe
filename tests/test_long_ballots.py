"""Test that votes shuffle only the scoring entries of a gateway's ballot but rank all its domains."""

import pyarrow.parquet as pq
import pytest

from namepoll.operators import influence, ordering
from namepoll.plans import late_traffic, lists, method
from tests import awkward
from tests.support import assert_matches_sql_definition, get_final_plan, write_tables

NAMES, PLACES = 1500, 1000
DAY_WITH_LATE_REQUESTS = awkward.DAYS[3]


@pytest.fixture(scope="module")
def gateway_dir(tmp_path_factory):
    """Write synthetic traffic where a gateway queries every domain and a regular client queries ten."""
    tables = awkward.tables()
    domains = [f"site{i}.test" for i in range(NAMES)]
    day = DAY_WITH_LATE_REQUESTS
    pairs = [
        *((domain, "10.0.0.1") for domain in domains),
        *((domain, "10.0.0.2") for domain in domains[:10]),
    ]
    traffic = {
        "daily_trends": [(domain, 1, 20, 20, day) for domain in domains],
        "daily_access": [
            (domain, domain, ip, 1, i, day) for i, (domain, ip) in enumerate(pairs, 1)
        ],
        "interval_access": [(domain, ip, 1, day, 0) for domain, ip in pairs],
    }
    return write_tables(tmp_path_factory.mktemp("gateway"), {**tables, **traffic})


@pytest.fixture
def moved(monkeypatch):
    """Record how many long-ballot entries each vote shuffles to assign ballot positions."""
    row_counts = []
    original_number_rows = ordering.number_rows

    def number_rows_spy(rows, by, order, name):
        if name == "index":
            row_counts.append(rows.count())
        return original_number_rows(rows, by, order, name)

    monkeypatch.setattr(ordering, "number_rows", number_rows_spy)
    return row_counts


def test_slot_length_sweep_shuffles_only_scoring_entries(
    strained_spark, gateway_dir, moved
):
    rankings_df = method.slot_length_sweep(strained_spark, gateway_dir)
    assert (
        assert_matches_sql_definition(rankings_df, gateway_dir, "slot_length_sweep")
        == 4 * NAMES
    )
    assert moved == [4 * PLACES]


def test_both_rerelease_votes_shuffle_only_scoring_entries(
    strained_spark, gateway_dir, moved
):
    ranking_df = late_traffic.late_day_rerelease(strained_spark, gateway_dir)
    assert (
        assert_matches_sql_definition(ranking_df, gateway_dir, "late_day_rerelease")
        == NAMES
    )
    assert moved == [PLACES, PLACES]


def test_voting_rule_comparison_propagates_borda_rank_without_domain_shuffle(
    strained_spark, gateway_dir, moved
):
    rankings_df = method.voting_rule_comparison(strained_spark, gateway_dir)
    assert (
        assert_matches_sql_definition(
            rankings_df, gateway_dir, "voting_rule_comparison"
        )
        == 4 * NAMES
    )
    assert moved == [PLACES] and "hashpartitioning(domain" not in get_final_plan(
        rankings_df
    )


def test_interval_endpoints_are_sorted_without_domain_column(
    strained_spark, gateway_dir, moved, monkeypatch
):
    def running_sums_spy(endpoints_df, *args):
        assert "domain" not in endpoints_df.columns
        return ordering.running_sums(endpoints_df, *args)

    monkeypatch.setattr(influence, "running_sums", running_sums_spy)
    intervals_df = method.rank_confidence_intervals(strained_spark, gateway_dir)
    assert (
        assert_matches_sql_definition(
            intervals_df, gateway_dir, "rank_confidence_intervals"
        )
        == NAMES
    )
    assert moved == [PLACES]


def test_max_ballot_length_determines_shuffled_row_count(
    strained_spark, gateway_dir, moved
):
    rankings_df = method.ballot_length_sweep(
        strained_spark, gateway_dir, lengths=(10, 100)
    )
    scored_counts_df = rankings_df.filter("score > 0").groupBy("ballot_length").count()
    assert (
        dict(scored_counts_df.collect()) == {10: 20, 100: 110}
        and rankings_df.count() == 2 * NAMES
    )
    assert moved == [100] and any(".zstd." in file for file in rankings_df.inputFiles())


def test_area_rankings_shuffle_only_scoring_entries(
    strained_spark, gateway_dir, moved, tmp_path
):
    rankings_df = lists.area_rankings(strained_spark, gateway_dir, str(tmp_path))
    assert (
        assert_matches_sql_definition(rankings_df, gateway_dir, "area_rankings")
        >= NAMES
    )
    assert moved == [PLACES] and list(tmp_path.rglob("*.zstd.parquet"))


def test_consensus_does_not_store_redundant_score_column(
    strained_spark, gateway_dir, moved
):
    consensus_df = lists.consensus_top_list(strained_spark, gateway_dir)
    assert (
        assert_matches_sql_definition(consensus_df, gateway_dir, "consensus_top_list")
        >= NAMES
    )
    stored_columns = {
        name
        for file in consensus_df.inputFiles()
        for name in pq.read_schema(file).names
    }
    assert (
        moved == [PLACES]
        and "score" in stored_columns
        and "exact_score" not in stored_columns
    )

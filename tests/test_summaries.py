"""Tests that stored summaries are read instead of the traffic tables until they become stale."""

from datetime import timedelta

import pytest

from namepoll import VoteRules
from namepoll.plans.inputs import load_vote
from namepoll.plans.voting import vote_summaries
from tests import worked_day
from tests.support import (
    get_data_file_mtimes,
    collect_rounded_rows,
    collect_sorted_rows,
    write_partitioned_tables,
)
from tests.worked_day import DAY

NEXT_DAY = DAY + timedelta(1)


@pytest.fixture
def data_dir(spark, tmp_path):
    root = write_partitioned_tables(
        tmp_path, worked_day.build_traffic_tables(DAY, NEXT_DAY)
    )
    daily_stats_df = vote_summaries(spark, root, root)
    assert collect_sorted_rows(daily_stats_df) == [
        (day, 3, 6, 0, 3) for day in (DAY, NEXT_DAY)
    ]
    return root


def reads_only_summaries(vote):
    return all("/vote_summaries/" in file for file in vote.pairs.inputFiles())


def test_summaries_are_reused_when_eligibility_rules_match(spark, data_dir):
    vote = load_vote(spark, data_dir, [DAY])
    assert reads_only_summaries(vote)
    assert collect_rounded_rows(vote.ranking.drop("pdate")) == sorted(
        worked_day.EXPECTED_RANKING
    )
    assert reads_only_summaries(
        load_vote(spark, data_dir, rules=VoteRules(ballot_length=2))
    )
    assert not reads_only_summaries(
        load_vote(spark, data_dir, rules=VoteRules(min_clients=16))
    )


def test_new_traffic_invalidates_summaries_only_for_affected_day(
    spark, data_dir, tmp_path
):
    mtimes_before = get_data_file_mtimes(tmp_path / f"vote_summaries/pairs/pdate={DAY}")
    late_traffic = {
        "daily_access": [("a.x.test", "x.test", "i9", 1, 4, NEXT_DAY)],
        "interval_access": [("a.x.test", "i9", 1, NEXT_DAY, 0)],
    }
    write_partitioned_tables(tmp_path, late_traffic)
    assert not reads_only_summaries(load_vote(spark, data_dir))

    daily_stats_df = vote_summaries(spark, data_dir, data_dir)
    assert collect_sorted_rows(daily_stats_df) == [
        (DAY, 3, 6, 0, 3),
        (NEXT_DAY, 4, 7, 0, 3),
    ]
    assert (
        get_data_file_mtimes(tmp_path / f"vote_summaries/pairs/pdate={DAY}")
        == mtimes_before
    )
    assert reads_only_summaries(load_vote(spark, data_dir))

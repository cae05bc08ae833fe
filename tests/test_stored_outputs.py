"""Tests for the outputs that batch jobs write and the existing data they leave unchanged."""

from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest

from namepoll import VoteRules
from namepoll.definitions import load_sql_definition
from namepoll.plans import history, late_traffic, lists, preparation, voting
from namepoll.sources.days import day_partition_path, list_stored_days
from namepoll.sources.releases import LISTS, TOP_LIST, ReleaseStore
from namepoll.sources.tables import read_table
from namepoll.sources.text import read_lists
from namepoll.sources.upserts import StoredTable
from tests import awkward
from tests.support import (
    Stop,
    assert_matches_sql_definition,
    assert_matches_sql,
    get_data_file_mtimes,
    read_single_file_lines,
    collect_sorted_rows,
    stopping,
    write_partitioned_tables,
    write_tables,
)

LATE_DAY = awkward.DAYS[3]


def assert_one_ordered_file_per_day(spark, root):
    days = list_stored_days(spark, root)
    assert days
    for day in days:
        ranks = [
            int(line.split("\t")[2])
            for line in read_single_file_lines(day_partition_path(root, day))
        ]
        assert ranks == sorted(ranks)


def get_file_mtimes_excluding_day(root, day):
    return {
        file: mtime
        for file, mtime in get_data_file_mtimes(root).items()
        if str(day) not in file
    }


def test_every_request_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    preparation.request_log_validation(spark, awkward_dir, str(tmp_path))
    accepted = spark.read.parquet(
        f"{tmp_path}/validated_requests/verdict=accepted"
    ).collect()
    rejected = spark.read.parquet(
        f"{tmp_path}/validated_requests/verdict=rejected"
    ).collect()
    requests_by_id = {row[0]: row for row in awkward.tables()["dns_requests"]}
    assert sorted(row.request_id for row in accepted + rejected) == sorted(
        requests_by_id
    )
    assert all(row[:6] == requests_by_id[row.request_id] for row in rejected)
    assert all(row.pdate == row.received_ts.date() for row in rejected)
    assert len({row.reason for row in rejected}) == 7
    for row in accepted:
        assert (row.pdate, row.fqdn) == (
            row.ts.date(),
            row.qname.strip().lower().rstrip("."),
        )


def test_prepared_tables_are_readable_by_downstream_jobs(spark, awkward_dir, tmp_path):
    top_lists = preparation.ranking_from_request_log(spark, awkward_dir, str(tmp_path))
    assert (
        collect_sorted_rows(ReleaseStore(spark, str(tmp_path)).read(TOP_LIST))
        == collect_sorted_rows(top_lists)
        != []
    )
    for day_dir in (tmp_path / TOP_LIST).iterdir():
        ranks = [int(line.split("\t")[2]) for line in read_single_file_lines(day_dir)]
        assert ranks == sorted(ranks)
    assert collect_sorted_rows(
        voting.daily_full_ranking(spark, str(tmp_path))
    ) == collect_sorted_rows(top_lists)


def test_single_day_rollup_preserves_other_partitions(spark, awkward_dir, tmp_path):
    out_dir = write_partitioned_tables(
        tmp_path, {"daily_access": awkward.tables()["daily_access"]}
    )
    mtimes_before = get_data_file_mtimes(out_dir, "*.parquet")
    new_day = awkward.DAYS[-1] + timedelta(1)
    access_df = preparation.access_rollup(spark, awkward_dir, out_dir, [new_day])
    expected_sql = f"SELECT * FROM ({load_sql_definition('access_rollup')}) WHERE pdate = '{new_day}'"
    assert assert_matches_sql(access_df, awkward_dir, expected_sql) > 0
    assert (
        mtimes_before
        and mtimes_before.items() < get_data_file_mtimes(out_dir, "*.parquet").items()
    )


def test_archive_import_quarantines_malformed_lines_with_reason(spark, tmp_path):
    # Synthetic lines; all but the last three are intentionally malformed.
    reasons = {
        "a.test\t1.0": "wrong_field_count",
        "\t1.0\t1": "no_domain",
        "a.test\tnull\t1": "bad_score",
        "a.test\t1.0\t0": "bad_rank",
    }
    lines = [*reasons, "b.test\t2.0\t2\r", "a.test\t1.25E7\t1", "c.test\t1.0\t3"]
    data_dir = write_tables(
        tmp_path, {"ranking_archive": [(LATE_DAY, line) for line in lines]}
    )
    history.ranking_archive_import(
        spark, data_dir, data_dir, rules=VoteRules(list_length=2)
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/invalid_lines")
    assert dict(quarantine_df.select("raw_line", "reason").collect()) == reasons
    assert read_single_file_lines(tmp_path / "top_lists") == [
        "a.test\t1.25E7\t1",
        "b.test\t2.0\t2",
    ]


@pytest.mark.parametrize("job", [lists.custom_ranking, lists.sld_ranking])
def test_lists_are_truncated_and_published_in_rank_order(
    spark, awkward_dir, tmp_path, job
):
    result = job(spark, awkward_dir, str(tmp_path), rules=VoteRules(list_length=4))
    root = f"{tmp_path}/{job.__name__}"
    assert_one_ordered_file_per_day(spark, root)
    assert collect_sorted_rows(read_lists(spark, root)) == collect_sorted_rows(
        result.filter("rank <= 4").drop("full_rank")
    )


def test_area_rankings_are_partitioned_by_day_and_area_after_rerun(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        rankings_df = lists.area_rankings(spark, awkward_dir, str(tmp_path), [LATE_DAY])
    south_df = spark.read.parquet(
        f"{tmp_path}/area_rankings/pdate={LATE_DAY}/area=south"
    )
    assert (
        collect_sorted_rows(south_df)
        == collect_sorted_rows(
            rankings_df.filter("area = 'south'").drop("pdate", "area")
        )
        != []
    )


def test_applying_deltas_reconstructs_each_release(spark, awkward_dir, tmp_path):
    history.release_deltas(spark, awkward_dir, str(tmp_path))
    imported_rows = history.ranking_archive_import(spark, awkward_dir).collect()
    first_day, *later_days = sorted({row.pdate for row in imported_rows})
    snapshot = {row.domain: row.rank for row in imported_rows if row.pdate == first_day}
    for day in later_days:
        deltas = spark.read.parquet(
            day_partition_path(f"{tmp_path}/release_deltas", day)
        ).collect()
        snapshot |= {row.domain: row.new_rank for row in deltas}
        snapshot = {domain: rank for domain, rank in snapshot.items() if rank}
        assert snapshot == {
            row.domain: row.rank for row in imported_rows if row.pdate == day
        }


def test_history_upsert_handles_out_of_order_releases_and_crashes(
    spark, awkward_dir, tmp_path
):
    history.rank_history_upsert(
        spark, awkward_dir, str(tmp_path), days=awkward.DAYS[:1]
    )
    with stopping(StoredTable, "upsert", at_call=3), pytest.raises(Stop):
        history.rank_history_upsert(spark, awkward_dir, str(tmp_path))
    history_df = history.rank_history_upsert(spark, awkward_dir, str(tmp_path))
    assert_matches_sql_definition(history_df, awkward_dir, "rank_history_upsert")

    mtimes_before = get_data_file_mtimes(tmp_path)
    with patch.object(history, "read_archive", wraps=history.read_archive) as read_spy:
        history.rank_history_upsert(spark, awkward_dir, str(tmp_path))
    assert get_data_file_mtimes(tmp_path) == mtimes_before
    reread_days = {f"{day}" for call in read_spy.call_args_list for day in call.args[2]}
    assert reread_days.isdisjoint(
        marker.name for marker in tmp_path.glob("rank_history/applied/*")
    )


def test_incremental_merge_counts_each_late_request_once(spark, awkward_dir, tmp_path):
    tables = awkward.tables()
    out_dir = str(tmp_path / "out")
    initial_dir = write_tables(
        tmp_path, {**tables, "dns_requests": tables["dns_requests"][::2]}
    )
    late_traffic.late_requests_merge(spark, initial_dir, out_dir)
    mtimes_before = get_file_mtimes_excluding_day(
        f"{out_dir}/merged_access/rows", LATE_DAY
    )

    merged_df = late_traffic.late_requests_merge(spark, awkward_dir, out_dir)
    assert_matches_sql_definition(merged_df, awkward_dir, "late_requests_merge")
    assert (
        get_file_mtimes_excluding_day(f"{out_dir}/merged_access/rows", LATE_DAY)
        == mtimes_before
        != {}
    )


def test_merge_includes_newly_prepared_days(spark, awkward_dir, tmp_path):
    tables = awkward.tables()
    out_dir = str(tmp_path / "out")
    initial_access = [row for row in tables["daily_access"] if row[-1] < LATE_DAY]
    initial_dir = write_tables(tmp_path, {**tables, "daily_access": initial_access})
    late_traffic.late_requests_merge(spark, initial_dir, out_dir)

    merged_df = late_traffic.late_requests_merge(spark, awkward_dir, out_dir)
    assert_matches_sql_definition(merged_df, awkward_dir, "late_requests_merge")


def test_requests_from_failed_batch_are_merged_in_next_batch(
    spark, awkward_dir, tmp_path
):
    tables = awkward.tables()
    out_dir = str(tmp_path / "out")
    initial_dir = write_tables(
        tmp_path, {**tables, "dns_requests": tables["dns_requests"][::2]}
    )
    with stopping(StoredTable, "apply", at_call=2), pytest.raises(Stop):
        late_traffic.late_requests_merge(spark, initial_dir, out_dir)

    merged_df = late_traffic.late_requests_merge(spark, awkward_dir, out_dir)
    assert_matches_sql_definition(merged_df, awkward_dir, "late_requests_merge")


def test_rerelease_overwrites_only_days_with_late_requests(
    spark, awkward_dir, tmp_path
):
    unrelated_request = (
        1,
        datetime(2030, 1, 1),
        datetime(2030, 1, 1),
        "10.0.0.1",
        "a.test",
        1,
    )
    initial_dir = write_tables(
        tmp_path, {**awkward.tables(), "dns_requests": [unrelated_request]}
    )
    releases = ReleaseStore(spark, initial_dir)
    assert late_traffic.late_day_rerelease(spark, initial_dir, initial_dir).isEmpty()
    assert releases.days() == releases.days(TOP_LIST) == awkward.DAYS
    mtimes_before = {
        kind: get_file_mtimes_excluding_day(tmp_path / kind, LATE_DAY) for kind in LISTS
    }

    rereleased_df = late_traffic.late_day_rerelease(spark, awkward_dir, initial_dir)
    assert_matches_sql_definition(rereleased_df, awkward_dir, "late_day_rerelease")
    for kind in LISTS:
        assert collect_sorted_rows(
            releases.read(kind, [LATE_DAY])
        ) == collect_sorted_rows(rereleased_df.drop("old_rank"))
        assert (
            get_file_mtimes_excluding_day(tmp_path / kind, LATE_DAY)
            == mtimes_before[kind]
            != {}
        )


def test_history_jobs_read_both_backfilled_and_archived_days(
    spark, worked_dir, tmp_path
):
    write_tables(tmp_path, {"ranking_archive": [(LATE_DAY, "a.x.test\t9.0\t1")]})
    voting.daily_full_ranking(
        spark, worked_dir, str(tmp_path), rules=VoteRules(list_length=1)
    )
    assert len(read_single_file_lines(tmp_path / TOP_LIST)) == 1
    days_listed_df = history.rank_history_upsert(spark, str(tmp_path)).select(
        "domain", "days_listed"
    )
    assert collect_sorted_rows(days_listed_df) == [
        ("a.x.test", 2),
        ("b.x.test", 1),
        ("c.y.test", 1),
    ]


@pytest.fixture
def two_logs(tmp_path):
    """Write two consecutive daily logs; the second has duplicate and late requests, valid and invalid."""

    def make_request(request_id, event_day, received_day):
        qname = "a.test" if request_id % 2 else "bad..test"
        return (
            request_id,
            datetime(2024, 3, event_day),
            datetime(2024, 3, received_day),
            "10.0.0.1",
            qname,
            1,
        )

    first_log = [make_request(request_id, 4, 4) for request_id in range(100)]
    second_log = [
        *first_log[:4],
        make_request(100, 4, 4),
        make_request(101, 4, 5),
        make_request(103, 5, 5),
    ]
    return [
        write_tables(tmp_path / name, {"dns_requests": log, "suffix_rules": []})
        for name, log in (("first", first_log), ("second", second_log))
    ]


def test_incremental_validation_adds_requests_without_duplicates(
    spark, two_logs, tmp_path
):
    for data_dir in [*two_logs, two_logs[1]]:
        rejected_df = preparation.request_log_validation(spark, data_dir, str(tmp_path))
    stored_rows = spark.read.parquet(f"{tmp_path}/validated_requests").collect()
    assert sorted(row.request_id for row in stored_rows) == [*range(102), 103]
    assert rejected_df.count() == 51


def test_rollup_recomputes_existing_partition_only_when_requested(
    spark, two_logs, tmp_path
):
    def count_requests_per_day(table):
        totals_df = (
            read_table(spark, out_dir, table).groupBy("pdate").sum("request_cnt")
        )
        return [total for _, total in collect_sorted_rows(totals_df)]

    out_dir = str(tmp_path / "out")
    rules = VoteRules(min_requests=1, min_clients=1)
    preparation.ranking_from_request_log(spark, two_logs[0], out_dir, rules=rules)
    first_day_mtimes = get_data_file_mtimes(out_dir)
    preparation.ranking_from_request_log(spark, two_logs[1], out_dir, rules=rules)
    assert first_day_mtimes.items() < get_data_file_mtimes(out_dir).items()
    assert (
        count_requests_per_day("daily_trends")
        == count_requests_per_day("daily_access")
        == [100, 1]
    )

    preparation.trends_rollup(spark, two_logs[1], out_dir, [date(2024, 3, 4)])
    assert count_requests_per_day("daily_trends") == [6, 1]

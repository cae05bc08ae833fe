"""Tests that streaming results are independent of batch boundaries, input order and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from namepoll import VoteRules
from namepoll.catalog import JOBS
from namepoll.definitions import load_sql_definition
from namepoll.plans.inputs import read_suffix_rules
from namepoll.sources.releases import ReleaseStore
from namepoll.sources.upserts import StoredTable
from namepoll.streaming import editions, monitors
from namepoll.streaming.job import read_request_stream
from namepoll.streaming.monitors import stream_eligibility_crossings
from namepoll.streaming.preparation import AccessCountJob
from namepoll.streaming.release import ContinuousRelease
from tests import awkward
from tests.support import (
    assert_matches_sql_definition,
    get_data_file_mtimes,
    read_single_file_lines,
    collect_sorted_rows,
    run_sql,
    stopping,
    write_partitioned_tables,
    write_rows,
    write_tables,
)

STREAM_JOBS = [name for name in JOBS if name.startswith("stream_")]


def deliver_in_parts(spark, job, folder):
    """Write three input batches, running the job after each and replaying the second batch."""
    tables, out_dir = awkward.tables(), folder / "out"
    lookups = {name: tables[name] for name in ("suffix_rules", "ranking_archive")}
    data_dir = write_tables(folder, lookups)
    for part in range(3):
        requests = tables["dns_requests"][part::3]
        write_rows(
            folder / f"dns_requests.parquet/{part}.parquet", "dns_requests", requests
        )
        write_partitioned_tables(
            folder, {"interval_access": tables["interval_access"][part::3]}
        )
        result = JOBS[job](spark, data_dir, str(out_dir))
        if part == 1:
            # Delete the commit file to simulate a crash between processing and committing the batch.
            for commit_file in (out_dir / job / "checkpoint/commits").glob("*1*"):
                commit_file.unlink()
    return result, out_dir / job


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    """Map each streaming job to a future holding its final result and output directory."""
    with ThreadPoolExecutor(len(STREAM_JOBS)) as pool:
        return {
            job: pool.submit(deliver_in_parts, spark, job, tmp_path_factory.mktemp(job))
            for job in STREAM_JOBS
        }


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_result_matches_sql_across_batches_restarts_and_replays(
    delivered, awkward_dir, job
):
    result, root = delivered[job].result()
    assert (root / "checkpoint/commits/2").exists()
    assert assert_matches_sql_definition(result, awkward_dir, job) > 0


@pytest.mark.parametrize(
    ("job", "folder", "too_late"),
    [
        (
            "stream_interval_slots",
            "late_requests",
            "received_ts > ts + INTERVAL 2 HOURS",
        ),
        (
            "stream_daily_release",
            "missed_deadline",
            "received_ts >= pdate + INTERVAL 26 HOURS",
        ),
    ],
)
def test_late_requests_are_quarantined_exactly_once(
    spark, delivered, awkward_dir, job, folder, too_late
):
    _, root = delivered[job].result()
    expected_sql = f"SELECT request_id FROM ({load_sql_definition('usable_requests')}) WHERE {too_late}"
    quarantine_df = spark.read.parquet(str(root / folder)).select("request_id")
    assert (
        sorted(collect_sorted_rows(quarantine_df))
        == sorted(run_sql(awkward_dir, expected_sql))
        != []
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [("stream_access_upsert", "counts"), ("stream_active_duration", "durations")],
)
def test_direct_parquet_read_has_no_duplicate_keys(spark, delivered, job, table):
    result, root = delivered[job].result()
    stored_df = spark.read.parquet(f"{root}/{table}/rows")
    common_columns = [
        column for column in result.columns if column in stored_df.columns
    ]
    assert collect_sorted_rows(stored_df.select(common_columns)) == collect_sorted_rows(
        result.select(common_columns)
    )


def test_recovers_from_crash_between_table_writes_in_a_batch(
    spark, awkward_dir, tmp_path
):
    with stopping(StoredTable, "apply"), pytest.raises(StreamingQueryException):
        stream_eligibility_crossings(spark, awkward_dir, str(tmp_path))
    result = stream_eligibility_crossings(spark, awkward_dir, str(tmp_path))
    assert_matches_sql_definition(result, awkward_dir, "stream_eligibility_crossings")


def test_running_query_ingests_new_files(spark, awkward_dir, tmp_path):
    requests = awkward.tables()["dns_requests"]
    log_dir = tmp_path / "dns_requests.parquet"
    log_dir.mkdir()
    job = AccessCountJob(spark, f"{tmp_path}/out")
    query = job.start(read_request_stream(spark, str(tmp_path)), every="1 second")
    try:
        for part, rows in enumerate([requests[:2000], [], requests[1500:]]):
            write_rows(tmp_path / "arriving", "dns_requests", rows)
            (tmp_path / "arriving").rename(log_dir / f"{part}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql_definition(job.result(), awkward_dir, "stream_access_upsert")


def test_day_is_published_when_received_time_reaches_deadline(
    spark, awkward_dir, tmp_path
):
    day = date(2024, 3, 4)
    deadline = datetime(2024, 3, 5, 2)
    noon = datetime(2024, 3, 4, 12)
    top_list_dir = f"{tmp_path}/out/top_list"
    rules = VoteRules(min_requests=1, min_clients=1)
    releases = ReleaseStore(spark, f"{tmp_path}/out")
    suffixes = read_suffix_rules(spark, awkward_dir)
    job = ContinuousRelease(spark, f"{tmp_path}/out", releases, suffixes, rules)

    def ingest_request(request_id, event_ts, received_ts, qname):
        file = tmp_path / f"dns_requests.parquet/{request_id}.parquet"
        write_rows(
            file,
            "dns_requests",
            [(request_id, event_ts, received_ts, "10.0.0.1", qname, 1)],
        )
        job.start(read_request_stream(spark, str(tmp_path)), None).awaitTermination()

    ingest_request(1, noon, deadline - timedelta(seconds=1), "early.test")
    assert releases.days() == []
    ingest_request(2, noon, deadline, "late.test")
    assert releases.days() == [day]
    assert read_single_file_lines(top_list_dir) == ["early.test\t1000.0\t1"]
    mtimes_before = get_data_file_mtimes(top_list_dir)
    ingest_request(3, deadline, deadline, "next-day.test")
    assert get_data_file_mtimes(top_list_dir) == mtimes_before


class MicroBatchFeeder:
    """Feeds synthetic requests to a monitor, one micro-batch at a time."""

    def __init__(self, spark, folder, job):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.sent = 0

    def deliver(self, *requests):
        """Write (timestamp, client IP, qname) requests, run the job and return its sorted rows."""
        rows = [
            (self.sent + i, ts, ts, ip, qname, 1)
            for i, (ts, ip, qname) in enumerate(requests)
        ]
        if rows:
            file = self.folder / f"dns_requests.parquet/{self.sent}.parquet"
            write_rows(file, "dns_requests", rows)
        self.sent += len(rows)
        stream = monitors.filter_forward_requests(
            read_request_stream(self.spark, str(self.folder))
        )
        return collect_sorted_rows(self.job.run(stream))


def test_daily_hit_rate_is_recomputed_when_effective_list_changes(spark, tmp_path):
    def write_release(day, line):
        (tmp_path / f"full_ranking/2024-03-0{day}").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"full_ranking/2024-03-0{day}/part-0").write_text(line)

    day = date(2024, 3, 5)
    request = (datetime(2024, 3, 5, 1), "10.0.0.1", "old.test")
    feeder = MicroBatchFeeder(
        spark,
        tmp_path,
        monitors.ListHitRateMonitor(spark, f"{tmp_path}/out", str(tmp_path)),
    )
    with patch.object(
        editions, "read_archive", wraps=editions.read_archive
    ) as read_spy:
        write_release(1, "never.test\t1.0\t1\n")
        write_release(2, "old.test\t1.0\t1\n")
        write_release(3, "a line damaged for this test\n")
        assert feeder.deliver(*[request] * 10) == [
            (day, 1, date(2024, 3, 2), 10, 10, 10)
        ]
        write_release(4, "new.test\t1.0\t1\n")
        assert feeder.deliver(request) == [(day, 1, date(2024, 3, 4), 11, 0, 0)]
        assert feeder.deliver(request) == [(day, 1, date(2024, 3, 4), 12, 0, 0)]
        write_release(4, "OLD.test\t1.0\t101\n")
        assert feeder.deliver() == [(day, 1, date(2024, 3, 4), 12, 12, 0)]
    assert [call.args[2][0].day for call in read_spy.call_args_list] == [3, 2, 4, 4]


def test_small_batch_merges_state_only_for_affected_domains(spark, tmp_path):
    noon = datetime(2024, 3, 4, 12)
    job = monitors.EligibilityMonitor(spark, f"{tmp_path}/out", 2)
    feeder = MicroBatchFeeder(spark, tmp_path, job)
    merge_row_counts = []
    for minute, client in ((10, "a"), (20, "b")):
        feeder.deliver(
            *((noon.replace(minute=minute), client, f"n{n}.test") for n in range(50))
        )

    def merge_spy(states):
        merge_row_counts.append(states.count())
        return job._merge(states)

    job.states.merge = merge_spy
    rows = feeder.deliver((noon, "b", "n0.test"), (noon, "a", "n1.test"))
    assert [(row[2].minute, *row[3:]) for row in rows[:3]] == [
        (10, 3, 2),
        (20, 3, 2),
        (20, 2, 2),
    ]
    assert len(rows) == 50 and 0 < max(merge_row_counts) <= 4


def test_batch_reads_only_slot_partitions_in_affected_windows(spark, tmp_path):
    midnight = datetime(2024, 3, 5)
    job = monitors.TrailingHourTopMonitor(spark, f"{tmp_path}/out")
    feeder = MicroBatchFeeder(spark, tmp_path, job)
    feeder.deliver(
        *((midnight + timedelta(minutes=10 * n), "a", "a.test") for n in range(-9, 9))
    )
    with patch.object(job, "_top", wraps=job._top) as top_spy:
        feeder.deliver((midnight, "b", "a.test"))
    files = [file for file in top_spy.call_args.args[0].inputFiles() if "pnum=" in file]
    slots = {int(file.split("pnum=")[1].split("/")[0]) for file in files}
    assert slots == {*range(139, 144), *range(6)}

"""Test reads and writes: text lists, day partitions, upserts and scratch tables."""

import shutil
from collections import Counter
from datetime import date, datetime
from itertools import product
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from namepoll.plans.audits import input_quality_audit
from namepoll.sources import days, scratch, tables, text
from namepoll.sources.deliveries import RequestLedger
from namepoll.sources.filesystem import SharedPath
from namepoll.sources.schemas import BIGINT, DATE, SCHEMAS, TEXT, SchemaError, columns
from namepoll.sources.upserts import LayeredTable, StoredTable
from tests import awkward, worked_day
from tests.support import (
    Stop,
    assert_same_rows,
    get_data_file_mtimes,
    create_dataframe,
    read_single_file_lines,
    collect_sorted_rows,
    stopping,
    write_rows,
    write_tables,
)

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
COUNTS = columns(pdate=DATE, key=TEXT, total=BIGINT)


def add_up(rows):
    return rows.groupBy("pdate", "key").agg(F.sum("total").alias("total"))


def test_domains_and_scores_round_trip_through_text(spark, tmp_path):
    tokens = [
        "\\",
        "009",
        "092",
        "\t",
        "\r",
        "\\239\\187\\191",
        "\N{BYTE ORDER MARK}",
        '"',
        " ",
    ]
    domains = [
        "\N{BYTE ORDER MARK}first",
        *awkward.NAMES,
        *map("".join, product(tokens, repeat=3)),
    ]
    rows = [
        (MONDAY, domain, 1.1 ** (400 - rank), rank)
        for rank, domain in enumerate(domains, 1)
    ]
    ranking_df = create_dataframe(
        spark, rows, "pdate date, domain string, score double, rank long"
    )
    text.write_top_lists(ranking_df, str(tmp_path))
    assert collect_sorted_rows(
        text.read_lists(spark, str(tmp_path))
    ) == collect_sorted_rows(ranking_df)


def test_each_top_list_is_one_unquoted_file_in_rank_order(strained_spark, tmp_path):
    ranking_df = strained_spark.range(1, 3001).repartition(5).toDF("rank")
    ranking_df = ranking_df.selectExpr(
        "*", """concat(' "n', -rank) as domain""", "0.5D as score"
    )
    ranking_df = ranking_df.withColumn("pdate", F.explode(F.lit([MONDAY, TUESDAY])))
    text.write_top_lists(ranking_df, str(tmp_path))
    for day in (MONDAY, TUESDAY):
        lines = read_single_file_lines(days.day_partition_path(str(tmp_path), day))
        assert lines == [f' "n-{rank}\t0.5\t{rank}' for rank in range(1, 3001)]


def test_write_days_overwrites_entire_day_partition(spark, tmp_path):
    def write_and_read(rows, selected_days):
        days.write_days(
            create_dataframe(spark, rows, COUNTS), str(tmp_path), selected_days, ["key"]
        )
        return collect_sorted_rows(days.read_days(spark, str(tmp_path), COUNTS))

    tuesday_row = (TUESDAY, "a", 3)
    write_and_read([(MONDAY, "a", 1), (MONDAY, "b", 2), tuesday_row], None)
    assert write_and_read([(MONDAY, "a", 4)], None) == [(MONDAY, "a", 4), tuesday_row]
    assert write_and_read([(MONDAY, "a", 5)], [MONDAY]) == [
        (MONDAY, "a", 5),
        tuesday_row,
    ]
    assert write_and_read([], [MONDAY]) == [tuesday_row]


def test_partitioned_traffic_matches_unpartitioned_table(spark, awkward_dir, tmp_path):
    unpartitioned_df = tables.read_table(spark, awkward_dir, "interval_access")
    tables.write_traffic_partitions(unpartitioned_df, f"{tmp_path}/interval_access")
    assert (tmp_path / "interval_access/pdate=20240229/pnum=143").is_dir()
    for selected_days in (None, awkward.DAYS[1:3], []):
        partitioned_df = tables.read_table(
            spark, str(tmp_path), "interval_access", selected_days
        )
        assert partitioned_df.dtypes == unpartitioned_df.dtypes
        assert collect_sorted_rows(partitioned_df) == collect_sorted_rows(
            days.filter_days(unpartitioned_df, selected_days)
        )
    assert tables.list_table_days(
        spark, str(tmp_path), "interval_access"
    ) == days.collect_distinct_days(unpartitioned_df)


def test_reads_unpartitioned_directory_as_table(spark, tmp_path):
    rows = worked_day.TABLES["daily_trends"]
    write_rows(tmp_path / "daily_trends/part-0.parquet", "daily_trends", rows)
    assert_same_rows(
        tables.read_table(spark, str(tmp_path), "daily_trends").collect(), rows
    )


def test_append_ignores_staging_files_from_killed_application(spark, tmp_path):
    df = create_dataframe(spark, [(MONDAY, "a", 1)], COUNTS)
    days.append_missing(df, f"{tmp_path}/elsewhere", "key")
    staging_dir = tmp_path / "table/_temporary/0/task_202403040000_0001_m_000000"
    shutil.copytree(tmp_path / "elsewhere", staging_dir)
    for _ in range(2):
        days.append_missing(df, f"{tmp_path}/table", "key")
    assert collect_sorted_rows(days.read_days(spark, f"{tmp_path}/table", COUNTS)) == [
        (MONDAY, "a", 1)
    ]


@pytest.mark.parametrize(
    ("table", "column", "kind", "message"),
    [
        ("daily_trends", "client_cnt", None, "column client_cnt is missing"),
        ("daily_access", "request_cnt", pa.string(), "column request_cnt is string"),
        ("interval_access", "pnum", pa.int64(), "column pnum is bigint"),
    ],
)
def test_schema_error_names_invalid_column(
    spark, tmp_path, table, column, kind, message
):
    data_dir = write_tables(tmp_path, worked_day.TABLES)
    valid_table = pq.read_table(tmp_path / f"{table}.parquet")
    invalid_table = valid_table.drop_columns(column)
    if kind:
        invalid_table = invalid_table.append_column(
            column, valid_table[column].cast(kind)
        )
    pq.write_table(invalid_table, tmp_path / f"{table}.parquet")
    with pytest.raises(SchemaError, match=message):
        input_quality_audit(spark, data_dir)


@pytest.mark.parametrize(
    "stop", [("touch", 1), ("touch", 2), ("move_to", 1), ("touch", 3)]
)
def test_upsert_is_idempotent_after_crash_at_any_step(spark, tmp_path, stop):
    table = StoredTable(spark, str(tmp_path), COUNTS)
    table.upsert(
        "first",
        create_dataframe(spark, [(MONDAY, "a", 1), (TUESDAY, "a", 1)], COUNTS),
        add_up,
    )
    mtimes_before = get_data_file_mtimes(tmp_path / f"rows/pdate={TUESDAY}")
    updates_df = create_dataframe(spark, [(MONDAY, "a", 10), (MONDAY, "b", 20)], COUNTS)
    with stopping(SharedPath, *stop), pytest.raises(Stop):
        table.upsert("second", updates_df, add_up, [MONDAY])

    for _ in range(2):
        table.upsert("second", updates_df, add_up, [MONDAY])
    assert collect_sorted_rows(table.read()) == [
        (MONDAY, "a", 11),
        (MONDAY, "b", 20),
        (TUESDAY, "a", 1),
    ]
    assert get_data_file_mtimes(tmp_path / f"rows/pdate={TUESDAY}") == mtimes_before


def test_layered_table_aggregates_without_rewriting_earlier_upserts(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path), COUNTS, add_up)
    totals = Counter()
    layer_mtimes = []
    for batch_id in range(1, 10):
        rows = [(MONDAY, "a", batch_id), (MONDAY, f"k{batch_id}", 1), (MONDAY, None, 1)]
        rows += [(TUESDAY, "a", batch_id)] * (batch_id % 3)
        table.upsert(f"batch-{batch_id}", create_dataframe(spark, rows, COUNTS))
        for day, key, total in rows:
            totals[day, key] += total
        assert_same_rows(
            table.read().collect(), [(*key, total) for key, total in totals.items()]
        )
        layer_mtimes.append(
            get_data_file_mtimes(tmp_path / f"rows/pdate={MONDAY}/layer=2")
        )
        raw_df = spark.read.parquet(f"{tmp_path}/rows")
        assert raw_df.agg(F.sum("total")).first()[0] == totals.total()
    assert layer_mtimes[3] == layer_mtimes[6] != {}

    table.compact(table.days())
    raw_df = spark.read.parquet(f"{tmp_path}/rows").select(*COUNTS.names)
    assert_same_rows(raw_df.collect(), [(*key, total) for key, total in totals.items()])


@pytest.mark.parametrize("marker_never_written", [1, 2])
def test_layered_upsert_is_idempotent_after_crash_at_any_step(
    spark, tmp_path, marker_never_written
):
    table = LayeredTable(spark, str(tmp_path), COUNTS, add_up)
    updates_df = create_dataframe(spark, [(MONDAY, "a", 1), (TUESDAY, "a", 10)], COUNTS)
    table.upsert("first", updates_df)
    with stopping(SharedPath, "touch", marker_never_written), pytest.raises(Stop):
        table.upsert("second", updates_df)
    assert collect_sorted_rows(table.read([TUESDAY])) == [(TUESDAY, "a", 10)]

    for _ in range(2):
        assert table.upsert("second", updates_df) == [MONDAY, TUESDAY]
    assert collect_sorted_rows(table.read()) == [(MONDAY, "a", 2), (TUESDAY, "a", 20)]


def test_ledger_deduplicates_requests_across_deliveries(spark, tmp_path):
    def ingest(delivery_id, request_ids):
        rows = [
            (i, None, datetime(2024, 3, i, i), None, None, None) for i in request_ids
        ]
        requests_df = create_dataframe(spark, rows, SCHEMAS["dns_requests"])
        new_requests_df = RequestLedger(spark, str(tmp_path)).admit(
            delivery_id, requests_df
        )
        return sorted(row.request_id for row in new_requests_df.collect())

    assert ingest("one", [1, 2, 2]) == [1, 2]
    assert ingest("two", [2, 3]) == ingest("two", [2, 3]) == [3]
    assert ingest("three", [1, 3]) == []


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(scratch.store(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped_files = [
            get_first_input_file(df)
            for df in scratch.store_all(spark.range(1), spark.range(2))
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and unscoped_file.is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_iteration_retains_only_latest_state(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    file_counts = []

    def step(rows):
        file_counts.append(len(get_data_file_mtimes(checkpoint_dir)))
        return (
            scratch.store(rows.selectExpr("id + 1 as id"))
            if len(file_counts) < 5
            else None
        )

    assert collect_sorted_rows(
        scratch.iterate_until_converged(spark.range(1).coalesce(1), step)
    ) == [(4,)]
    assert len(set(file_counts)) == 1


def test_cluster_requires_shared_scratch_directory(spark):
    with (
        patch.object(scratch, "SHARED_FOLDER_SETTING", "spark.unset"),
        patch.multiple(
            spark.sparkContext, master="yarn", getCheckpointDir=lambda: None
        ),
        pytest.raises(RuntimeError, match="all executors can reach"),
    ):
        scratch.store(spark.range(1))

"""Tests for jobs whose task count scales with input size."""

import pytest

from namepoll.definitions import load_sql_definition
from namepoll.session import TASK_ROWS_SETTING
from namepoll.streaming.monitors import TrailingHourTopMonitor, stream_trailing_hour_top
from tests import awkward
from tests.support import run_sql, create_session

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def create_session_with_task_rows(spark, rows_per_task):
    return create_session(
        spark, {SHUFFLE_PARTITIONS_SETTING: "1", TASK_ROWS_SETTING: str(rows_per_task)}
    )


def test_trailing_hour_partitions_scale_with_row_count(spark, awkward_dir, monkeypatch):
    session = create_session_with_task_rows(
        spark, len(awkward.tables()["dns_requests"]) // 2
    )
    partition_counts = []
    original_top = TrailingHourTopMonitor._top

    def top_spy(job, windows):
        partition_counts.append(
            (
                int(session.conf.get(SHUFFLE_PARTITIONS_SETTING)),
                windows.rdd.getNumPartitions(),
            )
        )
        return original_top(job, windows)

    monkeypatch.setattr(TrailingHourTopMonitor, "_top", top_spy)
    top_lists = stream_trailing_hour_top(session, awkward_dir)
    assert any(1 < configured == actual for configured, actual in partition_counts)
    assert top_lists.count() == len(
        run_sql(awkward_dir, load_sql_definition("stream_trailing_hour_top"))
    )

"""Shared Spark session and input table fixtures."""

import os
from pathlib import Path

import pytest

from namepoll.operators.skew import HOT_GROUP_SETTING
from namepoll.session import build_session
from tests import awkward, worked_day
from tests.support import create_session, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder of TEST_DATA_DIR on which jobs are compared with their SQL",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.shuffle.sort.bypassMergeThreshold": "1",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that forces the large-input code paths and uses a different time zone."""
    return create_session(
        spark,
        {
            HOT_GROUP_SETTING: "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )


@pytest.fixture(scope="session")
def supplied_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward.tables(), ())
    )


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), worked_day.TABLES)

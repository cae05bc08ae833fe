"""Test the physical plan properties that let the vote scale."""

import pytest
from pyspark.sql import functions as F

from namepoll import Traffic, Vote
from namepoll.operators.ordering import top_n_per_group
from namepoll.operators.skew import HOT_GROUP_SETTING, skew_safe_join
from namepoll.operators.traffic import aggregate_pair_activity
from namepoll.plans.inputs import read_eligible, read_requests, read_traffic
from tests import awkward
from tests.support import get_final_plan, create_session, write_partitioned_tables

NUM_TASKS = 16


@pytest.fixture(scope="module")
def cluster(spark):
    """Create a session with low size thresholds so small tables are planned like large ones."""
    return create_session(
        spark,
        {
            HOT_GROUP_SETTING: "1000",
            "spark.sql.shuffle.partitions": str(NUM_TASKS),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    )


@pytest.fixture(scope="module")
def lopsided_access(cluster):
    """Create skewed access data where one gateway accounts for a third of the rows."""
    return cluster.range(30_000, numPartitions=NUM_TASKS).select(
        F.lit(awkward.DAYS[0]).alias("pdate"),
        F.col("id").alias("domain"),
        (F.col("id") % 50).alias("sld"),
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 997).alias("ip"),
        (1 + F.col("id") % 7).alias("req"),
    )


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_scan_uses_predicate_pushdown_and_column_pruning(cluster, awkward_dir):
    plan = get_final_plan(read_eligible(cluster, awkward_dir))
    pushed_filters = plan.split("PushedFilters:")[1]
    assert (
        "EqualTo(rtype,1)" in pushed_filters
        and "GreaterThanOrEqual(client_cnt,15)" in pushed_filters
    )

    traffic = read_traffic(cluster, awkward_dir)
    assert "sld:string" not in get_final_plan(
        aggregate_pair_activity(traffic.access, traffic.slots)
    )


def test_date_filter_is_pushed_down_to_request_log_scan(cluster, awkward_dir):
    plan = get_final_plan(read_requests(cluster, awkward_dir, awkward.DAYS[-2:]))
    assert "GreaterThanOrEqual(ts,2024-03-01T00:00)" in plan.split("PushedFilters:")[1]


def test_only_selected_day_partitions_are_listed(cluster, tmp_path):
    table_names = ("daily_trends", "daily_access", "interval_access")
    data_dir = write_partitioned_tables(
        tmp_path, {name: awkward.tables()[name] for name in table_names}
    )
    files = read_traffic(cluster, data_dir, awkward.DAYS[:1]).slots.inputFiles()
    assert files and all("/pdate=20240227/" in file for file in files)


def test_pair_activity_aggregation_uses_single_shuffle(cluster, awkward_dir):
    traffic = read_traffic(cluster, awkward_dir)
    plan = get_final_plan(aggregate_pair_activity(traffic.access, traffic.slots))
    assert (
        plan.count("Exchange") == 1 and "Join" not in plan and "partial_bit_or" in plan
    )


def test_gateway_and_single_day_are_spread_across_partitions(lopsided_access):
    slots_df = lopsided_access.withColumn("pnum", F.lit(0))
    vote = Vote.on(Traffic(lopsided_access, lopsided_access, slots_df))
    assert largest_partition_share(vote.ballots) < 0.15
    assert len(vote.ranking.inputFiles()) >= NUM_TASKS


def test_skew_safe_join_splits_hot_key(lopsided_access):
    totals_df = lopsided_access.groupBy("ip").count()
    assert "skew=true" in get_final_plan(
        skew_safe_join(lopsided_access, totals_df, ["ip"])
    )


def test_top_n_per_group_applies_limit_before_shuffle(lopsided_access):
    plan = get_final_plan(
        top_n_per_group(lopsided_access, ["ip"], ["domain"], 3, "place")
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[1]

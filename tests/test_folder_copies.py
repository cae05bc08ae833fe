"""Test that partitioning traffic data shuffles only when the input is not clustered by partition key."""

import pytest

from namepoll.sources import tables
from tests.support import assert_same_rows, create_session


@pytest.mark.parametrize(("slot", "shuffles"), [("id div 100", 0), ("id % 8", 1)])
def test_copy_shuffles_only_when_slots_are_interleaved(
    spark, tmp_path, monkeypatch, slot, shuffles
):
    session = create_session(spark, {})
    calls = []
    repartition = tables._ready_for_folders
    monkeypatch.setattr(
        tables, "_ready_for_folders", lambda df: calls.append(1) or repartition(df)
    )
    traffic_df = session.range(800, numPartitions=8).selectExpr(
        "string(id) fqdn",
        "'a' client_ip",
        "date'2024-03-04' pdate",
        f"int({slot}) pnum",
    )
    tables.copy_to_traffic_partitions(traffic_df, str(tmp_path))
    stored_df = tables.read_traffic_partitions(
        session, str(tmp_path), traffic_df.schema
    )
    assert_same_rows(stored_df.collect(), traffic_df.collect())
    assert len(calls) == shuffles and len(stored_df.inputFiles()) <= 16

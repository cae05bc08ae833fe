"""Test the daily release: input validation, stage outputs, reruns and crash recovery."""

from datetime import timedelta
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from namepoll import VoteRules
from namepoll.plans.audits import input_quality_audit
from namepoll.plans.history import release_deltas
from namepoll.plans.release import (
    DailyRelease,
    daily_top_list_release,
    open_release,
    parse_release_date,
    release_day,
)
from namepoll.sources.filesystem import SharedPath
from namepoll.sources.schemas import SchemaError
from tests import worked_day
from tests.support import (
    Stop,
    get_data_file_mtimes,
    read_lines,
    read_single_file_lines,
    collect_rounded_rows,
    stopping,
    write_partitioned_tables,
)
from tests.worked_day import DAY

EARLY_STAGES = (
    "eligible_names",
    "max_requests",
    "preferences",
    "request_stats",
    "sld_diversity",
    "weights",
)
LISTS = ("full_ranking", "top_list")
RANKING = sorted(worked_day.EXPECTED_RANKING)


@pytest.fixture
def data_dir(tmp_path):
    tables = worked_day.build_traffic_tables(DAY - timedelta(1), DAY)
    tables["daily_access"].append(
        ("b.x.test", "x.test", "i2", 1, 9999, DAY - timedelta(1))
    )
    return write_partitioned_tables(tmp_path / "data", tables)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


def get_stage_file_mtimes(out_dir, stages):
    return {stage: get_data_file_mtimes(f"{out_dir}/{stage}/{DAY}") for stage in stages}


def rewrite_files(directory, transform):
    for file in Path(directory).rglob("*.parquet"):
        pq.write_table(transform(pq.ParquetFile(file).read()), file)


@pytest.mark.parametrize(
    "parts", [(2023, 2, 29), (2024, 13, 1), ("x", 1, 1), (2024, 1.5, 1)]
)
def test_rejects_invalid_release_date(parts):
    with pytest.raises(ValueError, match="form no date"):
        parse_release_date(*parts)


def test_all_stages_are_written_and_overwritten_on_rerun(spark, data_dir, out_dir):
    assert (
        collect_rounded_rows(release_day(spark, data_dir, out_dir, "2024", "03", "4"))
        == RANKING
    )
    mtimes_before = get_stage_file_mtimes(out_dir, [*EARLY_STAGES, "ballots", *LISTS])
    assert all(mtimes_before.values())
    records = [
        line.split("\t") for line in read_single_file_lines(f"{out_dir}/top_list/{DAY}")
    ]
    top_list = [
        (domain, round(float(score), 6), int(rank)) for domain, score, rank in records
    ]
    assert top_list == worked_day.EXPECTED_RANKING
    assert spark.read.parquet(f"{out_dir}/max_requests/{DAY}").first().max_cnt == 31

    assert (
        collect_rounded_rows(daily_top_list_release(spark, data_dir, out_dir))
        == RANKING
    )
    for stage, files in get_stage_file_mtimes(out_dir, mtimes_before).items():
        assert files and files.keys().isdisjoint(mtimes_before[stage])


def test_both_lists_are_in_rank_order_with_many_tasks(
    strained_spark, awkward_dir, out_dir
):
    daily_top_list_release(
        strained_spark, awkward_dir, out_dir, VoteRules(list_length=12)
    )
    full_ranking = read_lines(f"{out_dir}/full_ranking")
    assert len(get_data_file_mtimes(f"{out_dir}/full_ranking")) > 1
    assert [int(line.split("\t")[2]) for line in full_ranking] == list(
        range(1, len(full_ranking) + 1)
    )
    assert (
        read_single_file_lines(f"{out_dir}/top_list")
        == full_ranking[:12]
        != full_ranking
    )


def test_release_deltas_reads_published_releases(spark, data_dir, out_dir):
    open_release(spark, data_dir, out_dir, DAY).run()
    previous_release_file = Path(f"{out_dir}/full_ranking/2024-03-01/part-00000")
    previous_release_file.parent.mkdir()
    previous_release_file.write_text(
        "c.y.test\t1.25E7\t1\nb.x.test\t9.0\t2\ngone.test\t1.0\t3\n"
    )
    assert collect_rounded_rows(release_deltas(spark, out_dir)) == [
        (DAY, "a.x.test", None, 2, "entered"),
        (DAY, "b.x.test", 2, 3, "down"),
        (DAY, "gone.test", 3, None, "left"),
    ]


def test_day_without_eligible_domains_produces_empty_lists(spark, data_dir, out_dir):
    release = open_release(spark, data_dir, out_dir, DAY, VoteRules(min_clients=1000))
    assert release.run().isEmpty() and release.read_list("full_ranking").isEmpty()


def test_missing_day_partition_raises(spark, data_dir, out_dir):
    with pytest.raises(FileNotFoundError, match="pdate=20240305"):
        release_day(spark, data_dir, out_dir, 2024, 3, 5)


def test_missing_column_raises_before_any_stage_is_written(spark, data_dir, out_dir):
    rewrite_files(f"{data_dir}/daily_access", lambda table: table.drop_columns("sld"))
    with pytest.raises(SchemaError, match="column sld is missing"):
        open_release(spark, data_dir, out_dir, DAY).run()
    assert not get_data_file_mtimes(out_dir)


@pytest.mark.parametrize(
    ("change", "message"),
    [
        (
            lambda table: table.drop_columns("client_ip"),
            "pnum=40: column client_ip is missing",
        ),
        (
            lambda table: table.set_column(0, "fqdn", table["rtype"]),
            "pnum=40: column fqdn is int",
        ),
    ],
)
def test_schema_mismatch_in_single_slot_file_raises(
    spark, data_dir, out_dir, change, message
):
    previous_day = DAY - timedelta(1)
    [valid_file] = Path(
        f"{data_dir}/interval_access/pdate={previous_day:%Y%m%d}/pnum=40"
    ).iterdir()
    pq.write_table(
        change(pq.ParquetFile(valid_file).read()), valid_file.with_name("later.parquet")
    )
    with pytest.raises(SchemaError, match=message):
        open_release(spark, data_dir, out_dir, previous_day).run()
    assert not get_data_file_mtimes(out_dir)
    with pytest.raises(SchemaError, match=message):
        input_quality_audit(spark, data_dir)


def test_accepts_input_without_rtype_and_with_int32_counts(spark, data_dir, out_dir):
    def drop_rtype_and_downcast(table):
        table = table.filter(
            pa.array([rtype == 1 for rtype in table["rtype"].to_pylist()])
        )
        downcast_fields = [
            (f.name, pa.int32() if f.type == pa.int64() else f.type)
            for f in table.schema
        ]
        return table.cast(pa.schema(downcast_fields)).drop_columns("rtype")

    rewrite_files(data_dir, drop_rtype_and_downcast)
    release = open_release(spark, data_dir, out_dir, DAY, VoteRules(parsed_rtype=None))
    assert collect_rounded_rows(release.run()) == RANKING


def test_restart_reuses_completed_stages_and_ignores_partial_output(
    spark, data_dir, out_dir
):
    with stopping(DailyRelease, "cast_ballots"), pytest.raises(Stop):
        open_release(spark, data_dir, out_dir, DAY).run()
    partial_file = Path(f"{out_dir}/ballots/{DAY}/part-00000.parquet")
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("a file cut short, made up for this test")
    mtimes_before = get_stage_file_mtimes(out_dir, EARLY_STAGES)
    assert not any(get_stage_file_mtimes(out_dir, LISTS).values())

    assert (
        collect_rounded_rows(open_release(spark, data_dir, out_dir, DAY).run())
        == RANKING
    )
    assert get_stage_file_mtimes(out_dir, EARLY_STAGES) == mtimes_before


def test_restart_recovers_from_crash_between_list_writes(spark, data_dir, out_dir):
    with stopping(SharedPath, "move_to", at_call=2), pytest.raises(Stop):
        open_release(spark, data_dir, out_dir, DAY).run()
    mtimes_before = get_stage_file_mtimes(out_dir, ["ballots", "full_ranking"])

    assert (
        collect_rounded_rows(open_release(spark, data_dir, out_dir, DAY).run())
        == RANKING
    )
    assert get_stage_file_mtimes(out_dir, mtimes_before) == mtimes_before


def test_changed_rules_or_inputs_invalidate_completed_stages(spark, data_dir, out_dir):
    def reuses_weights(rules):
        journal = open_release(spark, data_dir, out_dir, DAY, rules).journal
        reused = journal.is_complete("weights")
        journal.record("weights")
        return reused

    default_rules = VoteRules()
    custom_rules = VoteRules(min_clients=2)
    assert [
        reuses_weights(rules)
        for rules in (default_rules, default_rules, custom_rules, default_rules)
    ] == [0, 1, 0, 0]
    write_partitioned_tables(
        Path(data_dir), {"interval_access": [("a.x.test", "i9", 1, DAY, 0)]}
    )
    assert not reuses_weights(default_rules)

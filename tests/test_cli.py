"""Test the CLI and check that the README lists every job."""

from pathlib import Path

import pytest

from namepoll.catalog import JOBS
from namepoll.cli import main
from tests import worked_day
from tests.support import read_single_file_lines, collect_rounded_rows


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys() and all(descriptions.values())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


@pytest.mark.usefixtures("spark")
def test_release_command_applies_rule_options(worked_dir, tmp_path):
    path_args = ["--data", worked_dir, "--out", str(tmp_path)]
    main(
        [
            "release",
            "2024",
            "3",
            "4",
            *path_args,
            "--ballot-length",
            "1",
            "--list-length",
            "2",
        ]
    )
    lines = read_single_file_lines(tmp_path / "top_list/2024-03-04")
    assert [line.split("\t")[::2] for line in lines] == [
        ["a.x.test", "1"],
        ["c.y.test", "2"],
    ]


def test_run_command_passes_job_parameters_and_writes_result(
    spark, worked_dir, tmp_path
):
    path_args = ["--data", worked_dir, "--out", str(tmp_path)]
    main(
        [
            "run",
            "ballot_length_sweep",
            *path_args,
            "--days",
            "2024-03-04",
            "--set=lengths=2,1000",
        ]
    )
    result_df = spark.read.parquet(f"{tmp_path}/results/ballot_length_sweep")
    assert {row.ballot_length for row in result_df.collect()} == {2, 1000}
    default_ranking_df = result_df.filter("ballot_length = 1000").select(
        "domain", "score", "rank"
    )
    assert collect_rounded_rows(default_ranking_df) == sorted(
        worked_day.EXPECTED_RANKING
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("release 2023 2 29 --data in --out out", "form no date"),
        ("release 2024 3 4 --out out", "give --data"),
        ("run list_churn --data in --out out --min-clients 2", "takes no rules"),
        ("run voter_rings --data in --out out --set size=3", "takes no size"),
        ("run voter_rings --data in --out out --set min_names", "needs NAME=VALUE"),
        (
            "run voter_rings --data in --out out --set days=2024-03-04",
            "options of its own",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert message in capsys.readouterr().err

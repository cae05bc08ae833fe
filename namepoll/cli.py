"""Command-line interface: `release` runs a daily release, `run` runs a job, `jobs` lists jobs."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from namepoll.catalog import JOBS
from namepoll.plans.release import DailyRelease, parse_release_date
from namepoll.rules import DEFAULT_RULES, VoteRules
from namepoll.session import build_session
from namepoll.sources.schemas import TRAFFIC_TABLES
from namepoll.sources.tables import require_table

_NUMERIC_RULES = ("min_requests", "min_clients", "ballot_length", "list_length")
_FEED_FLAGS = {
    "wide_rtype": "accept rtype as a 64-bit integer",
    "numeric_clients": "read client_ip as an integer",
}
_COMMON_PARAMETERS = ("spark", "data_dir", "out_dir", "days", "rules")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        result_df = _run_release(args) if args.command == "release" else _run_job(args)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))
    result_df.show(truncate=False)


def _run_release(args: argparse.Namespace) -> DataFrame:
    day = parse_release_date(args.year, args.month, args.day)
    rules = _build_vote_rules(args)
    inputs = {name: getattr(args, name) for name in TRAFFIC_TABLES}
    if not args.data and not all(inputs.values()):
        raise ValueError("give --data, or the paths of all three inputs")
    spark = build_session(args.master)
    inputs = {
        name: path or require_table(spark, args.data, name)
        for name, path in inputs.items()
    }
    return DailyRelease(spark, inputs, args.out, day, rules).run()


def _run_job(args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.job]
    rules = _build_vote_rules(args)
    params = inspect.signature(job).parameters
    common_kwargs = {
        "days": args.days,
        "rules": None if rules == DEFAULT_RULES else rules,
    }
    kwargs = {name: value for name, value in common_kwargs.items() if value}
    overrides = dict(_parse_assignment(text) for text in args.set)
    if unsupported := {*kwargs, *overrides} - params.keys():
        raise ValueError(f"{args.job} takes no {' and no '.join(sorted(unsupported))}")
    kwargs |= {
        name: _parse_parameter_value(params[name].default, text)
        for name, text in overrides.items()
    }
    if "out_dir" in params:
        kwargs["out_dir"] = args.out
    spark = build_session(args.master)
    path = f"{args.out}/results/{args.job}"
    job(spark, args.data, **kwargs).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ValueError(f"--set needs NAME=VALUE, not {text!r}")
    if name in _COMMON_PARAMETERS:
        raise ValueError(f"{name} has options of its own and cannot be given by --set")
    return name, value


def _parse_parameter_value(default: object, text: str) -> object:
    """Parse a job parameter, inferring its type from the default value."""
    if isinstance(default, tuple):
        return tuple(
            _parse_parameter_value(default[0], item) for item in text.split(",")
        )
    return text if default is None else type(default)(text)


def _build_vote_rules(args: argparse.Namespace) -> VoteRules:
    names = (*_NUMERIC_RULES, *_FEED_FLAGS)
    rules = VoteRules(**{name: getattr(args, name) for name in names})
    return replace(rules, parsed_rtype=None) if args.ignore_rtype else rules


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--out", required=True, help="folder for the outputs")
    common.add_argument("--master", help="Spark master; spark-submit sets it otherwise")
    common.add_argument(
        "--ignore-rtype", action="store_true", help="take all records as parsed"
    )
    for name, help_text in _FEED_FLAGS.items():
        common.add_argument(_to_flag(name), action="store_true", help=help_text)
    for name in _NUMERIC_RULES:
        default = getattr(DEFAULT_RULES, name)
        common.add_argument(
            _to_flag(name), type=int, default=default, help=f"default {default}"
        )

    parser = argparse.ArgumentParser(
        prog="namepoll", description="Rank domain names by vote."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    release = subparsers.add_parser("release", parents=[common], help="release one day")
    for date_part in ("year", "month", "day"):
        release.add_argument(date_part)
    release.add_argument("--data", help="folder that holds the input tables")
    for name in TRAFFIC_TABLES:
        release.add_argument(
            _to_flag(name), metavar="PATH", help=f"{name}, if it lies elsewhere"
        )

    run = subparsers.add_parser(
        "run", parents=[common], help="run a job and store its result"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder that holds the input tables")
    run.add_argument("--days", nargs="+", type=date.fromisoformat, metavar="YYYY-MM-DD")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further parameter of the job; lists are separated by commas",
    )
    return parser


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")

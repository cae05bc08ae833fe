"""Materialized summaries used as vote inputs, so that traffic is aggregated only once."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from namepoll.operators.preferences import get_eligible_pairs
from namepoll.operators.traffic import Traffic
from namepoll.operators.vote import Vote
from namepoll.operators.weights import compute_client_totals
from namepoll.rules import VoteRules
from namepoll.session import run_concurrently
from namepoll.sources import tables
from namepoll.sources.days import Days, day_partition_path, read_days, write_days
from namepoll.sources.filesystem import SharedPath
from namepoll.sources.journal import compute_fingerprint
from namepoll.sources.schemas import BIGINT, DATE, INT, TEXT, TRAFFIC_TABLES, columns


def _build_summary_schemas(rules: VoteRules) -> dict[str, StructType]:
    ip_type = BIGINT if rules.numeric_clients else TEXT
    return {
        "pairs": columns(pdate=DATE, domain=TEXT, ip=ip_type, req=BIGINT, ad=INT),
        "clients": columns(
            pdate=DATE, ip=ip_type, sum_cnt=BIGINT, sld_cnt=BIGINT, name_bound=BIGINT
        ),
    }


class VoteSummaries:
    """Day-partitioned `pairs` and `clients` summaries of `data_dir` in `out_dir/vote_summaries`.

    Each partition has a marker file that fingerprints its input versions and eligibility rules.
    A change to either invalidates that day's summaries.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str, rules: VoteRules
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.root = f"{out_dir}/vote_summaries"
        self.rules = rules

    def stored_vote(self, days: Days = None) -> Vote | None:
        """Return the vote for `days`, or None if any of their summaries are missing or stale."""
        if not SharedPath(self.spark, self.root).exists():
            return None
        days = self._chosen(days)
        return None if self._missing_marks(days) else self._read(days)

    def refresh(self, days: Days = None) -> Vote:
        """Rebuild missing or stale summaries and return the vote for all requested days."""
        days = self._chosen(days)
        if missing_markers := self._missing_marks(days):
            self._write(list(missing_markers))
            for markers in missing_markers.values():
                for marker in markers:
                    marker.touch()
        return self._read(days)

    def _chosen(self, days: Days) -> Sequence[date]:
        if days is not None:
            return days
        return tables.list_table_days(self.spark, self.data_dir, "daily_access")

    def _missing_marks(self, days: Sequence[date]) -> dict[date, list[SharedPath]]:
        """Map each day with missing or stale summaries to its expected marker paths."""
        markers = {day: self._marks(day) for day in days}
        return {
            day: markers[day]
            for day in days
            if not all(marker.exists() for marker in markers[day])
        }

    def _marks(self, day: date) -> list[SharedPath]:
        table_paths = [
            tables.require_table(self.spark, self.data_dir, name)
            for name in TRAFFIC_TABLES
        ]
        versions = [
            tables.get_partition_version(self.spark, path, day) for path in table_paths
        ]
        eligibility_rules = [
            self.rules.min_requests,
            self.rules.min_clients,
            self.rules.parsed_rtype,
        ]
        marker_name = (
            f"_made_from_{compute_fingerprint([*eligibility_rules, *versions])}"
        )
        partition_paths = (
            day_partition_path(f"{self.root}/{name}", day)
            for name in _build_summary_schemas(self.rules)
        )
        return [SharedPath(self.spark, path) / marker_name for path in partition_paths]

    def _write(self, days: Sequence[date]) -> None:
        inputs = tables.read_tables(
            self.spark, self.data_dir, *TRAFFIC_TABLES, days=days, rules=self.rules
        )
        traffic = Traffic.from_tables(*inputs, self.rules)
        run_concurrently(
            self.spark,
            partial(
                write_days, get_eligible_pairs(traffic), f"{self.root}/pairs", days
            ),
            partial(
                write_days,
                compute_client_totals(traffic.access),
                f"{self.root}/clients",
                days,
            ),
        )

    def _read(self, days: Sequence[date]) -> Vote:
        summaries = {
            name: read_days(self.spark, f"{self.root}/{name}", schema, days)
            for name, schema in _build_summary_schemas(self.rules).items()
        }
        return Vote(**summaries, rules=self.rules)

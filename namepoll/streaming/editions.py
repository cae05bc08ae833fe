"""Lookup of the release in effect on a given day, cached so that no list is parsed twice."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepoll.operators.archive import get_listed_names, parse_lines
from namepoll.operators.comparisons import normalize_lists
from namepoll.plans.inputs import read_archive
from namepoll.sources.days import empty_dataframe
from namepoll.sources.filesystem import SharedPath
from namepoll.sources.journal import compute_fingerprint
from namepoll.sources.releases import FULL_RANKING, ReleaseStore
from namepoll.sources.schemas import BIGINT, TEXT, columns
from namepoll.sources.tables import find_table, read_table

_RANKS_SCHEMA = columns(domain=TEXT, rank=BIGINT)


@dataclass(frozen=True)
class ReleaseSnapshot:
    """One version of a daily release, holding the `rank` of each lower-case `domain`."""

    day: date | None
    key: str
    ranks: DataFrame


class ReleaseSnapshotCache:
    """Parses each release version in `archive_dir` on first use and caches it under `root`."""

    def __init__(self, spark: SparkSession, archive_dir: str, root: str):
        self.spark = spark
        self.archive_dir = archive_dir
        self.root = SharedPath(spark, root)
        self._editions: dict[str, ReleaseSnapshot | None] = {}
        self._table_state: tuple | None = None
        self._table_versions: dict[date, tuple] = {}

    def in_force(self, days: Iterable[date]) -> dict[date, ReleaseSnapshot]:
        """Map each day to the latest earlier release with a valid line, or to an empty snapshot."""
        latest_first = sorted(self._versions().items(), reverse=True)
        empty_snapshot = ReleaseSnapshot(
            None, "", empty_dataframe(self.spark, _RANKS_SCHEMA)
        )
        snapshots = {}
        for day in days:
            candidates = (
                self._edition(*release) for release in latest_first if release[0] < day
            )
            snapshots[day] = next(filter(None, candidates), empty_snapshot)
        return snapshots

    def _versions(self) -> dict[date, tuple]:
        """Return each release's version signature. A flat archive is rescanned only on change."""
        table_path = find_table(self.spark, self.archive_dir, "ranking_archive")
        if (
            table_path
            and (signature := SharedPath(self.spark, table_path).signature())
            != self._table_state
        ):
            digest = F.sum(F.xxhash64("raw_line").cast("decimal(20,0)"))
            by_day = read_table(
                self.spark, self.archive_dir, "ranking_archive"
            ).groupBy("pdate")
            self._table_versions = {
                row.pdate: tuple(row) for row in by_day.agg(digest).collect()
            }
            self._table_state = signature
        releases = ReleaseStore(self.spark, self.archive_dir)
        published = {
            day: releases.folder(FULL_RANKING, day).signature()
            for day in releases.days()
        }
        return self._table_versions | published

    def _edition(self, day: date, version: tuple) -> ReleaseSnapshot | None:
        key = f"{day}-{compute_fingerprint(version)}"
        if key not in self._editions:
            cache_dir = self.root / key
            if not (cache_dir / "_parsed").exists():
                domains = get_listed_names(
                    parse_lines(read_archive(self.spark, self.archive_dir, [day]))
                )
                normalize_lists(domains).to(_RANKS_SCHEMA).write.mode(
                    "overwrite"
                ).parquet(cache_dir.address)
                (cache_dir / "_parsed").touch()
            ranks = self.spark.read.schema(_RANKS_SCHEMA).parquet(cache_dir.address)
            self._editions[key] = (
                None if ranks.isEmpty() else ReleaseSnapshot(day, key, ranks)
            )
        return self._editions[key]

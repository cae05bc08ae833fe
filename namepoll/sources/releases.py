"""Storage layout for published lists, shared by every job that publishes a daily release."""

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepoll.session import run_concurrently
from namepoll.sources import text
from namepoll.sources.days import (
    Days,
    day_partition_path,
    empty_dataframe,
    list_stored_days,
)
from namepoll.sources.filesystem import SharedPath
from namepoll.sources.schemas import DATE, SCHEMAS

FULL_RANKING, TOP_LIST = LISTS = ("full_ranking", "top_list")

_DAY_PATTERN = "????-??-??"


class ReleaseStore:
    """Each day's lists as text, in `root/full_ranking/YYYY-MM-DD` and `root/top_list/YYYY-MM-DD`.

    Lists are drafted in a work folder and moved into place when all are whole, so readers never see
    a partial one. A list that they supersede is kept in that work folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = SharedPath(spark, root)

    def days(self, kind: str = FULL_RANKING) -> list[date]:
        """Return the sorted days with a list of this kind. A day's top list is published last."""
        return [
            date.fromisoformat(name)
            for name in (self.root / kind).entries(_DAY_PATTERN)
        ]

    def folder(self, kind: str, day: date) -> SharedPath:
        """Return the directory of a published list."""
        return self.root / f"{kind}/{day.isoformat()}"

    def lines(self, kind: str = FULL_RANKING, days: Days = None) -> DataFrame:
        """Read the unparsed lists for the given days as `pdate, raw_line`."""
        selected_days = [day for day in self.days(kind) if days is None or day in days]
        if not selected_days:
            return empty_dataframe(self.spark, SCHEMAS["ranking_archive"])
        df = self.spark.read.text(
            [self.folder(kind, d).address for d in selected_days], lineSep="\n"
        )
        day = F.regexp_extract("_metadata.file_path", r"/([0-9-]{10})/[^/]*\z", 1).cast(
            DATE
        )
        return df.select(day.alias("pdate"), F.col("value").alias("raw_line"))

    def read(self, kind: str = FULL_RANKING, days: Days = None) -> DataFrame:
        """Read the lists for the given days as `pdate, domain, score, rank`."""
        return text.from_lines(
            self.lines(kind, days).toDF("pdate", "value"), text.RANKING_FIELDS
        )

    def publish(self, ranking_df: DataFrame, top_n: int, days: Days = None) -> None:
        """Replace both lists for each ranked day. Days in `days` without rows get empty lists."""
        if days is not None and not days:
            return
        work_dir = self.root / f"_runs/{uuid4().hex}"
        self.draft(ranking_df, top_n, days or (), work_dir)
        self.move_into_place(work_dir)

    def draft(
        self,
        ranking_df: DataFrame,
        top_n: int,
        days: Sequence[date],
        work_dir: SharedPath,
    ) -> None:
        """Stage both lists in `work_dir`, where they are not yet visible to readers."""
        full_dir, top_dir = (f"{work_dir.address}/drafts/{kind}" for kind in LISTS)
        run_concurrently(
            self.spark,
            lambda: text.write_rankings(ranking_df, full_dir),
            lambda: text.write_top_lists(
                ranking_df.filter(F.col("rank") <= top_n), top_dir
            ),
        )
        for staging_dir in (full_dir, top_dir):
            for day in set(days) - set(list_stored_days(self.spark, staging_dir)):
                SharedPath(
                    self.spark, f"{day_partition_path(staging_dir, day)}/part-00000.txt"
                ).touch()

    def move_into_place(self, work_dir: SharedPath) -> None:
        """Publish the lists staged in `work_dir`. If interrupted, a retry moves the rest."""
        for kind in LISTS:
            staging_dir = f"{work_dir.address}/drafts/{kind}"
            for day in list_stored_days(self.spark, staging_dir):
                published_dir = self.folder(kind, day)
                if published_dir.exists():
                    published_dir.move_to(
                        work_dir / f"superseded/{kind}/{day.isoformat()}"
                    )
                SharedPath(self.spark, day_partition_path(staging_dir, day)).move_to(
                    published_dir
                )

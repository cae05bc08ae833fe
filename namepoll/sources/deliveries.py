"""Idempotent storage and deduplication for batches that may be replayed or overlap."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namepoll.sources.days import (
    Days,
    day_partition_path,
    read_days,
    read_partitions,
    overwrite_partitions,
)
from namepoll.sources.filesystem import SharedPath
from namepoll.sources.schemas import BIGINT, DATE, INT, TEXT, columns
from namepoll.sources.scratch import store


class BatchLog:
    """An append-only log of batches, partitioned by day and batch ID (`delivery=BATCH_ID`).

    Rows with a `pnum` column are also partitioned by slot within each day.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root
        self.schema = schema
        self._labelled = StructType([*schema, *columns(delivery=TEXT)])

    def put(self, batch_id: str, df: DataFrame) -> None:
        """Write a batch. Replaying a batch ID overwrites its previous rows."""
        batch_df = df.to(self.schema).withColumn("delivery", F.lit(batch_id))
        partition_cols = [
            col for col in ("pdate", "pnum", "delivery") if col in batch_df.columns
        ]
        if "pnum" in partition_cols:
            batch_df = batch_df.hint("rebalance", "pdate", "pnum")
        overwrite_partitions(batch_df, self.root, partition_cols)

    def read(self, days: Days = None) -> DataFrame:
        """Read the given days, with each row's batch ID in the `delivery` column."""
        return read_days(self.spark, self.root, self._labelled, days)

    def read_slots(self, slots: Iterable[tuple[date, int]]) -> DataFrame:
        """Read the given slots without listing any other partition."""
        paths = [
            f"{day_partition_path(self.root, day)}/pnum={slot}" for day, slot in slots
        ]
        return read_partitions(self.spark, self.root, paths, self._labelled, "parquet")

    def last_folder(self, day: date) -> SharedPath:
        """Return the path of the day's partition whose batch ID sorts last."""
        day_path = SharedPath(self.spark, day_partition_path(self.root, day))
        return day_path / day_path.entries("delivery=*")[-1]


class RequestLedger:
    """Deduplicates requests across batches by recording the batch in which each first appeared.

    Duplicates of a request share its arrival time. A batch is therefore compared only with IDs
    received in the same hours, regardless of the ledger's size. This avoids a watermark, which
    would drop very late requests.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._entries = BatchLog(
            spark, root, columns(request_id=BIGINT, hour=INT, pdate=DATE)
        )

    def admit(
        self,
        batch_id: str,
        requests_df: DataFrame,
        completed: Sequence[str] | None = None,
    ) -> DataFrame:
        """Record and return the requests not seen in any other batch. Replays are idempotent.

        Callers that may abandon a batch should pass the `completed` batch IDs. Requests from any
        other batch were never counted, so they are accepted again.
        """
        time_cols = [
            F.to_date("received_ts").alias("pdate"),
            F.hour("received_ts").alias("hour"),
        ]
        arrival_hours = requests_df.select(*time_cols).distinct().collect()
        seen_df = self._entries.read(list({row.pdate for row in arrival_hours}))
        seen_df = seen_df.filter(
            F.col("hour").isin({row.hour for row in arrival_hours})
        )
        seen_df = seen_df.filter(F.col("delivery") != batch_id)
        if completed is not None:
            seen_df = seen_df.filter(F.col("delivery").isin(list(completed)))
        new_df = store(requests_df.distinct().join(seen_df, "request_id", "left_anti"))
        self._entries.put(batch_id, new_df.select("request_id", *time_cols))
        return new_df

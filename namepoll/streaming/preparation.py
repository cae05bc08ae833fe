"""Streaming jobs that incrementally update the vote's input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepoll.functions import slots
from namepoll.operators.request_log import ACCESS_KEY, SLOT_KEY, roll_up_slots
from namepoll.operators.traffic import PAIR_KEY, counted_slots
from namepoll.sources.days import Days, append_missing
from namepoll.sources.deliveries import RequestLedger
from namepoll.sources.schemas import (
    BIGINT,
    DATE,
    INT,
    SCHEMAS,
    TEXT,
    TIMESTAMP,
    columns,
)
from namepoll.sources.scratch import resolve_output_folder, store_all
from namepoll.sources.tables import (
    append_to_traffic_partitions,
    read_traffic_partitions,
)
from namepoll.sources.upserts import LayeredTable
from namepoll.streaming.job import StreamJob, read_stream, read_request_stream

_ALLOWED_LATENESS = "interval 2 hours"


class SlotPartitionJob(StreamJob):
    """Appends each new slot row to `interval_access`, and late requests to `late_requests`."""

    def process(self, batch: DataFrame, label: str) -> None:
        is_late = F.col("received_ts") > F.col("ts") + F.expr(_ALLOWED_LATENESS)
        late_requests, slot_rows = store_all(
            batch.filter(is_late), roll_up_slots(batch.filter(~is_late))
        )
        append_missing(late_requests, f"{self.root}/late_requests", "request_id")

        # Only this batch's slot partitions, at most 144 per day, can contain duplicates.
        batch_slots = slot_rows.select("pdate", "pnum").distinct().collect()
        existing = self._read(list({slot.pdate for slot in batch_slots}))
        existing = existing.filter(
            F.col("pnum").isin({slot.pnum for slot in batch_slots})
        )
        new_rows = slot_rows.join(existing, SLOT_KEY, "left_anti")
        append_to_traffic_partitions(new_rows, f"{self.root}/interval_access")

    def result(self) -> DataFrame:
        return self._read(None).select(*SLOT_KEY)

    def _read(self, days: Days) -> DataFrame:
        root = f"{self.root}/interval_access"
        return read_traffic_partitions(
            self.spark, root, SCHEMAS["interval_access"], days
        )


class UpsertJob(StreamJob):
    """Base class for jobs that upsert into `table` and compact each day to one row per key.

    A day is compacted by the first batch that contains only later days, and when the stream ends.
    """

    table: LayeredTable

    def upsert(self, label: str, rows: DataFrame) -> None:
        earliest_day = min(self.table.upsert(label, rows), default=date.min)
        self.table.compact([day for day in self.table.days() if day < earliest_day])

    def finish(self) -> None:
        self.table.compact(self.table.days())


class AccessCountJob(UpsertJob):
    """Upserts the request count and first and last timestamps per day, FQDN, client and type."""

    SCHEMA = columns(
        pdate=DATE,
        fqdn=TEXT,
        client_ip=TEXT,
        rtype=INT,
        request_cnt=BIGINT,
        first_ts=TIMESTAMP,
        last_ts=TIMESTAMP,
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.ledger = RequestLedger(spark, f"{root}/ledger")
        self.table = LayeredTable(spark, f"{root}/counts", self.SCHEMA, self._merge)

    def process(self, batch: DataFrame, label: str) -> None:
        initial_aggs = {
            "request_cnt": F.lit(1),
            "first_ts": F.col("ts"),
            "last_ts": F.col("ts"),
        }
        new_requests = self.ledger.admit(label, batch)
        self.upsert(label, new_requests.withColumns(initial_aggs).to(self.SCHEMA))

    def result(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*ACCESS_KEY).agg(
            F.sum("request_cnt").alias("request_cnt"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )


class ActiveDurationJob(UpsertJob):
    """Upserts each domain-client pair's slot bitmasks and slot count, the active duration `ad`."""

    SCHEMA = columns(
        pdate=DATE,
        domain=TEXT,
        ip=TEXT,
        **dict.fromkeys(slots.MASK_COLUMNS, BIGINT),
        ad=INT,
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = LayeredTable(spark, f"{root}/durations", self.SCHEMA, self._merge)

    def process(self, batch: DataFrame, label: str) -> None:
        updates = counted_slots(batch).select(
            *PAIR_KEY, *slots.slot_masks(), F.lit(1).alias("ad")
        )
        self.upsert(label, updates)

    def result(self) -> DataFrame:
        return self.table.read().select(
            *PAIR_KEY,
            "ad",
            slots.first_slot().alias("first_pnum"),
            slots.last_slot().alias("last_pnum"),
            slots.longest_run().alias("longest_run"),
        )

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*PAIR_KEY)
            .agg(*slots.merge_slot_masks())
            .withColumn("ad", slots.slot_count())
        )


def stream_interval_slots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Populate slot partitions from the live log, quarantining requests over two hours late."""
    job = SlotPartitionJob(
        spark, f"{resolve_output_folder(spark, out_dir)}/stream_interval_slots"
    )
    return job.run(read_request_stream(spark, data_dir), every)


def stream_access_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert daily access counts from the live log, however late a request arrives."""
    job = AccessCountJob(
        spark, f"{resolve_output_folder(spark, out_dir)}/stream_access_upsert"
    )
    return job.run(read_request_stream(spark, data_dir), every)


def stream_active_duration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each domain-client pair's active duration as slot data arrives, in any order."""
    job = ActiveDurationJob(
        spark, f"{resolve_output_folder(spark, out_dir)}/stream_active_duration"
    )
    return job.run(read_stream(spark, data_dir, "interval_access"), every)

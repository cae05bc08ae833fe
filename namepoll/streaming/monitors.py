"""Streaming monitors for forward lookups: domain eligibility, top domains and list hit rate."""

from datetime import date, timedelta
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from namepoll.functions.names import is_forward_lookup
from namepoll.functions.slots import timestamp_to_slot
from namepoll.operators.ordering import top_n_per_group
from namepoll.operators.skew import broadcast_if_small
from namepoll.operators.traffic import (
    DOMAIN_KEY,
    PAIR_KEY,
    move_date_last,
    select_parsed_pairs,
)
from namepoll.rules import DEFAULT_RULES, SLOT_MINUTES, SLOTS_PER_DAY, SLOTS_PER_HOUR
from namepoll.session import tasks_sized_for
from namepoll.sources.days import collect_distinct_days, filter_days
from namepoll.sources.deliveries import BatchLog, RequestLedger
from namepoll.sources.schemas import BIGINT, DATE, INT, TEXT, TIMESTAMP, columns
from namepoll.sources.scratch import resolve_output_folder, store
from namepoll.sources.upserts import LayeredTable, StoredTable
from namepoll.streaming.editions import ReleaseSnapshot, ReleaseSnapshotCache
from namepoll.streaming.job import StreamJob, read_request_stream

_SLOT_DURATION = f"{SLOT_MINUTES} minutes"
_HEAD_LENGTH = 100


class EligibilityMonitor(StreamJob):
    """Tracks which domains reach `threshold` distinct clients in a day, and when.

    Every client makes at least one request, so the same threshold for requests is met by then too.
    A domain's state holds its request count, client count and earliest clients. Each batch merges
    state only for its own domains, and joins against the day's known pairs to detect new clients.
    """

    PAIRS = columns(pdate=DATE, domain=TEXT, ip=TEXT)
    STATES = columns(
        pdate=DATE,
        domain=TEXT,
        request_cnt=BIGINT,
        client_cnt=BIGINT,
        earliest=ArrayType(columns(first_ts=TIMESTAMP, ip=TEXT)),
    )
    NAMES = columns(
        pdate=DATE,
        domain=TEXT,
        eligible_ts=TIMESTAMP,
        request_cnt=BIGINT,
        client_cnt=BIGINT,
    )

    def __init__(
        self, spark: SparkSession, root: str, threshold: int = DEFAULT_RULES.min_clients
    ):
        super().__init__(spark, root)
        self.threshold = threshold
        self.ledger = RequestLedger(spark, f"{root}/ledger")
        self.pairs = BatchLog(spark, f"{root}/pairs", self.PAIRS)
        self.states = LayeredTable(spark, f"{root}/states", self.STATES, self._merge)
        self.qualified = StoredTable(spark, f"{root}/qualified", self.NAMES)

    def process(self, batch: DataFrame, label: str) -> None:
        by_pair = self.ledger.admit(label, batch).groupBy(*PAIR_KEY)
        pairs = store(
            by_pair.agg(
                F.count("*").alias("request_cnt"), F.min("ts").alias("first_ts")
            )
        )
        days = collect_distinct_days(pairs)
        pair_count = pairs.count()

        known_pairs = self.pairs.read(days).filter(F.col("delivery") != label)
        known_pairs = known_pairs.join(
            broadcast_if_small(pairs, pair_count), move_date_last(PAIR_KEY), "left_semi"
        )
        pairs = store(pairs.join(known_pairs, move_date_last(PAIR_KEY), "left"))
        self.pairs.put(label, pairs.filter("delivery is null"))
        self.states.upsert(label, self._states_of(pairs))

        domains = broadcast_if_small(pairs.select(*DOMAIN_KEY), pair_count)
        eligible = self.states.read(days, domains).filter(
            F.col("client_cnt") >= self.threshold
        )
        eligible = eligible.withColumn(
            "eligible_ts", F.get("earliest", self.threshold - 1).first_ts
        )
        self.qualified.apply(
            label,
            lambda existing: existing.join(domains, DOMAIN_KEY, "left_anti").union(
                eligible.to(self.NAMES)
            ),
            days,
        )

    def result(self) -> DataFrame:
        return self.qualified.read()

    def _states_of(self, pairs: DataFrame) -> DataFrame:
        first_clients = top_n_per_group(
            pairs,
            move_date_last(DOMAIN_KEY),
            ["first_ts", "ip"],
            self.threshold,
            "arrival",
        )
        earliest = F.sort_array(F.collect_list(F.struct("first_ts", "ip"))).alias(
            "earliest"
        )
        counts = pairs.groupBy(*DOMAIN_KEY).agg(
            F.sum("request_cnt").alias("request_cnt"),
            F.count_if(F.col("delivery").isNull()).alias("client_cnt"),
        )
        return store(
            counts.join(first_clients.groupBy(*DOMAIN_KEY).agg(earliest), DOMAIN_KEY)
        )

    def _merge(self, states: DataFrame) -> DataFrame:
        merged = states.groupBy(*DOMAIN_KEY).agg(
            F.sum("request_cnt").alias("request_cnt"),
            F.sum("client_cnt").alias("client_cnt"),
            F.sort_array(F.flatten(F.collect_list("earliest"))).alias("earliest"),
        )
        distinct_clients = F.expr(
            "filter(earliest, (x, at) -> array_position(earliest.ip, x.ip) > at)"
        )
        return merged.withColumn(
            "earliest", F.slice(distinct_clients, 1, self.threshold)
        )


class TrailingHourTopMonitor(StreamJob):
    """Tracks the top `count` domains by distinct clients for the hour before each slot boundary.

    Each batch reads only the slots that share a sliding window with one of its own.
    """

    SLOTS = columns(
        pdate=DATE,
        pnum=INT,
        slot_start=TIMESTAMP,
        domain=TEXT,
        ip=TEXT,
        request_cnt=BIGINT,
    )
    LISTS = columns(
        window_end=TIMESTAMP,
        domain=TEXT,
        client_cnt=BIGINT,
        request_cnt=BIGINT,
        rank=INT,
        pdate=DATE,
    )

    def __init__(self, spark: SparkSession, root: str, count: int = 10):
        super().__init__(spark, root)
        self.count = count
        self.ledger = RequestLedger(spark, f"{root}/ledger")
        self.slots = BatchLog(spark, f"{root}/slots", self.SLOTS)
        self.lists = StoredTable(spark, f"{root}/lists", self.LISTS)

    def process(self, batch: DataFrame, label: str) -> None:
        slot_cols = {
            "pnum": timestamp_to_slot("ts"),
            "slot_start": F.window("ts", _SLOT_DURATION)["start"],
        }
        new_requests = self.ledger.admit(label, batch).withColumns(slot_cols)
        self.slots.put(
            label,
            new_requests.groupBy(*PAIR_KEY, *slot_cols).agg(
                F.count("*").alias("request_cnt")
            ),
        )

        # Small enough to broadcast and collect: at most 144 slots and 144 window ends per day.
        batch_slots = store(new_requests.select("pdate", *slot_cols).distinct())
        affected_windows = F.broadcast(
            self._in_windows(batch_slots).select("window_end", "pdate").distinct()
        )
        slots_to_read = {
            (day + timedelta(day_offset), slot)
            for day, batch_slot, _ in batch_slots.collect()
            for offset in range(1 - SLOTS_PER_HOUR, SLOTS_PER_HOUR)
            for day_offset, slot in [divmod(batch_slot + offset, SLOTS_PER_DAY)]
        }
        slots = self.slots.read_slots(slots_to_read)
        with tasks_sized_for(self.spark, slots.count() * SLOTS_PER_HOUR):
            # Repartition by (domain, ip) so a client's exploded rows aggregate without a shuffle.
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            windows = self._in_windows(
                slots.repartition(num_partitions, "domain", "ip")
            )
            top_domains = self._top(
                windows.join(affected_windows, affected_windows.columns)
            )
            self.lists.apply(
                label,
                lambda existing: existing.join(
                    affected_windows, "window_end", "left_anti"
                ).unionByName(top_domains),
                collect_distinct_days(affected_windows),
            )

    def result(self) -> DataFrame:
        return self.lists.read().drop("pdate")

    def _top(self, windows: DataFrame) -> DataFrame:
        domain_counts = windows.groupBy("pdate", "window_end", "domain").agg(
            F.count_distinct("ip").alias("client_cnt"),
            F.sum("request_cnt").alias("request_cnt"),
        )
        order_by = [F.col("client_cnt").desc(), "domain"]
        return top_n_per_group(
            domain_counts, ["window_end"], order_by, self.count, "rank"
        )

    @staticmethod
    def _in_windows(slots: DataFrame) -> DataFrame:
        """Explode each row into the windows containing its slot, with `pdate` as their end date."""
        minutes = (SLOT_MINUTES * (slot + 1) for slot in range(SLOTS_PER_HOUR))
        window_end = F.explode(
            F.array(*(F.expr(f"slot_start + interval {n} minutes") for n in minutes))
        )
        return slots.withColumn("window_end", window_end).withColumn(
            "pdate", F.to_date("window_end")
        )


class ListHitRateMonitor(StreamJob):
    """Counts hourly requests, in total and for domains on the latest list before their day.

    Per-domain counts are also stored. When a different list takes effect for a day, or its list is
    republished, the day is recomputed from those counts, so its hours never mix two lists.
    """

    COUNTS = ("request_cnt", "listed_cnt", "top_100_cnt")
    NAMES = columns(pdate=DATE, hour_of_day=INT, domain=TEXT, request_cnt=BIGINT)
    HOURS = columns(
        pdate=DATE,
        hour_of_day=INT,
        list_date=DATE,
        edition=TEXT,
        **dict.fromkeys(COUNTS, BIGINT),
    )

    def __init__(self, spark: SparkSession, root: str, archive_dir: str):
        super().__init__(spark, root)
        self.editions = ReleaseSnapshotCache(spark, archive_dir, f"{root}/editions")
        self.ledger = RequestLedger(spark, f"{root}/ledger")
        self.names = BatchLog(spark, f"{root}/names", self.NAMES)
        self.hours = StoredTable(spark, f"{root}/hours", self.HOURS)

    def process(self, batch: DataFrame, label: str) -> None:
        new_requests = self.ledger.admit(label, batch)
        grouped = new_requests.groupBy(
            "pdate", F.hour("ts").alias("hour_of_day"), "domain"
        )
        self.names.put(label, grouped.agg(F.count("*").alias("request_cnt")))
        self._update(label, collect_distinct_days(new_requests))

    def finish(self) -> None:
        self._update(f"recount-{uuid4().hex}", [])

    def result(self) -> DataFrame:
        return self.hours.read().drop("edition")

    def _update(self, label: str, batch_days: list[date]) -> None:
        """Add batch `label` to the hourly counts, and recompute days whose list has changed."""
        self.hours.finish_pending()
        stored_versions = dict(
            self.hours.read().select("pdate", "edition").distinct().collect()
        )
        snapshots = self.editions.in_force({*stored_versions, *batch_days})
        stale_days = [
            day for day in stored_versions if stored_versions[day] != snapshots[day].key
        ]
        if days := sorted({*stale_days, *batch_days}):
            is_stale = F.col("pdate").isin(stale_days)
            domain_counts = self.names.read(days).filter(
                is_stale | (F.col("delivery") == label)
            )
            hits = [
                self._hits(filter_days(domain_counts, [day]), snapshots[day])
                for day in days
            ]

            def merge_hourly_counts(existing: DataFrame) -> DataFrame:
                combined = reduce(DataFrame.union, hits, existing.filter(~is_stale))
                by_hour = combined.groupBy(*combined.drop(*self.COUNTS).columns)
                return by_hour.agg(
                    *(F.sum(column).alias(column) for column in self.COUNTS)
                )

            self.hours.apply(label, merge_hourly_counts, days)

    def _hits(self, domain_counts: DataFrame, edition: ReleaseSnapshot) -> DataFrame:
        request_count = F.col("request_cnt")
        rank = F.col("rank")
        hit_cols = {
            "list_date": F.lit(edition.day).cast(DATE),
            "edition": F.lit(edition.key),
            "listed_cnt": F.when(
                rank <= DEFAULT_RULES.list_length, request_count
            ).otherwise(0),
            "top_100_cnt": F.when(rank <= _HEAD_LENGTH, request_count).otherwise(0),
        }
        return (
            domain_counts.join(edition.ranks, "domain", "left")
            .withColumns(hit_cols)
            .to(self.HOURS)
        )


def filter_forward_requests(requests: DataFrame) -> DataFrame:
    """Filter valid requests to parsed forward lookups, with `domain` and `ip` columns."""
    forward_lookups = select_parsed_pairs(requests).filter(is_forward_lookup("domain"))
    return forward_lookups.select("request_id", "received_ts", "ts", *PAIR_KEY)


def stream_eligibility_crossings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track which domains are eligible for the day's vote, and when they became eligible."""
    root = f"{resolve_output_folder(spark, out_dir)}/stream_eligibility_crossings"
    job = EligibilityMonitor(spark, root)
    return job.run(filter_forward_requests(read_request_stream(spark, data_dir)), every)


def stream_trailing_hour_top(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Rank the top ten domains by distinct clients in the trailing hour, per ten-minute slot."""
    job = TrailingHourTopMonitor(
        spark, f"{resolve_output_folder(spark, out_dir)}/stream_trailing_hour_top"
    )
    return job.run(filter_forward_requests(read_request_stream(spark, data_dir)), every)


def stream_list_hit_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the latest list's hourly traffic coverage, to detect when it goes stale."""
    job = ListHitRateMonitor(
        spark, f"{resolve_output_folder(spark, out_dir)}/stream_list_hit_rate", data_dir
    )
    return job.run(filter_forward_requests(read_request_stream(spark, data_dir)), every)

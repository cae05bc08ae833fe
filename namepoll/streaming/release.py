"""Streaming job that publishes each day's release from the live log once its deadline passes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepoll.operators.request_log import roll_up_access, roll_up_slots, roll_up_trends
from namepoll.operators.suffixes import SuffixRules
from namepoll.operators.traffic import Traffic
from namepoll.operators.vote import Vote
from namepoll.plans.inputs import read_suffix_rules
from namepoll.rules import DEFAULT_RULES, VoteRules
from namepoll.sources.days import append_missing, list_stored_days
from namepoll.sources.deliveries import BatchLog
from namepoll.sources.releases import TOP_LIST, ReleaseStore
from namepoll.sources.schemas import BIGINT, DATE, INT, TEXT, TIMESTAMP, columns
from namepoll.sources.scratch import resolve_output_folder, store
from namepoll.streaming.job import StreamJob, read_request_stream

_COLLECTED_SCHEMA = columns(
    request_id=BIGINT, ts=TIMESTAMP, fqdn=TEXT, client_ip=TEXT, rtype=INT, pdate=DATE
)
_PUBLISHED_MARKER = "_published"


class ContinuousRelease(StreamJob):
    """Buffers each day's requests until `grace` after the day ends, then publishes its lists.

    Deadlines are measured against `received_ts`, not the wall clock. Requests received after the
    deadline go to `missed_deadline`. An on-time request read in a later batch reopens its day.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        releases: ReleaseStore,
        suffixes: SuffixRules,
        rules: VoteRules = DEFAULT_RULES,
        grace: timedelta = timedelta(hours=2),
    ):
        super().__init__(spark, root)
        self.releases = releases
        self.suffixes = suffixes
        self.rules = rules
        self.grace = grace
        self._collected = BatchLog(spark, f"{root}/collected", _COLLECTED_SCHEMA)

    def process(self, batch: DataFrame, label: str) -> None:
        first_open_day = F.to_date(F.col("received_ts") - F.lit(self.grace))
        is_on_time = F.col("pdate") >= first_open_day
        append_missing(
            store(batch.filter(~is_on_time)),
            f"{self.root}/missed_deadline",
            "request_id",
        )
        self._collected.put(label, batch.filter(is_on_time))
        self.close_days(before=batch.agg(F.max(first_open_day)).first()[0] or date.min)

    def close_days(self, before: date = date.max) -> None:
        """Publish each day earlier than `before` that has requests not yet reflected in its list."""
        markers = {
            day: self._collected.last_folder(day) / _PUBLISHED_MARKER
            for day in list_stored_days(self.spark, self._collected.root)
            if day < before
        }
        pending_days = [day for day, marker in markers.items() if not marker.exists()]
        if not pending_days:
            return
        requests = self._collected.read(pending_days)
        access = store(roll_up_access(requests, self.suffixes))
        tables = roll_up_trends(access), access, roll_up_slots(requests)
        vote = Vote.on(Traffic.from_tables(*tables, self.rules), self.rules)
        self.releases.publish(vote.ranking, self.rules.list_length, pending_days)
        for day in pending_days:
            markers[day].touch()

    def finish(self) -> None:
        self.close_days()

    def result(self) -> DataFrame:
        return self.releases.read(TOP_LIST)


def stream_daily_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    rules: VoteRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish each day's lists once the log reaches 02:00 on the following day.

    Without `every`, the log is treated as complete and all open days are published at the end.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    suffixes = read_suffix_rules(spark, data_dir)
    releases = ReleaseStore(spark, out_dir)
    job = ContinuousRelease(
        spark, f"{out_dir}/stream_daily_release", releases, suffixes, rules
    )
    return job.run(read_request_stream(spark, data_dir), every)

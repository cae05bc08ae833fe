"""Exactly-once updates and upserts for plain Parquet tables."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namepoll.sources.days import (
    Days,
    day_partition_path,
    collect_distinct_days,
    filter_days,
    read_days,
    read_partitions,
    overwrite_partitions,
    list_stored_days,
    write_empty_output,
)
from namepoll.sources.filesystem import SharedPath
from namepoll.sources.schemas import drop_fields

MergeFunction = Callable[[DataFrame], DataFrame]

_PENDING_MARKER_PREFIX = "_complete_for_"
_COMPACTED_LAYER = 16


class StoredTable:
    """A single-writer Parquet table in `root/rows` that applies each labelled change exactly once.

    A change is fully staged in `root/pending`, and its files then replace those of the affected
    partitions. A failure during staging leaves the table unchanged; an interrupted commit is
    completed before the next change. Committed labels are recorded in `root/applied`.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._rows = f"{root}/rows"
        self._pending = SharedPath(spark, f"{root}/pending")
        self._applied = SharedPath(spark, f"{root}/applied")

    def days(self) -> list[date]:
        """Return the table's partition dates."""
        return (
            list_stored_days(self.spark, self._rows)
            if self._applied.has_entries()
            else []
        )

    def read(self, days: Days = None) -> DataFrame:
        """Read the table. The `days` filter applies only if it has a `pdate` column."""
        if "pdate" not in self.schema.names and self._applied.has_entries():
            return self.spark.read.schema(self.schema).parquet(self._rows)
        return read_days(self.spark, self._rows, self.schema, days)

    def applied_labels(self) -> list[str]:
        """Return the labels of all committed changes."""
        return self._applied.entries()

    def has_applied(self, label: str) -> bool:
        """Return whether the change with this label has been committed."""
        return (self._applied / label).exists()

    def apply(
        self, label: str, transform: Callable[[DataFrame], DataFrame], days: Days = None
    ) -> None:
        """Overwrite `days` with `transform(existing rows)`, unless `label` is already committed."""
        self.finish_pending()
        if self.has_applied(label):
            return
        writer = transform(self.read(days)).to(self.schema).write.mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "static")
        partition_col = "pdate" if "pdate" in self.schema.names else None
        writer.parquet(self._pending.address, partitionBy=partition_col)
        (self._pending / f"{_PENDING_MARKER_PREFIX}{label}").touch()
        self.finish_pending()

    def upsert(
        self, label: str, updates: DataFrame, merge: MergeFunction, days: Days = None
    ) -> None:
        """Upsert `updates`, which must fall within `days`; `merge` reduces to one row per key."""
        self.apply(label, lambda existing: merge(existing.unionByName(updates)), days)

    def finish_pending(self) -> None:
        """Commit any change that is fully staged but not yet applied."""
        for marker in self._pending.entries(f"{_PENDING_MARKER_PREFIX}*"):
            label = marker.removeprefix(_PENDING_MARKER_PREFIX)
            if not self.has_applied(label):
                for staged_dir in self._pending.leaves():
                    self._move_in(staged_dir)
                (self._applied / label).touch()

    def _move_in(self, staged_dir: SharedPath) -> None:
        files = staged_dir.entries("part-*")
        cleared_marker = staged_dir / "_cleared"
        target = SharedPath(
            self.spark, self._rows + staged_dir.address[len(self._pending.address) :]
        )
        if files and target.exists() and not cleared_marker.exists():
            write_empty_output(target, drop_fields(self.schema, "pdate"))
        cleared_marker.touch()
        for name in files:
            (staged_dir / name).move_to(target / name)


class LayeredTable:
    """A merge-on-read table for frequent upserts that avoids rewriting a whole day each time.

    Each day is stored as layers in `root/rows/pdate=DAY/layer=K`, each with one row per key. An
    upsert writes to the lowest free layer, merging in all layers below it. It then commits the
    active layers to `root/applied` and truncates the superseded ones. Over 144 upserts a row is
    written at most eight times. Interruptions are safe because an active layer is never
    overwritten. Reading the table as plain Parquet does not double count, and a compacted day has
    one row per key.

    Args:
        merge: Reduces rows to one per key. Merging incrementally must equal merging all at once.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, merge: MergeFunction
    ):
        self.spark = spark
        self.schema = schema
        self.merge = merge
        self._rows = f"{root}/rows"
        self._applied = f"{root}/applied"

    def days(self) -> list[date]:
        """Return the table's partition dates."""
        return list_stored_days(self.spark, self._applied)

    def read(self, days: Days = None, keys: DataFrame | None = None) -> DataFrame:
        """Read one row per key for `days`, filtering to `keys`, if given, before merging."""
        active_layers = {
            day: self._layers_in_use(day)
            for day in (self.days() if days is None else days)
        }
        df = self._read_layers(active_layers)
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi")
        return (
            self.merge(df)
            if any(len(layers) > 1 for layers in active_layers.values())
            else df
        )

    def upsert(self, label: str, updates: DataFrame) -> list[date]:
        """Upsert into each day that has not committed `label`, and return all days in `updates`."""
        days = collect_distinct_days(updates)
        pending_days = [
            day for day in days if not self._records(day).has_entries(f"*@{label}")
        ]
        self._merge_into(
            {day: self._free_layer(day, 0) for day in pending_days},
            label,
            filter_days(updates, pending_days),
        )
        self._empty_absorbed(days)
        return days

    def compact(self, days: Sequence[date]) -> None:
        """Compact each of `days` into a single layer that small upserts will not rewrite."""
        pending_days = [day for day in days if len(self._layers_in_use(day)) > 1]
        self._merge_into(
            {day: self._free_layer(day, _COMPACTED_LAYER) for day in pending_days},
            "",
            None,
        )
        self._empty_absorbed(days)

    def _merge_into(
        self, targets: Mapping[date, int], label: str, updates: DataFrame | None
    ) -> None:
        """Merge `updates` and lower layers into each day's target layer, or all layers if None."""
        if not targets:
            return
        active_layers = {day: set(self._layers_in_use(day)) for day in targets}
        source_layers = (
            active_layers
            if updates is None
            else {day: set(range(targets[day])) for day in targets}
        )
        existing = self._read_layers(source_layers)
        merged = self.merge(
            existing if updates is None else existing.unionByName(updates)
        ).to(self.schema)
        layer_by_day = F.map_from_arrays(
            F.lit(list(targets)), F.lit(list(targets.values()))
        )
        merged = merged.withColumn("layer", layer_by_day[F.col("pdate")])
        overwrite_partitions(merged, self._rows, ["pdate", "layer"])
        for day, target in targets.items():
            layers = "-".join(
                map(str, sorted(active_layers[day] - source_layers[day] | {target}))
            )
            commit_log = self._records(day)
            (commit_log / f"{len(commit_log.entries()):09d}-{layers}@{label}").touch()

    def _empty_absorbed(self, days: Sequence[date]) -> None:
        for day in days:
            partition_dir = SharedPath(self.spark, day_partition_path(self._rows, day))
            active_dirs = {f"layer={layer}" for layer in self._layers_in_use(day)}
            for name in set(partition_dir.entries("layer=*")) - active_dirs:
                if not (marker := partition_dir / f"{name}/_emptied").exists():
                    write_empty_output(
                        partition_dir / name, drop_fields(self.schema, "pdate")
                    )
                    marker.touch()

    def _records(self, day: date) -> SharedPath:
        return SharedPath(self.spark, day_partition_path(self._applied, day))

    def _layers_in_use(self, day: date) -> list[int]:
        latest_commit = max(self._records(day).entries(), default="")
        return [int(layer) for layer in latest_commit.partition("@")[0].split("-")[1:]]

    def _free_layer(self, day: date, min_layer: int) -> int:
        active_layers = self._layers_in_use(day)
        return next(layer for layer in count(min_layer) if layer not in active_layers)

    def _read_layers(self, layers_by_day: Mapping[date, Iterable[int]]) -> DataFrame:
        paths = [
            f"{day_partition_path(self._rows, day)}/layer={layer}"
            for day in layers_by_day
            for layer in layers_by_day[day]
        ]
        return read_partitions(self.spark, self._rows, paths, self.schema, "parquet")

"""Utilities for running NumPy code over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namepoll.sources.filesystem import SharedPath
from namepoll.sources.scratch import new_application_path

Columns = Mapping[str, object]

# Keep batches small: NumPy needs about 30 bytes of working memory per byte of text.
MAX_BATCH_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Number of array elements per row when shuffling partial sums.
_BLOCK_SIZE = 1 << 16

_prepared_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers so they can import it without installing it.

    Also set a small Arrow batch size to limit worker memory, unless the session already sets one.
    """
    spark.conf.set(
        _BATCH_SETTING, spark.conf.get(_BATCH_SETTING, str(8 * MAX_BATCH_BYTES))
    )
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc.applicationId in _prepared_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    zip_path = SharedPath(spark, new_application_path(spark, ".zip"))
    zip_path.write_bytes(buffer.getvalue())
    sc.addPyFile(zip_path.uri())
    _prepared_app_ids.add(sc.applicationId)


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `MAX_BATCH_BYTES` in `column`."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
            sizes = pc.multiply(
                pc.list_value_length(values), values.type.value_type.byte_width
            )
        else:
            sizes = pc.binary_length(values)
        chunk_ids = (
            np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // MAX_BATCH_BYTES
        )
        offsets = np.append(run_starts(chunk_ids), len(chunk_ids))
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield batch.slice(start, end - start)


def map_batches(
    rows: DataFrame,
    column: str,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `compute` to each chunk of rows. It must return the `schema` columns keyed by name."""
    prepare_workers(rows.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, column):
            yield to_record_batch(compute(chunk), arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each group's batches through `compute`, which yields the columns of `schema`."""
    prepare_workers(rows.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            yield to_record_batch(columns, arrow_schema)

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def sum_arrays(
    rows: DataFrame,
    column: str,
    compute: Callable[[pa.RecordBatch], Mapping[str, np.ndarray]],
) -> dict[str, np.ndarray]:
    """Apply `compute` to each chunk and return flattened element-wise sums of its arrays by name.

    Each task computes partial sums, which are then reduced block by block across the cluster.
    Only one array per name is collected to the driver, regardless of input size.
    """
    prepare_workers(rows.sparkSession)
    schema = "name string, start long, numbers binary"
    arrow_schema = ddl_to_arrow_schema(schema)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for chunk in split_batches(batches, column):
            for name, array in compute(chunk).items():
                if name not in sums:
                    sums[name] = np.zeros(array.size)
                sums[name] += array.ravel()
        for name, total in sums.items():
            for start in range(0, len(total), _BLOCK_SIZE):
                block = total[start : start + _BLOCK_SIZE].tobytes()
                yield to_record_batch(
                    {"name": [name], "start": [start], "numbers": [block]}, arrow_schema
                )

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = 0
        for batch in batches:
            total += sum(map(np.frombuffer, batch["numbers"].to_pylist()))
        yield batch.slice(0, 1).to_pydict() | {"numbers": [total.tobytes()]}

    blocks_df = map_groups(
        rows.mapInArrow(sum_partition, schema),
        ["name", "start"],
        merge_partial_sums,
        schema,
    )
    blocks_by_name: dict[str, list[np.ndarray]] = {}
    for name, _, block in sorted(blocks_df.collect()):
        blocks_by_name.setdefault(name, []).append(np.frombuffer(block))
    return {name: np.concatenate(blocks_by_name[name]) for name in blocks_by_name}


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(columns), arrow_schema)


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.schema.names, batch.columns))


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` into consecutive runs of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run sizes to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run sizes into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)

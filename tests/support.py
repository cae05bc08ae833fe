"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namepoll.definitions import load_sql_definition
from namepoll.sources.schemas import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a new session on the same SparkContext with the given settings."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_or_ddl: str | StructType
) -> DataFrame:
    """Create a DataFrame from rows via Arrow, so no Python workers are needed."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows as one Parquet file with the declared schema of `table_name`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table_name]), path)


def write_partitioned_tables(
    directory: Path, tables: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write traffic tables partitioned by day and, if present, slot. Return their `data_dir`."""
    for name, rows in tables.items():
        table = _to_arrow_table(rows, SCHEMAS[name])
        days = pa.array([f"{day:%Y%m%d}" for day in table["pdate"].to_pylist()])
        table = table.drop_columns("pdate").append_column("pdate", days)
        partition_cols = [
            column for column in ("pdate", "pnum") if column in table.column_names
        ]
        pq.write_to_dataset(table, directory / name, partition_cols)
    return str(directory)


def write_tables(directory: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write unpartitioned input tables and return their `data_dir`."""
    for name, rows in tables.items():
        write_rows(directory / f"{name}.parquet", name, rows)
    return str(directory)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view per unpartitioned table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def collect_rounded_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, with floats rounded to six decimals."""
    return sorted(
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in df.collect()
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"got {tuple(actual_row)}, expected {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the SQL result. Return the row count."""
    sql_schema = run_sql(data_dir, f"DESCRIBE {sql}")
    dtypes = [
        (name, _SPARK_TYPES.get(sql_type, sql_type.lower()))
        for name, sql_type, *_ in sql_schema
    ]
    assert df.dtypes == dtypes, f"got {df.dtypes}, expected {dtypes}"
    expected = run_sql(data_dir, sql)
    assert_same_rows(df.collect(), expected)
    return len(expected)


def assert_matches_sql_definition(
    df: DataFrame, data_dir: str, definition_name: str
) -> int:
    return assert_matches_sql(df, data_dir, load_sql_definition(definition_name))


def get_data_file_mtimes(
    directory: Path | str, pattern: str = "part-*"
) -> dict[str, int]:
    """Map each data file under a directory to its modification time in nanoseconds."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in sorted(Path(directory).rglob(pattern))
    }


def read_lines(directory: Path | str) -> list[str]:
    """Read the lines of all data files under a directory, in path order."""
    content = b"".join(
        Path(file).read_bytes() for file in get_data_file_mtimes(directory)
    )
    return content.decode().split("\n")[:-1]


def read_single_file_lines(directory: Path | str) -> list[str]:
    """Assert that a directory contains exactly one data file and return its lines."""
    assert len(get_data_file_mtimes(directory)) == 1
    return read_lines(directory)


class Stop(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping(owner: object, name: str, at_call: int = 1) -> Iterator[None]:
    """Patch a function or method to raise `Stop` instead of running call number `at_call`."""
    original = getattr(owner, name)
    call_counter = count(1)

    def crash_once(*args, **kwargs):
        if next(call_counter) == at_call:
            raise Stop(name)
        return original(*args, **kwargs)

    with patch.object(owner, name, crash_once):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-11)
    return actual == expected

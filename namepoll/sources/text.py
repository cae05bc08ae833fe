"""TSV serialization for lists: one line per domain, domain first, with no header or quoting.

Domains are written unchanged, except for characters that would break the format. Tabs, line breaks
and a leading byte order mark use the decimal escapes of DNS zone files, as does any backslash that
could be mistaken for the start of an escape sequence.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namepoll.sources.days import Days, read_days, write_days
from namepoll.sources.schemas import BIGINT, DATE, DOUBLE, TEXT, columns

RANKING_FIELDS = columns(domain=TEXT, score=DOUBLE, rank=BIGINT)
ELIGIBLE_FIELDS = columns(domain=TEXT, req=BIGINT, ip=BIGINT)

_ESCAPES = {"\t": r"\009", "\n": r"\010", "\r": r"\013"}
_ESCAPED_BACKSLASH = r"\092"
_ORDER_MARK = "\N{BYTE ORDER MARK}"
_ESCAPED_ORDER_MARK = r"\239\187\191"
_AMBIGUOUS_BACKSLASH = r"\\(?=009|010|013|092|239\\187\\191)"
_SPECIAL_CHARACTER = rf"[\t\n\r\\{_ORDER_MARK}]"


def to_lines(df: DataFrame, schema: StructType) -> DataFrame:
    """Serialize each row to a TSV line in `value`, keeping `pdate`."""
    domain_field, *metrics = schema
    metric_cols = [
        F.col(field.name).cast(field.dataType).cast(TEXT) for field in metrics
    ]
    return df.select(
        "pdate",
        F.concat_ws("\t", _escape(domain_field.name), *metric_cols).alias("value"),
    )


def from_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse TSV lines into typed rows. This is the inverse of `to_lines`."""
    domain_field, *metrics = schema
    parts = F.col("parts")
    return lines_df.select("pdate", F.split("value", "\t").alias("parts")).select(
        "pdate",
        _unescape(parts[0]).alias(domain_field.name),
        *(
            parts[i].cast(field.dataType).alias(field.name)
            for i, field in enumerate(metrics, 1)
        ),
    )


def write_lists(
    df: DataFrame, root: str, schema: StructType = RANKING_FIELDS, days: Days = None
) -> None:
    """Write `df` as TSV partitioned by day, without repartitioning it."""
    write_days(to_lines(df, schema), root, days, form="text")


def write_rankings(ranking_df: DataFrame, root: str, days: Days = None) -> None:
    """Write each day's ranking as part files that are in rank order when sorted by file name."""
    write_lists(ranking_df.orderBy("pdate", "rank"), root, days=days)


def write_top_lists(
    top_list_df: DataFrame,
    root: str,
    schema: StructType = RANKING_FIELDS,
    days: Days = None,
) -> None:
    """Write each day's top list as one file in rank order. The list length bounds the task size."""
    sorted_df = top_list_df.repartition("pdate").sortWithinPartitions(
        "pdate", "rank", "domain"
    )
    write_lists(sorted_df, root, schema, days)


def read_lists(
    spark: SparkSession,
    root: str,
    schema: StructType = RANKING_FIELDS,
    days: Days = None,
) -> DataFrame:
    """Read TSV lists and parse them with `schema`."""
    return from_lines(
        read_days(spark, root, columns(value=TEXT, pdate=DATE), days, "text"), schema
    )


def _escape(column: str) -> Column:
    escaped = F.regexp_replace(
        column, _AMBIGUOUS_BACKSLASH, re.escape(_ESCAPED_BACKSLASH)
    )
    escaped = F.regexp_replace(
        escaped, rf"\A{_ORDER_MARK}", re.escape(_ESCAPED_ORDER_MARK)
    )
    for character, escape in _ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    return F.when(F.col(column).rlike(_SPECIAL_CHARACTER), escaped).otherwise(
        F.col(column)
    )


def _unescape(domain: Column) -> Column:
    escapes = {**_ESCAPES, _ORDER_MARK: _ESCAPED_ORDER_MARK, "\\": _ESCAPED_BACKSLASH}
    for character, escape in escapes.items():
        domain = F.replace(domain, F.lit(escape), F.lit(character))
    return domain

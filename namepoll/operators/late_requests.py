"""Upsert late-arriving requests into the access table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepoll.operators.request_log import ACCESS_KEY
from namepoll.operators.traffic import move_date_last
from namepoll.sources.schemas import BIGINT, DATE, INT, TEXT, columns

MERGED_ACCESS_SCHEMA = columns(
    pdate=DATE,
    fqdn=TEXT,
    sld=TEXT,
    client_ip=TEXT,
    rtype=INT,
    request_cnt=BIGINT,
    added_cnt=BIGINT,
)


def aggregate_access_by_key(daily_access: DataFrame) -> DataFrame:
    """Sum positive request counts per access key, dropping rows with a null key column."""
    valid_rows = daily_access.dropna(subset=ACCESS_KEY).filter(F.col("request_cnt") > 0)
    return valid_rows.groupBy(*move_date_last(ACCESS_KEY)).agg(
        F.min("sld").alias("sld"),
        F.sum("request_cnt").alias("request_cnt"),
        F.lit(0).alias("added_cnt"),
    )


def merge_late_requests(
    existing_access: DataFrame, late_access: DataFrame
) -> DataFrame:
    """Upsert aggregated late requests; existing keys accumulate counts and keep their `sld`."""
    late_access = late_access.withColumnsRenamed(
        {"sld": "late_sld", "request_cnt": "late_cnt"}
    )
    sld = F.when(F.col("request_cnt").isNull(), F.col("late_sld")).otherwise(
        F.col("sld")
    )
    joined = (
        existing_access.join(late_access, move_date_last(ACCESS_KEY), "full")
        .withColumn("sld", sld)
        .fillna(0)
    )
    updated_counts = {
        count_col: F.col(count_col) + F.col("late_cnt")
        for count_col in ("request_cnt", "added_cnt")
    }
    return joined.withColumns(updated_counts).select(*MERGED_ACCESS_SCHEMA.names)


def compute_batch_label(requests: DataFrame) -> str:
    """Return a deterministic batch label that depends only on the batch's request IDs."""
    checksum_expr = F.sum(F.xxhash64("request_id").cast("decimal(20,0)"))
    row_count, checksum = requests.agg(F.count("*"), checksum_expr).first()
    return f"requests-{row_count}-{int(checksum or 0) % 2**64:016x}"

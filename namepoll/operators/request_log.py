"""Build the three traffic tables from the raw request log.

The log has at-least-once delivery and duplicates are identical, so requests are deduplicated with
`distinct` or a distinct count. Both aggregate map-side, collapsing duplicates before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepoll.functions.names import normalize_name, is_nonempty_name
from namepoll.functions.slots import timestamp_to_slot
from namepoll.operators.suffixes import SuffixRules

ACCESS_KEY = ["pdate", "fqdn", "client_ip", "rtype"]
SLOT_KEY = ["pdate", "pnum", "fqdn", "client_ip", "rtype"]

# DNS limits: 253 characters per name, and 1 to 63 letters, digits, "-" or "_" per label.
_MAX_NAME_LENGTH = 253
_LABEL_PATTERN = "[a-z0-9_-]{1,63}+"
_VALID_NAME_PATTERN = rf"\A{_LABEL_PATTERN}(?:\.{_LABEL_PATTERN})*+\z"


def with_fqdn_and_date(log: DataFrame) -> DataFrame:
    """Add the normalized domain name `fqdn` and the request date `pdate`."""
    return log.withColumns(
        {"fqdn": normalize_name(F.col("qname")), "pdate": F.to_date("ts")}
    )


def usable_requests(log: DataFrame) -> DataFrame:
    """Keep requests with a timestamp, client IP, record type and name. Does not deduplicate."""
    valid = log.dropna(subset=["ts", "client_ip", "rtype"]).filter(
        is_nonempty_name(F.col("qname"))
    )
    return with_fqdn_and_date(valid)


def validate_requests(log: DataFrame) -> DataFrame:
    """Deduplicate requests and add a `verdict`, with the first failed check as `reason`.

    Rejected requests use their arrival date as `pdate`, since their event time may be invalid.
    """
    is_valid = F.col("reason").isNull()
    result_cols = {
        "verdict": F.when(is_valid, "accepted").otherwise("rejected"),
        "pdate": F.when(is_valid, F.col("pdate")).otherwise(F.to_date("received_ts")),
    }
    validated = with_fqdn_and_date(log.distinct()).withColumn(
        "reason", _rejection_reason()
    )
    return validated.withColumns(result_cols)


def count_requests(requests: DataFrame) -> DataFrame:
    """Count distinct valid requests per day, FQDN, client and record type as `request_cnt`."""
    return requests.groupBy(*ACCESS_KEY).agg(
        F.count_distinct("request_id").alias("request_cnt")
    )


def roll_up_access(requests: DataFrame, suffixes: SuffixRules) -> DataFrame:
    """Build `daily_access` from valid requests: counts with each FQDN's second-level domain."""
    counts = suffixes.with_sld(count_requests(requests), "fqdn")
    return counts.select("pdate", "fqdn", "sld", "client_ip", "rtype", "request_cnt")


def roll_up_slots(requests: DataFrame) -> DataFrame:
    """Build `interval_access` from valid requests: distinct queries per client and 10-minute slot."""
    return (
        requests.withColumn("pnum", timestamp_to_slot("ts"))
        .select(*SLOT_KEY)
        .distinct()
    )


def roll_up_trends(counts: DataFrame) -> DataFrame:
    """Build `daily_trends` from `count_requests`: requests and clients per FQDN and record type."""
    return counts.groupBy("pdate", "fqdn", "rtype").agg(
        F.sum("request_cnt").alias("request_cnt"), F.count("*").alias("client_cnt")
    )


def _rejection_reason() -> Column:
    fqdn = F.col("fqdn")
    return (
        F.when(F.col("ts").isNull(), "no_time")
        .when(F.col("client_ip").isNull(), "no_client")
        .when(F.col("rtype").isNull(), "no_rtype")
        .when(fqdn.isNull() | (fqdn == ""), "no_name")
        .when(F.length(fqdn) > _MAX_NAME_LENGTH, "name_too_long")
        .when(~fqdn.rlike(_VALID_NAME_PATTERN), "bad_label")
        .when(F.col("ts") > F.col("received_ts"), "clock_ahead")
    )

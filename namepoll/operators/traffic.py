"""Filter and aggregate the three traffic tables used as input to a vote.

Downstream operators use `domain` for the domain name, `ip` for the client and `req` for the request
count. Strings are compared as delivered, without normalization.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepoll.functions.names import is_forward_lookup
from namepoll.functions.slots import (
    is_valid_slot,
    merge_slot_masks,
    slot_count,
    slot_masks,
)
from namepoll.rules import DEFAULT_RULES, VoteRules
from namepoll.sources.buckets import bucket_if_needed

DOMAIN_KEY = ["pdate", "domain"]
CLIENT_KEY = ["pdate", "ip"]
PAIR_KEY = ["pdate", "domain", "ip"]


@dataclass(frozen=True)
class Traffic:
    """Input DataFrames for a vote. Domains and clients may be of any sortable type.

    Attributes:
        eligible: Eligible domains (`pdate, domain`). Duplicates have no effect.
        access: Request counts (`pdate, domain, sld, ip, req`). Duplicates are summed.
        slots: Request time slots (`pdate, domain, ip, pnum`). Duplicates have no effect.
    """

    eligible: DataFrame
    access: DataFrame
    slots: DataFrame

    @classmethod
    def from_tables(
        cls,
        daily_trends: DataFrame,
        daily_access: DataFrame,
        interval_access: DataFrame,
        rules: VoteRules = DEFAULT_RULES,
    ) -> "Traffic":
        """Filter the three input tables to eligible domains, valid access rows and valid slots."""
        return cls(
            eligible_names(daily_trends, rules).select(*DOMAIN_KEY),
            filter_valid_access(daily_access, rules),
            counted_slots(interval_access, rules),
        )


def move_date_last(key: Sequence[str]) -> list[str]:
    """Move `pdate` to the end of the key; Spark sorts faster with a high-cardinality column first."""
    return sorted(key, key=lambda column: column == "pdate")


def is_parsed(rules: VoteRules = DEFAULT_RULES) -> Column:
    """Return a predicate matching records that the feed parsed successfully."""
    return (
        F.lit(True)
        if rules.parsed_rtype is None
        else F.col("rtype") == rules.parsed_rtype
    )


def select_parsed_pairs(df: DataFrame, rules: VoteRules = DEFAULT_RULES) -> DataFrame:
    """Select parsed rows with non-null `fqdn` and `client_ip`, renamed to `domain` and `ip`."""
    has_keys = F.col("fqdn").isNotNull() & F.col("client_ip").isNotNull()
    renames = {"fqdn": "domain", "client_ip": "ip"}
    return df.filter(is_parsed(rules) & has_keys).withColumnsRenamed(renames)


def filter_valid_access(
    daily_access: DataFrame, rules: VoteRules = DEFAULT_RULES
) -> DataFrame:
    """Keep parsed access rows with a domain, a client and a positive request count."""
    valid_access = select_parsed_pairs(daily_access, rules).filter(
        F.col("request_cnt") > 0
    )
    return valid_access.select(
        "pdate", "domain", "sld", "ip", F.col("request_cnt").alias("req")
    )


def counted_slots(
    interval_access: DataFrame, rules: VoteRules = DEFAULT_RULES
) -> DataFrame:
    """Keep parsed slot rows with a domain, a client and an in-range slot number."""
    return (
        select_parsed_pairs(interval_access, rules)
        .filter(is_valid_slot())
        .select(*PAIR_KEY, "pnum")
    )


def forward_access(access: DataFrame) -> DataFrame:
    """Remove reverse DNS lookups from validated access rows."""
    return access.filter(is_forward_lookup("domain"))


def eligible_names(
    daily_trends: DataFrame, rules: VoteRules = DEFAULT_RULES
) -> DataFrame:
    """Return forward-lookup trend rows that meet both thresholds. Here `ip` is the client count."""
    meets_thresholds = (F.col("request_cnt") >= rules.min_requests) & (
        F.col("client_cnt") >= rules.min_clients
    )
    return daily_trends.filter(
        is_parsed(rules) & is_forward_lookup("fqdn") & meets_thresholds
    ).select(
        "pdate",
        F.col("fqdn").alias("domain"),
        F.col("request_cnt").alias("req"),
        F.col("client_cnt").alias("ip"),
    )


def filter_eligible(df: DataFrame, eligible: DataFrame) -> DataFrame:
    """Keep rows whose domain is eligible on that day."""
    return df.join(
        eligible.select(*DOMAIN_KEY), move_date_last(DOMAIN_KEY), "left_semi"
    ).select(*df.columns)


def aggregate_pair_requests(access: DataFrame) -> DataFrame:
    """Return the minimum `sld` and total requests per day, domain and client."""
    pairs = access.groupBy(*move_date_last(PAIR_KEY))
    return pairs.agg(F.min("sld").alias("sld"), F.sum("req").alias("req")).select(
        *access.columns
    )


def aggregate_slot_masks(slots: DataFrame) -> DataFrame:
    """Aggregate active slots into bitmasks per day, domain and client."""
    return (
        slots.select(*PAIR_KEY, *slot_masks())
        .groupBy(*move_date_last(PAIR_KEY))
        .agg(*merge_slot_masks())
    )


def compute_active_durations(slots: DataFrame) -> DataFrame:
    """Count distinct active slots (`ad`) per day, domain and client."""
    return aggregate_slot_masks(slots).select(*PAIR_KEY, slot_count().alias("ad"))


def aggregate_pair_activity(
    access: DataFrame, slots: DataFrame, *measures: Column, buckets: int = 0
) -> DataFrame:
    """Compute each pair's request count `req` (null if none) and active duration `ad` (0 if none).

    The tables are unioned and aggregated together. This needs one shuffle of partially aggregated
    rows, whereas aggregating them separately and joining needs two shuffles and two sorts.
    `measures` are extra columns derived from the pair's slot masks. If `buckets` is set, bucketing
    by domain replaces that shuffle and also avoids one in later joins on the domain.
    """
    unioned = slots.select(*PAIR_KEY, "pnum").unionByName(
        access.select(*PAIR_KEY, "req"), allowMissingColumns=True
    )
    unioned = bucket_if_needed(unioned, move_date_last(DOMAIN_KEY), buckets).select(
        *PAIR_KEY, "req", *slot_masks()
    )
    pairs = unioned.groupBy(*PAIR_KEY).agg(
        F.sum("req").alias("req"), *merge_slot_masks()
    )
    return pairs.select(*PAIR_KEY, "req", slot_count().alias("ad"), *measures)


def get_pairs_with_requests(
    access: DataFrame, slots: DataFrame, *measures: Column, buckets: int = 0
) -> DataFrame:
    """Return the rows of `aggregate_pair_activity` with a non-null request count."""
    return aggregate_pair_activity(access, slots, *measures, buckets=buckets).filter(
        F.col("req").isNotNull()
    )

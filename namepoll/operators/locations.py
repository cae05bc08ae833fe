"""Map IP addresses to CIDR blocks by longest prefix match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepoll.functions.addresses import hex_to_bits, ip_to_hex, ip_version
from namepoll.operators.skew import broadcast_if_small
from namepoll.sources.scratch import store

_CIDR_PATTERN = r"\A([^/]+)/([0-9]+)\z"


def locate_addresses(df: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    """Return each distinct `ip` with its `ip_version` and the columns of its most specific block.

    Each address is looked up once per prefix length in use (at most 129), which turns the range
    join into an equi-join.
    """
    blocks = store(_parse_networks(ip_blocks))
    length_counts = blocks.groupBy("ip_version", "length").count().collect()
    blocks = broadcast_if_small(blocks, sum(row["count"] for row in length_counts))

    def get_prefix_lengths(version: int) -> Column:
        return F.lit(
            [row.length for row in length_counts if row.ip_version == version]
        ).cast("array<int>")

    version = F.col("ip_version")
    prefix_lengths = F.when(version == 4, get_prefix_lengths(4)).when(
        version == 6, get_prefix_lengths(6)
    )
    addresses = _with_address_bits(df.select("ip").dropna().distinct(), "ip")
    candidates = addresses.withColumn("length", F.explode_outer(prefix_lengths))
    candidates = candidates.select(
        "ip", "ip_version", F.left("bits", "length").alias("network")
    )
    joined = candidates.join(blocks, ["ip_version", "network"], "left")
    longest_matches = joined.groupBy("ip", "ip_version").agg(
        F.max_by("block", "length").alias("block")
    )
    return longest_matches.select("ip", "ip_version", "block.*")


def _parse_networks(ip_blocks: DataFrame) -> DataFrame:
    """Parse valid CIDR blocks and deduplicate by network, keeping the smallest `ip_prefix`."""
    parsed = ip_blocks.select(
        F.struct("ip_prefix", "area", "carrier").alias("block"),
        F.regexp_extract("ip_prefix", _CIDR_PATTERN, 1).alias("address"),
        F.regexp_extract("ip_prefix", _CIDR_PATTERN, 2).try_cast("int").alias("length"),
    )
    valid_blocks = _with_address_bits(parsed, "address").filter(
        F.col("length") <= F.length("bits")
    )
    networks = valid_blocks.groupBy(
        "ip_version", "length", F.left("bits", "length").alias("network")
    )
    return networks.agg(F.min("block").alias("block"))


def _with_address_bits(df: DataFrame, address_col: str) -> DataFrame:
    return (
        df.withColumn("ip_version", ip_version(F.col(address_col)))
        .withColumn("digits", ip_to_hex(F.col(address_col), F.col("ip_version")))
        .withColumn("bits", hex_to_bits(F.col("digits")))
    )

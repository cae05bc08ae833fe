"""Column expressions for IPv4 and IPv6 address strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_GROUP = "[0-9a-fA-F]{1,4}+"
_GROUPS = f"(?:{_GROUP}(?::{_GROUP}){{0,6}}+)?+"
_NOT_EIGHT_GROUPS = "(?!(?::*+[^:]++){8})"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"
_IPV6 = rf"\A(?:{_GROUP}(?::{_GROUP}){{7}}|{_NOT_EIGHT_GROUPS}{_GROUPS}::{_GROUPS})\z"
_IPV4_OCTETS, _IPV6_GROUPS = 4, 8

# Subnets are /24 for IPv4 and /48 for IPv6.
_SUBNET_OCTETS, _SUBNET_GROUPS = 3, 3


def ip_version(address: Column) -> Column:
    """Return the IP version (4 or 6), or null for a malformed address.

    IPv4 octets must not have leading zeros, and IPv6 must use only hexadecimal groups.
    """
    return F.when(address.rlike(_IPV4), 4).when(address.rlike(_IPV6), 6)


def ip_to_hex(address: Column, version: Column) -> Column:
    """Normalize an address of a known version to 8 (IPv4) or 32 (IPv6) hex digits."""
    return F.when(version == 4, _ipv4_to_hex(address)).when(
        version == 6, _ipv6_to_hex(address)
    )


def hex_to_bits(digits: Column) -> Column:
    """Convert up to 32 hex digits to a bit string for network prefix matching."""
    words = (F.conv(F.substring(digits, start, 8), 16, 2) for start in range(1, 32, 8))
    return F.left(
        F.concat_ws("", *(F.lpad(word, 32, "0") for word in words)),
        F.length(digits) * 4,
    )


def subnet_key(address: Column) -> Column:
    """Return the subnet key for an address. Each malformed address gets its own key."""
    ipv4_prefix = F.substring_index(address, ".", _SUBNET_OCTETS)
    ipv6_prefix = _ipv6_to_hex(address, _SUBNET_GROUPS)
    return (
        F.when(address.rlike(_IPV4), F.concat(F.lit("4/"), ipv4_prefix))
        .when(address.rlike(_IPV6), F.concat(F.lit("6/"), ipv6_prefix))
        .otherwise(F.concat(F.lit("?/"), address))
    )


def _ipv4_to_hex(address: Column) -> Column:
    octets = _first_fields(address, ".", _IPV4_OCTETS)
    return F.concat(*(F.lpad(F.hex(octet.try_cast("int")), 2, "0") for octet in octets))


def _ipv6_to_hex(address: Column, num_groups: int = _IPV6_GROUPS) -> Column:
    """Expand `::` and return the first `num_groups` groups as zero-padded uppercase hex."""
    num_colons = F.length(address) - F.length(F.replace(address, F.lit(":")))
    expanded = F.replace(
        address, F.lit("::"), F.repeat(F.lit(":"), _IPV6_GROUPS + 1 - num_colons)
    )
    padded = (
        F.lpad(group, 4, "0") for group in _first_fields(expanded, ":", num_groups)
    )
    return F.upper(F.concat(*padded))


def _first_fields(text: Column, separator: str, count: int) -> list[Column]:
    prefixes = (F.substring_index(text, separator, n) for n in range(1, count + 1))
    return [F.substring_index(prefix, separator, -1) for prefix in prefixes]

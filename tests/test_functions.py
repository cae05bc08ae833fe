"""Test column expressions against plain Python. All domain names and IP addresses are synthetic."""

import ipaddress
from decimal import Decimal
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from namepoll.functions import addresses, names, scoring, slots
from namepoll.operators.suffixes import SuffixRules
from tests import awkward
from tests.support import create_dataframe


def evaluate(spark, values, expression):
    """Evaluate an expression over the string column `value` and map each input to its result."""
    df = create_dataframe(spark, [(value,) for value in values], "value string")
    return dict(df.select("value", expression).collect())


def generate_address_variants(count):
    """Yield IP addresses in various formats, each followed by a copy with one random edit."""
    rng = Random(3)
    for _ in range(count):
        groups = [rng.choice([0, 0, 1, 0xAB, 0xFFFF]) for _ in range(8)]
        ipv6 = ipaddress.IPv6Address(":".join(f"{group:x}" for group in groups))
        ipv4 = ipaddress.IPv4Address(rng.getrandbits(32))
        text = rng.choice([str(ipv4), str(ipv6), ipv6.exploded.upper()])
        index = rng.randrange(len(text))
        yield text
        yield text[:index] + rng.choice([*":.0 g9", "", "::"]) + text[
            index + rng.randrange(2) :
        ]


def parse_ip_address(text):
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return None
    return None if address.version == 6 and "." in text else address


def test_ip_parsing_matches_standard_library(spark):
    texts = [
        *awkward.CLIENTS,
        *generate_address_variants(1500),
        "1:2:3:4:5:6:7::",
        "1:2:3:4::5:6:7:8",
    ]
    df = create_dataframe(spark, [(text,) for text in texts], "ip string")
    df = df.withColumn("version", addresses.ip_version(F.col("ip")))
    df = df.withColumn("digits", addresses.ip_to_hex(F.col("ip"), F.col("version")))
    df = df.select("ip", "version", addresses.hex_to_bits(F.col("digits")))
    for text, version, bits in df.collect():
        if address := parse_ip_address(text):
            assert (version, bits) == (address.version, f"{address:b}"), text
        else:
            assert (version, bits) == (None, None), text


def test_subnet_key_is_independent_of_address_notation(spark):
    groups = [
        ["10.0.0.1", "10.0.0.255"],
        ["10.0.1.1"],
        ["2001:db8::1", "2001:0DB8:0:FFFF:0:0:0:2"],
        ["2001:db8:1::"],
        ["10.0.0.01"],
        ["10.0.0"],
        ["4/10.0.0"],
    ]
    subnet_by_ip = evaluate(
        spark, sum(groups, []), addresses.subnet_key(F.col("value"))
    )
    assert [len({subnet_by_ip[ip] for ip in group}) for group in groups] == [1] * len(
        groups
    )
    assert len(set(subnet_by_ip.values())) == len(groups)


def test_normalize_name_changes_only_outer_spaces_ascii_case_and_one_trailing_dot(
    spark,
):
    expected = {
        "  WWW.Site.TEST. ": "www.site.test",
        "a.test..": "a.test.",
        "a.test .": "a.test ",
        "\tA.test.\n": "\ta.test.\n",
        "\N{KELVIN SIGN}K.Test": "\N{KELVIN SIGN}k.test",
        " . ": "",
        "..": ".",
        " ": "",
        None: None,
    }
    assert evaluate(spark, expected, names.normalize_name(F.col("value"))) == expected
    is_nonempty = evaluate(spark, expected, names.is_nonempty_name(F.col("value")))
    assert all(bool(is_nonempty[name]) == bool(expected[name]) for name in expected)


def test_second_level_domains_follow_suffix_rules(spark):
    expected_slds = {
        "www.site.test": "site.test",
        "www.shop.co.test": "shop.co.test",
        "a.shop.co.test": None,
        "taco.test": "taco.test",
        "co.test": None,
        "z.y.x.wild.test": "y.x.wild.test",
        "x.wild.test": None,
        "wild.test": "wild.test",
        "www.town.wild.test": "town.wild.test",
        "a.town.wild.test": "town.wild.test",
        "m.a.b.c.test": "m.a.b.c.test",
        "www.site.nowhere": "site.nowhere",
        "nowhere": None,
        "a..site.test": None,
    }
    rules = SuffixRules(
        create_dataframe(spark, awkward.tables()["suffix_rules"], "suffix_rule string")
    )
    df = create_dataframe(spark, [(name,) for name in expected_slds], "name string")
    assert dict(rules.with_sld(df, "name").collect()) == expected_slds


def test_slot_masks_match_python_sets(spark):
    rng = Random(5)
    samples = [rng.choices(range(144), k=rng.randrange(1, 300)) for _ in range(50)]
    samples += [
        [0],
        [143],
        [47, 48],
        [95, 96, 96],
        [47, 96],
        range(0, 144, 2),
        range(144),
    ]
    rows = [(key, slot) for key, sample in enumerate(samples) for slot in sample]
    masks_df = create_dataframe(spark, rows, "key int, pnum int").select(
        "key", *slots.slot_masks()
    )
    metrics = [
        slots.slot_count(),
        slots.first_slot(),
        slots.last_slot(),
        slots.longest_run(),
    ]
    metrics += [slots.active_share(30), slots.active_share(480)]
    merged_df = masks_df.groupBy("key").agg(*slots.merge_slot_masks())
    for key, *actual in merged_df.select("key", *metrics).collect():
        active = set(samples[key])
        run_lengths = [
            len(list(run))
            for is_active, run in groupby(range(144), active.__contains__)
            if is_active
        ]
        shares = [
            len({slot // size for slot in active}) / (144 // size) for size in (3, 48)
        ]
        assert actual == [
            len(active),
            min(active),
            max(active),
            max(run_lengths),
            *shares,
        ]


@pytest.mark.parametrize("minutes", [0, 15, 50, 1440])
def test_active_share_rejects_invalid_period_lengths(minutes):
    with pytest.raises(ValueError, match=str(minutes)):
        slots.active_share(minutes)


def test_exact_sum_preserves_precision_beyond_64_bits(spark):
    units_df = spark.range(1000).select((F.lit(10**18) - F.col("id")).alias("units"))
    total = units_df.agg(scoring.exact_sum(F.col("units"))).first()[0]
    assert total == Decimal(sum(10**18 - i for i in range(1000))) / 10**12


def test_log_scale_returns_null_when_maximum_is_zero(spark):
    assert spark.range(1).select(scoring.log_scale("id", "id")).first()[0] is None

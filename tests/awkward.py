"""Small input tables covering edge cases. All values, valid or malformed, are synthetic."""

from datetime import date, datetime, time, timedelta
from functools import cache
from random import Random

# Includes a leap day and a gap before the last day.
DAYS = [date(2024, 2, 27) + timedelta(offset) for offset in (0, 1, 2, 3, 5)]

GATEWAY = "203.0.113.53"
CLIENTS = [
    *(f"10.0.{network}.{host}" for network in range(4) for host in range(1, 8)),
    *(
        "2001:db8::1",
        "2001:DB8:0:0:0:0:0:1",
        "2001:db8:1:2::",
        "::",
        "0.0.0.0",
        "255.255.255.255",
    ),
    *(
        "10.0.0.01",
        "10.0.0.1 ",
        "10.0.0.1:53",
        "10.0.0.1\n",
        "::ffff:10.0.0.1",
        "4/10.0.0",
        "",
    ),
]
NAMES = [
    *(f"{host}.site{site}.test" for site in range(5) for host in ("www", "api", "cdn")),
    *(
        "WWW.Site0.test",
        "www.site0.test.",
        " www.site1.test ",
        "a..site2.test",
        "test",
        "",
        ".",
    ),
    *(
        "shop.co.test",
        "co.test",
        "a.b.wild.test",
        "b.wild.test",
        "www.town.wild.test",
        "x.nowhere",
    ),
    *("4.3.2.1.in-addr.arpa", "X.ARPA", "arpa", "www.arpanet.test", "x" * 64 + ".test"),
    *(
        "É.test",
        "é.test",
        "\N{FULLWIDTH LATIN SMALL LETTER A}.test",
        "\N{HEDGEHOG}.test",
    ),
    *(
        'say "hi".test',
        "tab\t.test",
        "line\n.test",
        "return.test\r",
        "back\\009.test",
        "null",
    ),
    *("\N{BYTE ORDER MARK}mark.test", "long." * 51 + "test"),
]
SUFFIX_RULES = [
    "test",
    "co.test",
    "*.wild.test",
    "!town.wild.test",
    "arpa",
    "a.*.*.test",
    "unused",
]

_SLOTS = [0, 1, 2, 47, 48, 95, 96, 143]


@cache
def tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = Random(7)
    access_rows = _make_daily_access(rng)
    return {
        "daily_trends": _inject_duplicates_and_nulls(
            rng, _make_daily_trends(rng), nullable=4
        ),
        "daily_access": _inject_duplicates_and_nulls(rng, access_rows, nullable=5),
        "interval_access": _inject_duplicates_and_nulls(
            rng, _make_interval_access(rng, access_rows), nullable=3
        ),
        "dns_requests": _make_dns_requests(rng),
        "ranking_archive": _make_ranking_archive(rng),
        "peer_lists": _make_peer_lists(rng),
        "domain_categories": _make_domain_categories(rng),
        "client_reviews": _make_client_reviews(rng),
        "suffix_rules": [(rule,) for rule in SUFFIX_RULES],
        "ip_blocks": _make_ip_blocks(),
        **_make_purchase_tables(rng),
    }


def _inject_duplicates_and_nulls(
    rng: Random, rows: list[tuple], nullable: int
) -> list[tuple]:
    """Return `rows` with some duplicates added and random nulls in the first `nullable` columns."""
    return [
        tuple(
            None if i < nullable and rng.random() < 0.015 else x
            for i, x in enumerate(row)
        )
        for row in rows + rng.sample(rows, len(rows) // 15)
    ]


def _random_rtype(rng: Random) -> int:
    return rng.choices([1, 0, 28], [20, 1, 1])[0]


def _make_daily_trends(rng: Random) -> list[tuple]:
    counts = [-1, 14, 15, 15, 16, 60, 60, 120, 2000, 2000]
    return [
        (name, _random_rtype(rng), rng.choice(counts), rng.choice(counts), day)
        for day in DAYS
        for name in NAMES[1:] + rng.sample(NAMES, 8)
    ]


def _make_daily_access(rng: Random) -> list[tuple]:
    rows = []
    for day in DAYS:
        pairs = [(name, GATEWAY) for name in NAMES]
        pairs += [
            (name, ip) for ip in CLIENTS for name in NAMES[:2] + rng.sample(NAMES, 8)
        ]
        for name, ip in pairs:
            sld = rng.choices(
                [".".join(name.split(".")[-2:]), "in-addr.arpa"], [30, 1]
            )[0]
            request_count = rng.choice([-2, 0, 1, 1, 1, 2, 3, 3, 7, 7, 40, 2**40])
            rows.append(
                (
                    name,
                    None if ip == "::" else sld,
                    ip,
                    _random_rtype(rng),
                    request_count,
                    day,
                )
            )
        coordinated_pairs = [
            (name, f"10.9.9.{host}")
            for host in range(7)
            for name in NAMES[host % 3 : 14]
        ]
        flood_pairs = [(f"r{day.day % 3}-{i}.flood.test", GATEWAY) for i in range(22)]
        rows += [
            (name, name.split(".", 1)[1], ip, 1, 1, day)
            for name, ip in coordinated_pairs + flood_pairs
        ]
    return [
        *rows,
        ("1.in-addr.arpa", "in-addr.arpa", GATEWAY, 1, 5, DAYS[-1] + timedelta(9)),
    ]


def _make_interval_access(rng: Random, access_rows: list[tuple]) -> list[tuple]:
    rows = [
        (name, ip, _random_rtype(rng), day, slot)
        for name, _, ip, _, _, day in access_rows
        for slot in rng.sample([*_SLOTS, -1, 144], rng.choice([0, 1, 1, 2, 3, 9]))
    ]
    return [row for row in rows if row[3:] != (DAYS[1], 47) or row[1] == CLIENTS[0]]


def _make_dns_requests(rng: Random) -> list[tuple]:
    days = [DAYS[-1] + timedelta(offset) for offset in (-2, 1, 1, 2, 2)]
    delays = [
        timedelta(seconds=delay)
        for delay in (-5, 0, 1, 1, 1, 1, 30, 7200, 7201, 200_000)
    ]
    rows = []
    for request_id in range(2500):
        offset = timedelta(
            seconds=rng.choice(_SLOTS) * 600 + rng.choice([0, 1, 599, 599.5])
        )
        ts = datetime.combine(rng.choice(days), time()) + offset
        name = rng.choice(rng.choice([NAMES, NAMES[:4]]))
        fields = ts, rng.choice([*CLIENTS, *[GATEWAY] * 20]), name, _random_rtype(rng)
        event_ts, *rest = (None if rng.random() < 0.02 else value for value in fields)
        rows.append((request_id, event_ts, ts + rng.choice(delays), *rest))
    rows += rng.sample(rows, 200) + [rows[0]] * 1000
    return rng.sample(rows, len(rows))


def _make_ranking_archive(rng: Random) -> list[tuple]:
    malformed_lines = [
        *(
            "",
            "domain\tscore\trank",
            "cut.test\t1.5",
            "a\t1\t2\t",
            "\t1.0\t4",
            "a\tnull\t3",
        ),
        *(
            "a\t1.0\t0",
            "a\t1E999\t2",
            "a\t1e5\t2",
            "a\t-1\t2",
            "a\t.5\t2",
            "a\t1\t2\r\r",
        ),
        *(
            "a\t1\t2\n",
            "a\t1\t\N{ARABIC-INDIC DIGIT THREE}",
            "a\t1\t" + "1" * 19,
            "a\t1.0d\t2",
        ),
    ]
    valid_lines = [
        "far.test\t1.25E7\t" + "9" * 18,
        "tiny.test\t1E-400\t0011\r",
        "tiny.test\t3\t11",
    ]
    days = [DAYS[0] + timedelta(offset) for offset in (-6, -5, -4, -3, -1, 0, 6)]
    rows = [
        (days[0] - timedelta(1), "lone.test\t2.0\t1"),
        (DAYS[1], "only a damaged line"),
    ]
    for day in days:
        for rank, name in enumerate(rng.sample(NAMES, 30), 1):
            noisy_rank = rng.choices([rank, rank - 1, rank * 40], [8, 1, 1])[0]
            rows.append((day, f"{name}\t{1000 - rank * 7.5}\t{noisy_rank}"))
        rows += [(day, line) for line in rng.sample(malformed_lines, 9) + valid_lines]
    return rows + rng.sample(rows, 20)


def _make_peer_lists(rng: Random) -> list[tuple]:
    return [
        (
            publisher,
            day,
            rng.choices([rank, 0, None, rank * 90], [20, 1, 1, 2])[0],
            name,
        )
        for publisher, days in (
            ("own", DAYS),
            ("gappy", DAYS[::2]),
            ("other", [date(2020, 1, 1)]),
        )
        for day in days
        for rank, name in enumerate(rng.choices([*NAMES, None], k=25), 1)
    ]


def _make_domain_categories(rng: Random) -> list[tuple]:
    domains = [
        *NAMES[:14],
        "site1.test",
        "SITE2.TEST",
        "ite3.test",
        "wild.test",
        "É.TEST",
    ]
    categories = ["cdn", "api", "CDN", "news", "news", "games", "games", None]
    sampled_domains = rng.choices(domains, k=24)
    rows = [
        (name, rng.random() < 0.5, rng.choice(categories)) for name in sampled_domains
    ]
    return [
        *rows,
        ("test", True, "business"),
        ("", True, "ads"),
        ("site4.test", True, "cdn"),
    ]


def _make_client_reviews(rng: Random) -> list[tuple]:
    verdicts = [
        "automated",
        "automated",
        "ordinary",
        "ordinary",
        "unclear",
        "Automated",
        None,
    ]
    return [
        (
            review_id,
            rng.choice([*CLIENTS, GATEWAY]),
            rng.choice(verdicts),
            rng.choice(DAYS),
        )
        for review_id in rng.sample(range(1000), 90)
    ]


def _make_ip_blocks() -> list[tuple]:
    return [
        ("0.0.0.0/0", "anywhere", None),
        ("10.0.0.0/22", "north/east=1", "one"),
        ("10.0.1.0/24", None, "two"),
        ("10.0.1.4/31", "", "two"),
        ("10.0.2.0/24", "south", "one"),
        ("10.0.2.77/24", "west", "one"),
        ("10.0.3.0/33", "too long", "one"),
        ("10.0.3/24", "too short", "one"),
        ("10.0.3.0", "no length", "one"),
        ("203.0.113.53/32", "unknown", "three"),
        ("2001:DB8::/33", "south", "three"),
        ("2001:db8::1/128", "west", "three"),
    ]


def _make_purchase_tables(rng: Random) -> dict[str, list[tuple]]:
    quantities = [0.5, 1.0, 1.9, 7.0, 30.0, 30.0, 1e9, 2e9, float("nan"), None]
    ship_dates = [
        None,
        *(datetime(1996, 1, 1) + timedelta(day) for day in (0, 143, 144, 287, 365)),
    ]
    line_items = [
        (rng.randrange(85), rng.randrange(12), rng.choice(quantities), ship_date)
        for ship_date in rng.choices(ship_dates, k=800)
    ]
    return {
        "lineitem": [*line_items, *line_items[:30], (1, None, 3.0, ship_dates[1])],
        "orders": [(order, None if order == 3 else order % 43) for order in range(80)],
        "customer": [
            (customer, None if customer == 5 else customer % 20)
            for customer in range(41)
        ],
        "part": [
            (part, None if part == 2 else f"Brand#{part % 4}") for part in range(11)
        ],
    }

"""Synthetic traffic for one day, small enough to verify every step of the vote by hand."""

from datetime import date

DAY = date(2024, 3, 4)

_TRENDS = [
    ("a.x.test", 1, 100, 20),
    ("b.x.test", 1, 60, 18),
    ("c.y.test", 1, 15, 15),
    ("d.y.test", 1, 14, 30),
    ("e.z.test", 1, 30, 14),
    ("7.in-addr.arpa", 1, 500, 90),
    ("f.z.test", 0, 99, 99),
    ("g.arpanet.test", 1, 80, 40),
]
_ACCESS = [
    ("a.x.test", "x.test", "i1", 1, 31),
    ("b.x.test", "x.test", "i1", 1, 7),
    ("c.y.test", "y.test", "i1", 1, 7),
    ("d.y.test", "y.test", "i1", 1, 3),
    ("a.x.test", "x.test", "i2", 1, 3),
    ("b.x.test", "x.test", "i2", 1, 3),
    ("7.in-addr.arpa", "in-addr.arpa", "i2", 1, 400),
    ("c.y.test", "y.test", "i3", 1, 15),
    ("a.x.test", "x.test", "i3", 0, 50),
    ("e.z.test", "z.test", "i3", 1, 1),
    ("7.in-addr.arpa", "in-addr.arpa", "i4", 1, 9),
    ("a.x.test", None, "i5", 1, 2),
]
_SLOTS = [
    ("a.x.test", "i1", 1, range(36)),
    ("b.x.test", "i1", 1, range(9)),
    ("c.y.test", "i1", 1, range(100, 109)),
    ("d.y.test", "i1", 1, range(3)),
    ("a.x.test", "i2", 1, range(2)),
    ("b.x.test", "i2", 1, (5, 5, 143)),
    ("c.y.test", "i3", 1, range(72)),
    ("e.z.test", "i3", 1, range(1)),
    ("a.x.test", "i3", 0, range(5)),
    ("a.x.test", "i5", 1, range(4)),
]

EXPECTED_RANKING = [
    ("c.y.test", 1851.224367, 1),
    ("a.x.test", 1561.6626, 2),
    ("b.x.test", 1560.100938, 3),
]


def build_traffic_tables(*days: date) -> dict[str, list[tuple]]:
    """Build the three traffic tables, repeating the same rows for each given day."""
    return {
        "daily_trends": [(*row, day) for day in days for row in _TRENDS],
        "daily_access": [(*row, day) for day in days for row in _ACCESS],
        "interval_access": [
            (*key, day, slot)
            for day in days
            for *key, slots in _SLOTS
            for slot in slots
        ],
    }


TABLES = build_traffic_tables(DAY)

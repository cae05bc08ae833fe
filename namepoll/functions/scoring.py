"""Column expressions for vote scoring.

Preferences and weights are rounded to 12 decimal places and held as fixed-point *units* of 1e-12.
Sums of units are exact, so ranks are independent of row order, partitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS_PER_POINT = 10**12
_SPLIT_BASE = 10**9


def log_scale(value_col: str, max_col: str) -> Column:
    """Scale a count to [0, 1] as ln(1 + value) / ln(1 + max); return null if max is 0."""
    return F.try_divide(F.log(F.col(value_col) + 1.0), F.log(F.col(max_col) + 1.0))


def geometric_mean(left_col: str, right_col: str) -> Column:
    """Return the geometric mean of two columns, which is high only if both values are high."""
    return F.sqrt(F.col(left_col) * F.col(right_col))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient."""
    return F.call_function("div", dividend, F.lit(divisor))


def to_units(column: str) -> Column:
    """Convert a value in [0, 1] to fixed-point units, rounding to the nearest integer."""
    return F.floor(F.col(column) * float(UNITS_PER_POINT) + 0.5)


def from_units(units: Column) -> Column:
    """Convert fixed-point units to an exact decimal."""
    return units.cast("decimal(19,0)") * F.expr("0.000000000001")


def exact_sum(units: Column) -> Column:
    """Sum fixed-point units into an exact decimal.

    The billions and the remainder are summed separately. Both sums use fast 64-bit arithmetic, and
    neither overflows for groups of fewer than nine billion rows.
    """
    billions = F.sum(integer_divide(units, _SPLIT_BASE)).cast("decimal(19,0)")
    return billions * F.expr("0.001") + from_units(F.sum(units % _SPLIT_BASE))


def borda_points(ballot_length: int, rank_col: str = "index") -> Column:
    """Return Borda points: `ballot_length` for rank 1, one fewer per rank, floored at 0."""
    return F.greatest(ballot_length + 1 - F.col(rank_col), F.lit(0))

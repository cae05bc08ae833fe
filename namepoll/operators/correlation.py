"""Exact rank correlations for lists of any length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepoll.functions.scoring import integer_divide
from namepoll.operators.ordering import number_rows, running_sums
from namepoll.sources.scratch import store

_DIGIT_BITS = 4
_MAX_DIGIT = 2**_DIGIT_BITS - 1


def compute_spearman(
    df: DataFrame, by: Sequence[str], x_col: str, y_col: str, tiebreak_col: str
) -> DataFrame:
    """Compute `shared_cnt` and Spearman's rho per group, breaking rank ties by `tiebreak_col`."""
    df = number_rows(df, by, [x_col, tiebreak_col], "_first")
    df = number_rows(df, by, [y_col, tiebreak_col], "_second")
    sum_squared_diffs = F.sum(F.pow(F.col("_first") - F.col("_second"), 2))
    n = F.count("*").cast("double")
    rho = 1 - F.try_divide(6 * sum_squared_diffs, n * (n * n - 1))
    return df.groupBy(*by).agg(F.count("*").alias("shared_cnt"), rho.alias("spearman"))


def compute_kendall(
    df: DataFrame, by: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Compute `shared_cnt`, concordant and discordant pair counts and Kendall's `tau` per group.

    Both ranks must be non-negative integers. Pairs are never materialized: discordant pairs are
    counted with running sums, tied pairs are derived from group sizes, and the rest are concordant.
    """
    rank_counts = store(df.groupBy(*by, x_col, y_col).agg(F.count("*").alias("items")))
    grouping_sets = [[*by], [*by, x_col], [*by, y_col], [*by, x_col, y_col]]
    group_sizes = rank_counts.groupingSets(grouping_sets, *by, x_col, y_col).agg(
        F.sum("items").alias("items")
    )
    # Inclusion-exclusion: untied pairs = all pairs - ties in x - ties in y + ties in both.
    sign = F.when(F.col(x_col).isNull() == F.col(y_col).isNull(), 1).otherwise(-1)
    untied_counts = group_sizes.groupBy(*by).agg(
        F.max("items").alias("shared_cnt"),
        F.sum(sign * _pair_count("items")).alias("untied"),
    )
    concordant = F.col("untied") - F.col("discordant")
    return untied_counts.join(
        _count_discordant_pairs(rank_counts, by, x_col, y_col), list(by)
    ).select(
        *by,
        "shared_cnt",
        concordant.alias("concordant"),
        "discordant",
        F.try_divide(concordant - F.col("discordant"), _pair_count("shared_cnt")).alias(
            "tau"
        ),
    )


def _count_discordant_pairs(
    rank_counts: DataFrame, by: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Count each discordant pair at the most significant digit where its `y_col` ranks differ.

    Among rows that share all higher digits, sorted by `x_col`, a row is discordant at this digit
    with exactly the preceding rows that have a greater digit.
    """
    max_rank = rank_counts.agg(F.max(y_col)).first()[0] or 1
    shifts = list(range(0, max_rank.bit_length(), _DIGIT_BITS))
    shifted = F.call_function("shiftright", F.col(y_col), F.col("shift"))
    digits = rank_counts.withColumn("shift", F.explode(F.lit(shifts))).withColumns(
        {
            "higher": F.shiftright(shifted, _DIGIT_BITS),
            "digit": shifted.bitwiseAND(_MAX_DIGIT),
        }
    )
    counts_above_digit = {
        f"above_{d}": F.expr(f"if(digit > {d}, items, 0L)") for d in range(_MAX_DIGIT)
    }
    running_counts = running_sums(
        digits, [*by, "shift", "higher"], [x_col, y_col], counts_above_digit
    )
    inversion_count = F.array(*counts_above_digit, F.lit(0))[F.col("digit")]
    return running_counts.groupBy(*by).agg(
        F.sum(F.col("items") * inversion_count).alias("discordant")
    )


def _pair_count(count_col: str) -> Column:
    return integer_divide(F.col(count_col) * (F.col(count_col) - 1), 2)

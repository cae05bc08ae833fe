"""Parse and validate archived releases, which may contain malformed lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepoll.operators.ordering import number_rows
from namepoll.operators.traffic import DOMAIN_KEY, move_date_last

# Patterns for a line's fields: any non-empty domain, a score in JVM format (e.g. 1.25E7), and a
# positive rank that fits in a 64-bit integer.
_DOMAIN = r"\A[^\t]+\t"
_SCORE = r"[0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?\t"
_RANK = r"(?=0*[1-9])[0-9]{1,18}\r?\z"


def parse_lines(ranking_archive: DataFrame) -> DataFrame:
    """Parse `domain`, `score` and `rank` from each line, and set `reason` for invalid lines.

    Valid lines need only one regex match; only invalid lines are checked field by field.
    """
    line = F.col("raw_line")
    fields = {
        "domain": F.substring_index(line, "\t", 1),
        "score": F.substring_index(F.substring_index(line, "\t", 2), "\t", -1).try_cast(
            "double"
        ),
        "rank": F.rtrim(F.substring_index(line, "\t", -1), F.lit("\r")).try_cast(
            "bigint"
        ),
    }
    is_finite = F.col("score") < float("inf")
    reason = (
        F.when(line.rlike(_DOMAIN + _SCORE + _RANK) & is_finite, None)
        .when(F.regexp_count(line, F.lit("\t")) != 2, "wrong_field_count")
        .when(~line.rlike(_DOMAIN), "no_domain")
        .when(~(line.rlike(_DOMAIN + _SCORE) & is_finite), "bad_score")
        .otherwise("bad_rank")
    )
    return ranking_archive.withColumns(fields).withColumn("reason", reason)


def get_invalid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their date and rejection reason."""
    return parsed_lines.filter(F.col("reason").isNotNull()).select(
        "pdate", "raw_line", "reason"
    )


def get_listed_names(parsed_lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines by day and domain, keeping the lowest rank, then the highest score."""
    sort_key = F.struct("rank", (-F.col("score")).alias("negated_score"))
    grouped = parsed_lines.filter(F.col("reason").isNull()).groupBy(
        *move_date_last(DOMAIN_KEY)
    )
    deduplicated = grouped.agg(F.min(sort_key).alias("best"))
    return deduplicated.select(
        *DOMAIN_KEY, F.abs("best.negated_score").alias("score"), "best.rank"
    )


def check_releases(parsed_lines: DataFrame) -> DataFrame:
    """Count lines, invalid lines, domains, rank gaps, tied ranks and out-of-order scores per day."""
    line_stats = parsed_lines.groupBy("pdate").agg(
        F.count("*").alias("line_cnt"), F.count("reason").alias("invalid_lines")
    )
    ordered = number_rows(
        get_listed_names(parsed_lines), ["pdate"], ["rank", "domain"], "position"
    )
    previous_rows = ordered.select(
        "pdate",
        (F.col("position") + 1).alias("position"),
        F.col("rank").alias("rank_before"),
        F.col("score").alias("score_before"),
    )
    is_tied = F.col("rank") == F.col("rank_before")
    with_previous = ordered.join(previous_rows, ["position", "pdate"], "left")
    rank_stats = with_previous.groupBy("pdate").agg(
        F.count("*").alias("name_cnt"),
        (F.max("rank") - F.count("*") + F.count_if(is_tied)).alias("missing_ranks"),
        F.count_distinct(F.when(is_tied, F.col("rank"))).alias("shared_ranks"),
        F.count_if(F.col("score") > F.col("score_before")).alias("order_breaks"),
    )
    return line_stats.join(rank_stats, "pdate", "left").fillna(0)

"""Approximate aggregations using bounded-size mergeable sketches, so only sketches are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepoll.operators.traffic import DOMAIN_KEY
from namepoll.rules import SLOTS_PER_HOUR

WHOLE_DAY = -1
PERMILLES = (100, 500, 900, 990, 999)

# 2**14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB per sketch.
_HLL_LG_CONFIG_K = 14

# A heavy hitter accounts for at least 1 in 200 rows. Counts are never underestimated, and are
# overestimated by at most 0.05% of all rows, so at most 223 values can reach the threshold.
_HEAVY_HITTER_DIVISOR = 200
_TRACKED_COUNTERS = 6144
_REPORTED_COUNTERS = 250
_MERGE_FAN_IN = 64

# The relative rank error is at most 1 / accuracy. Higher values increase each task's summary size.
_QUANTILE_ACCURACY = 2000


def estimate_hourly_cardinalities(slots: DataFrame) -> DataFrame:
    """Count rows and estimate distinct clients, FQDNs and pairs per hour and day (`WHOLE_DAY`)."""
    metric_cols = {
        "client_est": ["ip"],
        "fqdn_est": ["domain"],
        "pair_est": ["domain", "ip"],
    }
    hourly = slots.groupBy(
        "pdate", (F.col("pnum") / SLOTS_PER_HOUR).cast("int").alias("hour")
    )
    hourly = hourly.agg(
        F.count("*").alias("row_cnt"),
        *(_hll_sketch(*metric_cols[name]).alias(name) for name in metric_cols),
    )
    periods = hourly.withColumn(
        "hour_of_day", F.explode(F.array("hour", F.lit(WHOLE_DAY)))
    )
    return periods.groupBy("pdate", "hour_of_day").agg(
        F.sum("row_cnt").alias("row_cnt"),
        *(_hll_union_estimate(name).alias(name) for name in metric_cols),
    )


def build_daily_client_sketches(access: DataFrame) -> DataFrame:
    """Compute the request count and an HLL sketch of `clients` per day and domain."""
    by_domain = access.groupBy(*DOMAIN_KEY)
    return by_domain.agg(
        F.sum("req").alias("request_cnt"), _hll_sketch("ip").alias("clients")
    )


def estimate_period_reach(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily client sketches into days seen, requests and estimated clients per domain."""
    return daily_sketches.groupBy("domain").agg(
        F.count("*").cast("int").alias("days_seen"),
        F.sum("request_cnt").alias("request_cnt"),
        _hll_union_estimate("clients").alias("client_est"),
    )


def find_heavy_hitters(pairs: DataFrame) -> DataFrame:
    """Find clients and domains with at least 0.5% of a day's rows, with no false negatives.

    Partial sketches are merged in two stages so that no single task has to merge all of them.
    """
    entities = F.explode(F.expr("map('client', ip, 'name', domain)")).alias(
        "kind", "hitter"
    )
    merge_group = F.floor(F.spark_partition_id() / _MERGE_FAN_IN).alias("branch")
    partial_sketches = pairs.select("pdate", entities, merge_group).groupBy(
        "pdate", "kind", "branch"
    )
    partial_sketches = partial_sketches.agg(
        F.count("*").alias("day_rows"),
        F.expr(f"approx_top_k_accumulate(hitter, {_TRACKED_COUNTERS})").alias(
            "counters"
        ),
    )
    daily_sketches = partial_sketches.groupBy("pdate", "kind").agg(
        F.sum("day_rows").alias("day_rows"),
        F.expr(f"approx_top_k_combine(counters, {_TRACKED_COUNTERS})").alias(
            "counters"
        ),
    )
    top_k = F.inline(F.expr(f"approx_top_k_estimate(counters, {_REPORTED_COUNTERS})"))
    counts = daily_sketches.select(
        "pdate", "kind", top_k.alias("hitter", "row_est"), "day_rows"
    )
    return counts.filter(F.col("row_est") * _HEAVY_HITTER_DIVISOR >= F.col("day_rows"))


def estimate_volume_quantiles(request_stats: DataFrame) -> DataFrame:
    """Estimate daily `PERMILLES` of per-client total requests, FQDN count and max request count."""
    metrics = ["sum_cnt", "fqdn_cnt", "max_cnt"]
    probabilities = [permille / 1000 for permille in PERMILLES]
    daily_quantiles = request_stats.groupBy("pdate").agg(
        *(
            F.percentile_approx(name, probabilities, _QUANTILE_ACCURACY).alias(name)
            for name in metrics
        )
    )
    by_permille = F.map_from_arrays(F.lit(list(PERMILLES)), "estimates")
    return daily_quantiles.unpivot("pdate", metrics, "metric", "estimates").select(
        "pdate", "metric", F.explode(by_permille).alias("permille", "estimate")
    )


def _hll_sketch(*columns: str) -> Column:
    return F.hll_sketch_agg(F.xxhash64(*columns), _HLL_LG_CONFIG_K)


def _hll_union_estimate(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))

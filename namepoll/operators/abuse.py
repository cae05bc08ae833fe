"""Detect signs of abuse in the traffic before votes are counted."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namepoll.functions.names import is_forward_lookup
from namepoll.functions.scoring import integer_divide
from namepoll.operators.traffic import DOMAIN_KEY, is_parsed
from namepoll.sources.days import collect_distinct_days, filter_days

BASELINE_DAYS = 3


def detect_audience_surges(
    daily_trends: DataFrame, min_clients: int, factor: int
) -> DataFrame:
    """Return domains whose client count is at least `factor` times its trailing three-day median.

    A day is evaluated only if the table contains all three preceding days. A domain missing from
    one of those days counts as 0 for that day.
    """
    lags = range(1, BASELINE_DAYS + 1)
    available_days = set(collect_distinct_days(daily_trends))
    eligible_days = [
        day
        for day in available_days
        if all(day - timedelta(lag) in available_days for lag in lags)
    ]
    valid_trends = daily_trends.filter(
        is_parsed() & is_forward_lookup("fqdn") & (F.col("client_cnt") > 0)
    )
    lagged = valid_trends.withColumn("lag", F.explode(F.lit([0, *lags])))
    lagged = lagged.withColumns(
        {"pdate": F.date_add("pdate", "lag"), "domain": F.col("fqdn")}
    )
    current_count, *previous_counts = (
        F.expr(f"max(if(lag = {lag}, client_cnt, 0))") for lag in (0, *lags)
    )
    baseline = F.sort_array(F.array(*previous_counts))[BASELINE_DAYS // 2]
    domain_stats = filter_days(lagged, eligible_days).groupBy(*DOMAIN_KEY)
    domain_stats = domain_stats.agg(
        current_count.alias("client_cnt"), baseline.alias("baseline")
    )
    is_surge = integer_divide(F.col("client_cnt"), factor) >= F.col("baseline")
    return domain_stats.filter((F.col("client_cnt") >= min_clients) & is_surge)


def detect_subdomain_floods(access: DataFrame, min_throwaway: int) -> DataFrame:
    """Return SLDs where at least half of a day's FQDNs are new and have a single client."""
    domain_stats = access.filter(is_forward_lookup("sld")).groupBy("sld", *DOMAIN_KEY)
    domain_stats = domain_stats.agg(
        F.min("ip").alias("ip"), F.max("ip").alias("last_ip")
    )
    is_new = F.col("pdate") == F.min("pdate").over(Window.partitionBy("sld", "domain"))
    only_client = F.when(is_new & (F.col("ip") == F.col("last_ip")), F.col("ip"))
    sld_stats = domain_stats.withColumn("only_client", only_client).groupBy(
        "pdate", "sld"
    )
    sld_stats = sld_stats.agg(
        F.count("*").alias("fqdn_cnt"),
        F.count("only_client").alias("throwaway_cnt"),
        F.count_distinct("only_client").alias("client_cnt"),
    )
    throwaway_count = F.col("throwaway_cnt")
    return sld_stats.filter(
        (throwaway_count >= min_throwaway) & (2 * throwaway_count >= F.col("fqdn_cnt"))
    )

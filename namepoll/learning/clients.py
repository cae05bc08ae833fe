"""Detection of automated clients from query volume, diversity and timing."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepoll.functions.names import is_forward_lookup
from namepoll.operators.electorates import filter_conclusive_reviews
from namepoll.operators.traffic import is_parsed
from namepoll.rules import SLOTS_PER_DAY

# Each feature is a (numerator, denominator) ratio of client totals, or 0 if the denominator is 0.
_RATIO_FEATURES = {
    "requests_per_day": ("requests", "days"),
    "names_per_day": ("name_days", "days"),
    "requests_per_name": ("requests", "name_days"),
    "days_per_name": ("name_days", "names"),
    "names_per_sld": ("names", "slds"),
    "favourite_share": ("favourite_requests", "requests"),
    "reverse_share": ("reverse_names", "names"),
    "unparsed_share": ("unparsed", "name_days"),
    "slots_per_day": ("slots", "days"),
    "names_per_slot": ("slot_rows", "slots"),
    "slots_per_name": ("slot_rows", "name_days"),
    "requests_per_slot": ("requests", "slot_rows"),
    "burst_share": ("busiest_slot_rows", "slot_rows"),
    "daily_rhythm": ("rhythm", "slots"),
}
_RAW_FEATURES = ("days", "slds")


def build_client_examples(
    daily_access_df: DataFrame, slots_df: DataFrame, reviews_df: DataFrame
) -> DataFrame:
    """Build one feature row per client, labelled with its latest conclusive review, if any."""
    latest_label = F.max_by("automated", F.struct("reviewed_on", "review_id"))
    labels_df = (
        filter_conclusive_reviews(reviews_df)
        .groupBy("ip")
        .agg(latest_label.alias("label"))
    )
    totals_df = _aggregate_requests(daily_access_df).join(
        _aggregate_slots(slots_df), "ip", "left"
    )
    features = [
        F.try_divide(*_RATIO_FEATURES[name]).alias(name) for name in _RATIO_FEATURES
    ]
    labelled_df = totals_df.join(labels_df, "ip", "left")
    return labelled_df.select("ip", "label", *_RAW_FEATURES, *features).fillna(0)


def build_client_pipeline() -> Pipeline:
    """Build a random forest pipeline for classifying clients.

    A forest is used because devices, scanners and mail servers deviate in opposite directions.
    Bootstrapping is disabled, so the trees differ only in their sampled features and the model
    does not depend on row order.
    """
    forest = RandomForestClassifier(
        labelCol="target",
        numTrees=40,
        maxDepth=6,
        minInstancesPerNode=3,
        bootstrap=False,
        seed=1,
    )
    assembler = VectorAssembler(
        inputCols=[*_RAW_FEATURES, *_RATIO_FEATURES], outputCol="features"
    )
    return Pipeline(stages=[assembler, forest])


def _aggregate_requests(daily_access_df: DataFrame) -> DataFrame:
    df = daily_access_df.withColumnRenamed("client_ip", "ip").dropna(subset=["ip"])
    per_name_df = df.groupBy("ip", "sld", "fqdn").agg(
        F.count("*").alias("name_days"),
        F.sum(F.greatest("request_cnt", F.lit(0))).alias("requests"),
        F.count_if(~is_parsed()).alias("unparsed"),
    )
    totals_df = per_name_df.groupBy("ip").agg(
        *(
            F.sum(column).alias(column)
            for column in ("name_days", "requests", "unparsed")
        ),
        F.count("*").alias("names"),
        F.count_distinct("sld").alias("slds"),
        F.max("requests").alias("favourite_requests"),
        F.count_if(~is_forward_lookup("fqdn")).alias("reverse_names"),
    )
    return totals_df.join(
        df.groupBy("ip").agg(F.count_distinct("pdate").alias("days")), "ip"
    )


def _aggregate_slots(slots_df: DataFrame) -> DataFrame:
    """Aggregate slot activity per client.

    `rhythm` is the resultant length of the active slots as unit vectors on a 24-hour circle, so
    uniform activity gives 0.
    """
    angle = F.radians(F.col("pnum") * 360 / SLOTS_PER_DAY)
    per_slot_df = slots_df.groupBy("ip", "pdate", "pnum").count()
    return per_slot_df.groupBy("ip").agg(
        F.count("*").alias("slots"),
        F.sum("count").alias("slot_rows"),
        F.max("count").alias("busiest_slot_rows"),
        F.round(F.hypot(F.sum(F.cos(angle)), F.sum(F.sin(angle))), 6).alias("rhythm"),
    )

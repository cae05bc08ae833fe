"""K-means segmentation of clients by volume, diversity and activity."""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepoll.functions.slots import is_valid_slot
from namepoll.operators.traffic import is_parsed
from namepoll.session import run_concurrently

FEATURE_COLUMNS = ("request_cnt", "sld_cnt", "slot_cnt")

_KMEANS_RUNS = 4


def compute_client_features(
    access_df: DataFrame, interval_access_df: DataFrame
) -> DataFrame:
    """Count requests, distinct SLDs and distinct slots per client across all days.

    A slot counts as active even if the queried name is unknown.
    """
    slots_df = interval_access_df.filter(
        is_parsed() & is_valid_slot()
    ).withColumnRenamed("client_ip", "ip")
    volumes_df = access_df.groupBy("ip").agg(
        F.sum("req").alias("request_cnt"), F.count_distinct("sld").alias("sld_cnt")
    )
    activity_df = slots_df.groupBy("ip").agg(
        F.count_distinct("pdate", "pnum").alias("slot_cnt")
    )
    return volumes_df.join(activity_df, "ip", "left").fillna(0)


def fit_segments(features_df: DataFrame, k: int) -> PipelineModel:
    """Fit a model that standardizes log-transformed features and assigns the nearest `segment`.

    K-means can converge to a poor local optimum, so the lowest-cost model of several runs is used.
    """
    log_cols = [f"log_{col}" for col in FEATURE_COLUMNS]
    log_exprs = ", ".join(
        f"log1p({col}) AS {alias}" for col, alias in zip(FEATURE_COLUMNS, log_cols)
    )
    scaling_model = Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
            VectorAssembler(inputCols=log_cols, outputCol="logs"),
            StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        ]
    ).fit(features_df)
    scaled_df = scaling_model.transform(features_df)
    # The default solver fails if there are fewer distinct points than segments.
    estimators = [
        KMeans(
            k=k, predictionCol="segment", solver="row", maxIter=50, tol=0.005, seed=seed
        )
        for seed in range(_KMEANS_RUNS)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(kmeans.fit, scaled_df) for kmeans in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return PipelineModel([*scaling_model.stages, best_model])

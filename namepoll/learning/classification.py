"""Binary classifier training on partially labelled data, with evaluation on a held-out test set."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepoll.functions.names import in_hash_sample
from namepoll.sources.scratch import store

_LOG = logging.getLogger(__name__)

# Hold out 25% of the labelled rows for testing.
_TEST_SIXTEENTHS = 4


def with_train_test_split(df: DataFrame, key: str) -> DataFrame:
    """Add a `split` column based on a hash of `key`, so assignments are stable across runs."""
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(in_hash_sample(key, _TEST_SIXTEENTHS), "test")
        .otherwise("train")
    )
    return df.withColumn("split", split)


def train_and_score(
    df: DataFrame, key: str, pipeline: Pipeline, out_dir: str
) -> DataFrame:
    """Train a classifier and score each row with the `probability` that its `label` is true.

    The pipeline is fitted on the training split only, with the label cast to a `target` column.
    The model is saved to `out_dir/model` and reloaded for scoring; test metrics are written to
    `out_dir/quality`. If either class is missing from the training split, no model is fitted and
    every row gets the Laplace-smoothed positive rate.
    """
    df = store(with_train_test_split(df, key))
    train_df = df.filter(F.col("split") == "train")
    positives, total = train_df.agg(F.count_if("label"), F.count("*")).first()
    if 0 < positives < total:
        model = pipeline.fit(
            train_df.withColumn("target", F.col("label").cast("double"))
        )
        model.write().overwrite().save(f"{out_dir}/model")
        df = PipelineModel.load(f"{out_dir}/model").transform(df)
        probability = vector_to_array("probability")[1]
    else:
        _LOG.warning(
            "%s: %d of %d training labels are true; no model", out_dir, positives, total
        )
        probability = F.lit((positives + 1) / (total + 2))
    scores_df = store(
        df.select(key, "label", "split", probability.alias("probability"))
    )
    evaluate_test_set(scores_df).write.mode("overwrite").json(f"{out_dir}/quality")
    return scores_df


def evaluate_test_set(scores_df: DataFrame) -> DataFrame:
    """Return one row of test set metrics: class counts, ROC AUC and Brier score."""
    test_df = scores_df.filter(F.col("split") == "test")
    test_df = test_df.withColumn("target", F.col("label").cast("double"))
    positives, negatives, brier = test_df.agg(
        F.count_if("label"),
        F.count_if(~F.col("label")),
        F.avg(F.pow(F.col("probability") - F.col("target"), 2)),
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="target"
    )
    auc = evaluator.evaluate(test_df) if positives and negatives else None
    _LOG.info(
        "area under ROC %s on %d true and %d false test labels",
        auc,
        positives,
        negatives,
    )
    return scores_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(positives).alias("true_labels"),
        F.lit(negatives).alias("false_labels"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.lit(brier).cast("double").alias("brier_score"),
    )

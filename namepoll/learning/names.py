"""Detection of CDN and API domain names from lexical and traffic features."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepoll.functions.names import ascii_lower, labels, self_and_parents
from namepoll.operators.categories import INFRASTRUCTURE_CATEGORIES

_TRAFFIC_FEATURES = ("audience", "intensity", "site_audience", "site_intensity")
_STEPS_PER_UNIT = 2
_BUCKETS = 2**16


def build_name_examples(
    eligible_df: DataFrame, access_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Build one row of `tokens` per eligible name, labelled if it has an exact category match."""
    names_df = eligible_df.groupBy("domain").agg(
        F.avg(F.log1p("ip")).alias("audience"),
        F.avg(F.log1p("req") - F.log1p("ip")).alias("intensity"),
    )
    site_features_df = access_df.groupBy("domain").agg(
        F.log1p(F.count("*")).alias("site_audience"),
        F.avg(F.log1p("req")).alias("site_intensity"),
    )
    exact_entries_df = categories_df.filter(
        ~F.col("with_subdomains") & F.col("category").isNotNull()
    )
    labels_df = exact_entries_df.groupBy(
        ascii_lower(F.col("listed_name")).alias("lowered")
    ).agg(F.bool_or(F.col("category").isin(*INFRASTRUCTURE_CATEGORIES)).alias("label"))
    names_df = names_df.join(site_features_df, "domain", "left").fillna(0.0)
    names_df = names_df.withColumn("lowered", ascii_lower(F.col("domain")))
    tokens = F.concat(
        _lexical_tokens(F.col("lowered")), *map(_threshold_tokens, _TRAFFIC_FEATURES)
    )
    return names_df.join(labels_df, "lowered", "left").select(
        "domain", "label", tokens.alias("tokens")
    )


def build_name_pipeline() -> Pipeline:
    """Build a logistic regression pipeline with feature hashing to keep the model size fixed."""
    hashing = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_BUCKETS, binary=True
    )
    lr = LogisticRegression(
        labelCol="target", regParam=0.002, standardization=False, maxIter=30
    )
    return Pipeline(stages=[hashing, lr])


def _threshold_tokens(feature: str) -> Column:
    """Return one token per threshold the feature reaches, so similar values share most tokens."""
    steps = F.sequence(F.lit(0), F.floor(F.col(feature) * _STEPS_PER_UNIT))
    return F.transform(steps, lambda step: F.concat(F.lit(f"{feature}:"), step))


def _lexical_tokens(name: Column) -> Column:
    """Extract the host label without digits, parent domains, and word prefixes and suffixes."""
    host = F.concat(F.lit("host:"), F.regexp_replace(labels(name)[0], "[0-9]+", ""))
    words = F.regexp_extract_all(name, F.lit("[a-z]+"), 0)
    return F.concat(
        F.array(host),
        F.array_remove(self_and_parents(name), name),
        F.transform(words, lambda word: F.concat(F.left(word, F.lit(3)), F.lit("*"))),
        F.transform(words, lambda word: F.concat(F.lit("*"), F.right(word, F.lit(3)))),
    )

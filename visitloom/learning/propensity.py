"""Purchase propensity model that uses only features available at the start of a visit."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    try_divide,
    when,
)

from visitloom.functions.numbers import total
from visitloom.functions.text import label
from visitloom.operators.columns import stack
from visitloom.operators.ordering import with_running_totals
from visitloom.operators.typed_tables import with_visit_fields
from visitloom.storage import checkpoint

_NESTED_INPUTS = (
    "device_category",
    "device_browser",
    "device_os",
    "geo_region",
    "totals_new_visit",
)
INPUTS = ("channel", "traffic_src", *_NESTED_INPUTS)

# Feature hashing keeps the model size fixed regardless of cardinality and needs no special handling of unseen values.
_HASHED_FEATURES = 2**14

# Precision of a Gaussian prior on the weights. It regularizes rare categories and weakens as the data grows.
_PRIOR_PRECISION = 3.0


def predict_purchases(visits: DataFrame, train_before: str) -> DataFrame:
    """Fit a logistic regression on visits starting before `train_before` and score every visit with a `probability`.

    Visits with identical features and label are aggregated into one weighted row before fitting.
    """
    is_train = col("start_time") < lit(train_before).cast("timestamp_ntz")
    features_df = checkpoint(
        with_visit_fields(visits, "totals_transactions", *_NESTED_INPUTS).select(
            "record_id",
            when(is_train, "train").otherwise("test").alias("data_split"),
            coalesce(col("totals_transactions") > 0, lit(False)).alias("purchased"),
            *[label(col(name).cast("string")).alias(name) for name in INPUTS],
        )
    )
    train_df = features_df.filter(col("data_split") == "train")
    weighted_df = checkpoint(
        train_df.groupBy(
            *INPUTS, col("purchased").cast("double").alias("label")
        ).count()
    )
    visit_count, purchase_count = weighted_df.agg(
        total("count"), total(col("count") * col("label"))
    ).first()
    if purchase_count in (0, visit_count):
        return features_df.drop(*INPUTS).withColumn(
            "probability", lit(float(purchase_count > 0))
        )

    input_cols = sorted(
        {
            "channel",
            *_select_informative_inputs(weighted_df, purchase_count / visit_count),
        }
    )
    hasher = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / visit_count,
        standardization=False,
        maxIter=30,
    )
    predictions = (
        Pipeline(stages=[hasher, regression]).fit(weighted_df).transform(features_df)
    )
    probability = vector_to_array("probability")[1]
    return predictions.select(
        "record_id", "data_split", "purchased", probability.alias("probability")
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return the record count, purchase count and exact ROC AUC per split. AUC is null if either class is missing."""
    score_counts = predictions.groupBy("data_split", "probability").agg(
        count_if("purchased").alias("positives"),
        count_if(~col("purchased")).alias("negatives"),
    )
    ranked_df = with_running_totals(
        score_counts, ["data_split"], "probability", {"negatives": col("negatives")}
    )
    concordant_pairs = F.sum(
        col("positives") * (col("negatives_before") + col("negatives") / 2)
    )
    return ranked_df.groupBy("data_split").agg(
        F.sum(col("positives") + col("negatives")).alias("records"),
        F.sum("positives").alias("purchases"),
        try_divide(
            concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
        ).alias("area_under_roc"),
    )


def _select_informative_inputs(weighted_df: DataFrame, base_rate: float) -> list[str]:
    """Select the features significantly associated with the purchase rate; the others would only add noise.

    A feature is selected if its chi-squared statistic is more than three standard deviations above the mean under the
    null hypothesis.
    """
    value_stats = (
        stack(weighted_df, {name: col(name) for name in INPUTS}, ["label", "count"])
        .groupBy("column_name", "value")
        .agg(
            F.sum("count").alias("n"),
            F.sum(col("count") * (col("label") - base_rate)).alias("excess"),
        )
    )
    chi_squared = F.sum(col("excess") ** 2 / (col("n") * base_rate * (1 - base_rate)))
    dof = count("*") - 1
    significance_df = value_stats.groupBy("column_name").agg(
        chi_squared > dof + 3 * sqrt(2 * dof)
    )
    return [
        name for name, is_significant in significance_df.collect() if is_significant
    ]

"""Detect multivariate outliers: visits whose hits, page views and time are normal individually but not jointly."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, covar_pop, lit

from visitloom.learning.engagement import FEATURES, engagement_features

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27

# Added to the diagonal so that the covariance matrix is invertible even if a feature is constant.
_RIDGE = 0.001


def score_visits(
    flat_visits: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score rows by squared Mahalanobis distance from the mean of all usable rows, and flag outliers as `unusual`."""
    features_df = engagement_features(flat_visits)
    means, covariance = features_df.agg(
        array(*map(avg, FEATURES)),
        array(*[array(*[covar_pop(a, b) for b in FEATURES]) for a in FEATURES]),
    ).first()
    score = lit(None).cast("double")
    if None not in means:
        precision = np.linalg.inv(np.array(covariance) + _RIDGE * np.eye(len(FEATURES)))
        deviations = [col(name) - mean for name, mean in zip(FEATURES, means)]
        score = sum(
            deviations[i] * deviations[j] * float(weight)
            for (i, j), weight in np.ndenumerate(precision)
        )
    scored_df = features_df.select("row_id", score.alias("score"))
    return scored_df.withColumn(
        "unusual", coalesce(col("score") > threshold, lit(False))
    )

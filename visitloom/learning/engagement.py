"""The three engagement features shared by the unsupervised models."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, log1p, when

from visitloom.functions.numbers import finite_or_null

# Maps each log-transformed feature to its source column.
FEATURES = {
    "log_hits": "hits_count",
    "log_pageviews": "totals_pageviews",
    "log_time": "totals_time_on_site",
}


def engagement_features(flat_visits_df: DataFrame) -> DataFrame:
    """Return `row_id`, a `usable` flag (all metrics finite and non-negative), and log1p of each metric for usable rows."""
    metrics = {
        name: finite_or_null(col(source).cast("double"))
        for name, source in FEATURES.items()
    }
    is_usable = coalesce(
        reduce(and_, [metric >= 0 for metric in metrics.values()]), lit(False)
    )
    features = [
        when(is_usable, log1p(metric)).alias(name) for name, metric in metrics.items()
    ]
    return flat_visits_df.select("row_id", is_usable.alias("usable"), *features)

"""Engagement segmentation using k-means (Lloyd's algorithm).

Centroids are initialized from equal-sized quantile buckets of time on site. No iteration can increase the clustering
cost, so the result is at least as compact as that baseline, and it is deterministic. MLlib's KMeans guarantees
neither, because it does not accept initial centroids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    desc,
    expr,
    floor,
    get,
    lit,
    struct,
    when,
)

from visitloom.learning.engagement import FEATURES, engagement_features
from visitloom.operators.ordering import with_running_totals
from visitloom.storage import checkpoint

Centroid = Sequence[float]

# Convergence tolerance: stop when at most this fraction of rows is closer to another segment's mean than to its own.
_MISASSIGNED_FRACTION = 0.02


def segment_visits(flat_visits: DataFrame, k: int = 5) -> DataFrame:
    """Return each row's `segment`, numbered by ascending mean hits, and its squared `distance` to the segment mean."""
    features_df = engagement_features(flat_visits)
    usable_df = features_df.filter("usable")
    points = checkpoint(usable_df.groupBy(*FEATURES).agg(count("*").alias("n")))
    centroids = _initial_centroids(usable_df, k)
    if not centroids:
        return features_df.selectExpr(
            "row_id", "usable", "int(NULL) AS segment", "double(NULL) AS distance"
        )

    centroids, means = _refine_centroids(points, centroids, k)
    labels = [sorted(means).index(mean) + 1 for mean in means]
    nearest = when(col("usable"), _nearest_centroid(centroids))
    return features_df.select(
        "row_id",
        "usable",
        get(lit(labels), nearest).alias("segment"),
        get(_squared_distances(means), nearest).alias("distance"),
    )


def _initial_centroids(usable_df: DataFrame, k: int) -> list[Centroid]:
    keyed_df = usable_df.withColumn("order", struct("log_time", "row_id"))
    ranked_df = with_running_totals(keyed_df, [], "order", {"rows": lit(1)})
    quantile_groups = ranked_df.groupBy(
        floor(col("rows_before") * k / col("rows_total"))
    )
    return sorted({tuple(row[1:]) for row in quantile_groups.avg(*FEATURES).collect()})


def _refine_centroids(
    points: DataFrame, centroids: list[Centroid], k: int
) -> tuple[list[Centroid], list[Centroid]]:
    """Return the centroids that define the final segments, and those segments' means. Runs one scan per iteration."""
    prev_centroids = None
    while True:
        nearest = _nearest_centroid(centroids)
        is_reassigned = (
            lit(True)
            if prev_centroids is None
            else nearest != _nearest_centroid(prev_centroids)
        )
        weighted_means = [F.sum(col(name) * col("n")) / F.sum("n") for name in FEATURES]
        segments = sorted(
            points.groupBy(nearest.alias("segment"))
            .agg(
                array(*weighted_means).alias("mean"),
                F.sum("n").alias("rows"),
                F.sum(col("n") * is_reassigned.cast("int")).alias("moved"),
            )
            .collect()
        )
        means = [tuple(segment.mean) for segment in segments]
        if len(means) < k and (new_centroid := _farthest_point(points, means)):
            prev_centroids = None
            centroids = [*means, new_centroid]
        elif len(means) < len(centroids):
            prev_centroids, centroids = None, means
        elif sum(s.moved for s in segments) <= _MISASSIGNED_FRACTION * sum(
            s.rows for s in segments
        ):
            return prev_centroids, centroids
        else:
            prev_centroids, centroids = centroids, means


def _farthest_point(points: DataFrame, centroids: list[Centroid]) -> Centroid | None:
    """Return a point to reseed an empty segment, or None if every point matches a centroid within rounding error."""
    candidates = points.withColumn(
        "gap", array_min(_squared_distances(centroids))
    ).filter(col("gap") > 1e-24)
    farthest = candidates.orderBy(desc("gap"), *FEATURES).select(*FEATURES).first()
    return farthest and tuple(farthest)


def _squared_distances(centroids: list[Centroid]) -> Column:
    """Return the squared distance to each centroid. Built as a SQL string to make one JVM call instead of hundreds."""
    exprs = (
        " + ".join(
            f"({name} - {x!r}D) * ({name} - {x!r}D)" for name, x in zip(FEATURES, c)
        )
        for c in centroids
    )
    return expr(f"array({', '.join(exprs)})")


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")

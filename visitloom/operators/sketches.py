"""Approximate statistics. Each task builds a fixed-size sketch per group, and only the sketches are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    count_if,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    to_date,
    when,
    xxhash64,
)

from visitloom.functions.text import tidy
from visitloom.functions.wide_names import HITS_COUNT
from visitloom.operators.cleaning import CATEGORY_LIMIT
from visitloom.operators.columns import (
    column_names,
    get_numeric_columns,
    stack,
    get_text_columns,
)
from visitloom.operators.expansion import to_long
from visitloom.operators.outliers import fences

PERCENT_POINTS = (25, 50, 75, 95, 99)

# Quantile estimates have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# 2 ** 14 registers give distinct counts a standard error of 0.8%; small sets are counted almost exactly.
_HLL_PRECISION = 14

# Tracking k values bounds each frequency's error to about 4 / k of the total value count.
_MAX_TRACKED_VALUES = 8192


def estimate_hit_quantiles(
    hit_counts: DataFrame, percentiles: Sequence[int] = PERCENT_POINTS
) -> DataFrame:
    """Estimate `hits_count` quantiles per batch and overall. The overall rows have a null `batch_id`."""
    estimates = percentile_approx(
        HITS_COUNT, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    quantiles = (
        hit_counts.filter(isnotnull(HITS_COUNT))
        .rollup("batch_id")
        .agg(count("*").alias("counted_rows"), estimates.alias("estimates"))
    )
    exploded_estimates = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    return quantiles.select(
        "*", exploded_estimates.alias("percent_point", "hits_estimate")
    ).select("batch_id", "percent_point", "counted_rows", "hits_estimate")


def estimate_severe_outliers(df: DataFrame) -> DataFrame:
    """Return each numeric column's approximate quartiles and the exact count of values outside their IQR fences."""
    numeric_cols = get_numeric_columns(df)
    values = stack(df, numeric_cols).union(
        column_names(df.sparkSession, numeric_cols).withColumn("value", lit(None))
    )
    estimates = percentile_approx("value", [0.25, 0.75], _QUANTILE_ACCURACY)
    quartiles = values.groupBy("column_name").agg(
        get(estimates, 0).alias("q1"), get(estimates, 1).alias("q3")
    )
    lower, upper = fences(col("q1"), col("q3"))
    # The quartiles are safe to broadcast: there is only one row per numeric column.
    return (
        values.join(broadcast(quartiles), "column_name")
        .groupBy("column_name")
        .agg(
            count("value").alias("value_count"),
            F.max("q1").alias("q1"),
            F.max("q3").alias("q3"),
            count_if((col("value") < lower) | (col("value") > upper)).alias(
                "outlier_count"
            ),
        )
    )


def find_category_candidates(
    expanded_df: DataFrame, category_limit: int = CATEGORY_LIMIT
) -> DataFrame:
    """For each wide column, count non-null values, estimate distinct normalized values and flag low cardinality."""
    value = col("cell_value")
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    hashed_df = to_long(expanded_df).select(
        "column_name", when(value.isNotNull(), xxhash64(tidy(value))).alias("hash")
    )
    column_stats = hashed_df.groupBy("column_name").agg(
        count("hash").alias("filled_count"),
        hll_sketch_estimate(hll_sketch_agg("hash", _HLL_PRECISION)).alias(
            "distinct_estimate"
        ),
    )
    return column_stats.withColumn(
        "is_category", col("distinct_estimate") < category_limit
    )


def find_frequent_values(df: DataFrame, support: float = 0.01) -> DataFrame:
    """Find values whose relative frequency in a string column exceeds `support`. None below half that is reported."""
    threshold = 0.75 * support
    top_k = call_function(
        "approx_top_k", col("value"), lit(int(2 / support)), lit(_MAX_TRACKED_VALUES)
    )
    return (
        stack(df, get_text_columns(df))
        .filter(isnotnull("value"))
        .groupBy("column_name")
        .agg(count("*").alias("filled_count"), top_k.alias("top"))
        .select(
            "column_name",
            inline("top").alias("frequent_value", "count_estimate"),
            "filled_count",
        )
        .filter(col("count_estimate") >= threshold * col("filled_count"))
    )


def estimate_unique_visitors(
    visits: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """For each day with visits, estimate distinct visitors over each trailing window by merging daily sketches."""
    daily_sketches = (
        visits.dropna(subset=["start_time", "visitor_id"])
        .groupBy(to_date("start_time").alias("day"))
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("visitor_id", _HLL_PRECISION).alias("sketch"),
        )
    )
    day_offset = col("age")
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(day_offset < days, col("sketch")))
        ).alias(f"visitors_{days}d")
        for days in window_days
    ]
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("day", day_offset).alias("visit_day"))
        .agg(F.sum(when(day_offset == 0, col("n"))).alias("record_count"), *estimates)
        .filter(isnotnull("record_count"))
    )

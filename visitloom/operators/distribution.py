"""Compute exact quantiles and moments from histograms.

Spark's exact `percentile` holds all distinct values of a group in a single task's memory. This module counts values
first, which removes skew from hot values. A running total then ranks each value, so a quantile can be computed as
a regular aggregate over the ranked rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    isnotnull,
    sqrt,
    try_divide,
    when,
)

from visitloom.functions.numbers import total
from visitloom.operators.ordering import with_running_totals, build_running_total_exprs


def build_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Return one row per group and distinct `value`, with its count `n`."""
    return df.groupBy(*group_cols, col(value_col).alias("value")).agg(
        count("*").alias("n")
    )


def rank(histogram_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add running totals to a histogram of any size for the aggregates below. Nulls are kept but have no weight."""
    return with_running_totals(
        histogram_df,
        group_cols,
        "value",
        {"n": _non_null_weight(), "sum": _weighted_value()},
    )


def rank_low_cardinality(
    histogram_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Rank a low-cardinality histogram like `rank`, using a single window partition per group.

    List lengths qualify: k distinct lengths require at least k * (k - 1) / 2 elements, so even a trillion hits
    produce fewer than 1.5 million distinct hit counts.
    """
    return histogram_df.withColumns(
        build_running_total_exprs(
            group_cols, "value", {"n": _non_null_weight(), "sum": _weighted_value()}
        )
    )


def quantile(p: float) -> Column:
    """Return an aggregate for the quantile, linearly interpolated at position p * (n - 1) of the sorted values."""
    position = (col("n_total") - 1) * p

    def value_at(index: Column) -> Column:
        return F.max(when(col("n_before") <= index, col("value"))).cast("double")

    low = value_at(floor(position))
    high = value_at(ceil(position))
    return low + (high - low) * F.max(position - floor(position))


def count_where(condition: Column) -> Column:
    """Return an aggregate that counts the source rows whose histogram row matches the condition."""
    return total(when(condition, col("n")))


def value_count() -> Column:
    """Return an aggregate that counts non-null values."""
    return total(_non_null_weight())


def mean() -> Column:
    """Return an aggregate for the mean, which is null if there are no non-null values."""
    return try_divide(F.sum(_weighted_value()), value_count())


def standard_deviation(*, sample: bool) -> Column:
    """Return an aggregate for the sample or population standard deviation, using the group totals added by ranking."""
    deviation = col("value") - try_divide("sum_total", "n_total")
    return sqrt(
        try_divide(F.sum(deviation * deviation * col("n")), value_count() - int(sample))
    )


def _non_null_weight() -> Column:
    return when(isnotnull("value"), col("n"))


def _weighted_value() -> Column:
    return col("value").cast("double") * col("n")

"""Statistics on hits per visit. Inputs include `hits_count`, which is null when a visit's count is unavailable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    struct,
)

from visitloom.functions.wide_names import HITS_COUNT
from visitloom.operators import distribution
from visitloom.operators.expansion import HIT_LIMIT, count_hits
from visitloom.operators.ordering import get_first_rows, with_subset_row_numbers
from visitloom.storage import checkpoint

WHISKER_IQR_MULTIPLIER = 1.5
SAMPLE_ROWS = 5000

REPORT_METRICS = (
    "row_count",
    "counted_rows",
    "min_hits",
    "q1",
    "median_hits",
    "mean_hits",
    "q3",
    "max_hits",
    "std_hits",
    "outlier_rows",
)
BOX_PLOT_METRICS = (
    "q1",
    "median_hits",
    "q3",
    "whisker_low",
    "whisker_high",
    "fliers_low",
    "fliers_high",
    "flier_values",
)


def compute_hit_distribution(
    counts_df: DataFrame, group_cols: Sequence[str] = (), hit_limit: int = HIT_LIMIT
) -> DataFrame:
    """Compute exact `REPORT_METRICS` and `BOX_PLOT_METRICS`, returning one row per group.

    `std_hits` is the population standard deviation. Fliers are more than 1.5 * IQR below Q1 or above Q3, and
    whiskers extend to the most extreme counts that are not fliers.
    """
    value = col("value")
    ranked_df = distribution.rank_low_cardinality(
        distribution.build_histogram(counts_df, group_cols, HITS_COUNT), group_cols
    )
    metrics_df = ranked_df.groupBy(*group_cols).agg(
        distribution.count_where(lit(True)).alias("row_count"),
        distribution.value_count().alias("counted_rows"),
        F.min(value).alias("min_hits"),
        distribution.quantile(0.25).alias("q1"),
        distribution.quantile(0.5).alias("median_hits"),
        distribution.mean().alias("mean_hits"),
        distribution.quantile(0.75).alias("q3"),
        F.max(value).alias("max_hits"),
        distribution.standard_deviation(sample=False).alias("std_hits"),
        distribution.count_where(value > hit_limit).alias("outlier_rows"),
        sort_array(collect_list(struct("value", "n"))).alias("bars"),
    )
    return metrics_df.withColumns(_build_box_plot_exprs()).drop("bars")


def list_outliers(
    counts_df: DataFrame,
    key_col: str,
    group_cols: Sequence[str] = (),
    hit_limit: int = HIT_LIMIT,
) -> DataFrame:
    """Return visits above the hit limit, each with its `row_no` among all visits in its group, ordered by `key_col`."""
    return with_subset_row_numbers(
        counts_df.filter(col(HITS_COUNT) > hit_limit), counts_df, key_col, group_cols
    )


def get_top_outliers(
    visits_df: DataFrame, top_n: int = 10, hit_limit: int = HIT_LIMIT
) -> DataFrame:
    """Return the top outliers by hit count, with their rank (`place`), `row_no` and omitted count (`more_outliers`)."""
    order = [desc(HITS_COUNT), asc("record_id")]
    counts_df = count_hits(visits_df).select("record_id", "visit_id", HITS_COUNT)
    outliers_df = checkpoint(counts_df.filter(col(HITS_COUNT) > hit_limit))
    omitted_count = outliers_df.agg(greatest(count("*") - top_n, lit(0))).scalar()
    top_df = (
        outliers_df.orderBy(*order)
        .limit(top_n)
        .withColumn("place", row_number().over(Window.orderBy(*order)))
    )
    return with_subset_row_numbers(top_df, visits_df, "record_id").select(
        "place",
        "record_id",
        "row_no",
        "visit_id",
        HITS_COUNT,
        omitted_count.alias("more_outliers"),
    )


def sample_max_hits(
    df: DataFrame, key_col: str, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the maximum hit count in the first `sample_rows` rows as a quick estimate of the expanded width."""
    has_counts = HITS_COUNT in df.columns
    sample_df = get_first_rows(df, key_col, sample_rows)
    return (sample_df if has_counts else count_hits(sample_df)).agg(
        count("*").alias("sample_rows"),
        lit(has_counts).alias("used_count_column"),
        coalesce(F.max(HITS_COUNT), lit(0)).cast("bigint").alias("max_hits"),
    )


def _build_box_plot_exprs() -> dict[str, Column]:
    q1, q3 = col("q1"), col("q3")
    lower_fence = q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1)
    upper_fence = q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    low_bins = F.filter("bars", lambda hist_bin: hist_bin["value"] < lower_fence)
    high_bins = F.filter("bars", lambda hist_bin: hist_bin["value"] > upper_fence)
    inliers = F.filter(
        "bars.value", lambda value: value.between(lower_fence, upper_fence)
    )

    def count_visits(bins: Column) -> Column:
        return aggregate(bins["n"], lit(0).cast("bigint"), lambda acc, n: acc + n)

    return {
        "whisker_low": least(array_min(inliers), q1),
        "whisker_high": greatest(array_max(inliers), q3),
        "fliers_low": count_visits(low_bins),
        "fliers_high": count_visits(high_bins),
        "flier_values": concat(low_bins["value"], high_bins["value"]),
    }

"""Exact column profiles and severe outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.operators import outliers, profiling
from visitloom.operators.expansion import expand, filter_main_visits
from visitloom.sources.tables import (
    read_flat_visits_without_ids,
    read_for_parsing,
    read_table,
)


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, null counts and zero counts for each numeric column of the flat visits."""
    return profiling.profile_numbers(read_flat_visits_without_ids(spark, data_dir))


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, empty and distinct counts and mean length for each text column of the flat visits."""
    return profiling.profile_text(read_flat_visits_without_ids(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values in each text column of the flat visits."""
    return profiling.frequent_text(read_flat_visits_without_ids(spark, data_dir))


def profile_expanded_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the thousands of sparse columns produced by expanding the main visits."""
    return profiling.profile_cells(
        filter_main_visits(expand(read_for_parsing(spark, data_dir, "visits")))
    )


def severe_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, IQR fences and severe outlier counts for each numeric column."""
    return outliers.count_severe(read_flat_visits_without_ids(spark, data_dir))


def severe_outliers_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that are severe outliers within their batch."""
    flat_visits = read_table(spark, data_dir, "flat_visits").drop(
        "visit_id", "visitor_id"
    )
    return outliers.list_severe(flat_visits, "row_id", "batch_id")


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove severe outliers until none remain, and return each numeric column's range and mean."""
    return outliers.trim_until_stable(read_flat_visits_without_ids(spark, data_dir))

"""Approximate statistics, cheap enough to run on every load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.operators import sketches
from visitloom.operators.expansion import count_hits, expand, filter_main_visits
from visitloom.sources.tables import (
    read_flat_visits_without_ids,
    read_for_parsing,
    read_table,
)


def approx_hits_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of hits per visit, by batch and overall."""
    return sketches.estimate_hit_quantiles(
        count_hits(read_for_parsing(spark, data_dir, "visits"))
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate severe outliers in each numeric column of the flat visits using approximate quartiles."""
    return sketches.estimate_severe_outliers(
        read_flat_visits_without_ids(spark, data_dir)
    )


def approx_category_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each expanded column of the main visits, and flag the categorical columns."""
    return sketches.find_category_candidates(
        filter_main_visits(expand(read_for_parsing(spark, data_dir, "visits")))
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency above 1% in each string column of the flat visits."""
    return sketches.find_frequent_values(read_flat_visits_without_ids(spark, data_dir))


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per day and over trailing 7-day and 30-day windows."""
    return sketches.estimate_unique_visitors(read_table(spark, data_dir, "visits"))

"""Anomaly detection, segmentation and purchase propensity models for visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.learning import propensity, segments, unusual_visits
from visitloom.sinks.tables import write_json
from visitloom.sources.tables import read_for_parsing, read_table
from visitloom.storage import child, make_unique_path


def learn_unusual_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each flat visit from its hits, page views and time on site."""
    return unusual_visits.score_visits(read_table(spark, data_dir, "flat_visits"))


def learn_visit_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flat visit to one of five engagement segments."""
    return segments.segment_visits(read_table(spark, data_dir, "flat_visits"))


def learn_purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: str = "2024-03-01",
) -> DataFrame:
    """Predict each visit's purchase probability, and report ROC AUC on the visits after the training period."""
    predictions = propensity.predict_purchases(
        read_for_parsing(spark, data_dir, "visits"), train_before
    )
    write_json(
        propensity.evaluate(predictions),
        child(output or make_unique_path(spark, "purchase_propensity"), "report"),
    )
    return predictions

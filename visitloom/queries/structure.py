"""Audit the contents of nested cells and the columns produced by expanding them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from visitloom.operators import census, json_audit
from visitloom.sinks.tables import overwrite_table
from visitloom.sources.tables import read_for_parsing
from visitloom.storage import checkpoint, child, make_unique_path


def json_parse_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each nested column's cells by parse status and shape, and quarantine the malformed ones."""
    cells = json_audit.classify_cells(read_for_parsing(spark, data_dir, "visits"))
    status_counts = checkpoint(json_audit.summarize_cell_statuses(cells))
    malformed_cells = status_counts.filter(isnotnull("raw_text")).select(
        "record_id", "column_name", "raw_text"
    )
    overwrite_table(
        malformed_cells,
        child(output or make_unique_path(spark, "json_parse_status"), "quarantine"),
    )
    return status_counts.groupBy("column_name", "status", "shape").agg(
        F.sum("cell_count").alias("cell_count"),
        F.min("record_id").alias("first_record_id"),
    )


def normalize_json_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize nested columns other than `hits` to JSON using fixed string replacements, and flag failures."""
    visits = read_for_parsing(spark, data_dir, "visits")
    return json_audit.normalize_cells(
        visits, ["device", "geo", "totals", "custom_dims"]
    )


def strict_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each record's hit count under default and strict parsing, and flag losses under strict parsing."""
    return json_audit.compare_strict_counts(read_for_parsing(spark, data_dir, "visits"))


def json_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path in the nested cells. A path with multiple rows has conflicting types."""
    return json_audit.profile_json_paths(read_for_parsing(spark, data_dir, "visits"))


def column_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the main and outlier records that use each output column."""
    return census.summarize_column_usage(read_for_parsing(spark, data_dir, "visits"))


def column_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expanded column names shared by different fields (ignoring case), where one can overwrite another."""
    return census.find_name_collisions(read_for_parsing(spark, data_dir, "visits"))


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that re-exports add, remove and retain, and how often each is populated before and after."""
    visits, reexports = (
        read_for_parsing(spark, data_dir, name)
        for name in ("visits", "visit_reexports")
    )
    return census.detect_schema_drift(visits, reexports)


def running_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative row, outlier and output column counts and the running maximum hit count by batch."""
    return census.summarize_load_progress(read_for_parsing(spark, data_dir, "visits"))


def hit_limit_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outlier volume and the main output's column count for each candidate hit limit."""
    return census.evaluate_hit_limits(read_for_parsing(spark, data_dir, "visits"))

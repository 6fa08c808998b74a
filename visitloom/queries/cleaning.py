"""Queries that run the full cleaning step or individual rules on the typed flat visits table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull

from visitloom.operators import cleaning
from visitloom.operators.cleaning_report import counters, digest, table_report
from visitloom.operators.columns import stack, get_text_columns
from visitloom.plans.clean_tables import clean_batches
from visitloom.sinks.reports import write_cleaning_report
from visitloom.sinks.tables import write_as_text, write_csv, write_json
from visitloom.sources.tables import (
    FLAT_ID_COLUMNS,
    read_for_parsing,
    read_table,
    table_path,
)
from visitloom.storage import child, make_unique_path

MONTH_FIRST_FORMATS = ("%m/%d/%Y", "%m-%d-%Y", "%m/%d/%Y %H:%M:%S")


def clean_flat_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize whitespace, dates and categories, write the table as CSV for the dashboard, and return it."""
    cleaned = cleaning.clean_table(read_for_parsing(spark, data_dir, "flat_visits"))
    write_csv(
        cleaned, child(output or make_unique_path(spark, "clean_flat_visits"), "csv")
    )
    return cleaned


def clean_flat_visits_per_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean with categorical columns detected per batch, as chunked cleaning does; write a combined CSV and report."""
    visits = read_for_parsing(spark, data_dir, "flat_visits")
    output = output or make_unique_path(spark, "clean_flat_visits_per_batch")
    return clean_batches(visits, table_path(data_dir, "flat_visits"), output)


def cleaning_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaning report, and return its counters by change type and column."""
    return counters(
        _write_report(
            spark, data_dir, output or make_unique_path(spark, "cleaning_report")
        )
    )


def cleaning_report_digest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaning report, and return summary statistics for the first 20 cleaned columns."""
    return digest(
        _write_report(
            spark, data_dir, output or make_unique_path(spark, "cleaning_report_digest")
        )
    )


def white_space_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the string cells changed by collapsing and trimming whitespace."""
    return cleaning.find_whitespace_changes(
        read_table(spark, data_dir, "flat_visits"), "row_id"
    )


def parse_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse columns with date-like names, and return each cell's timestamp alongside its raw value."""
    return cleaning.parse_date_cells(
        read_table(spark, data_dir, "flat_visits"), "row_id"
    )


def parse_dates_custom_formats(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = MONTH_FIRST_FORMATS
) -> DataFrame:
    """Parse visit dates, trying `formats` first, and flag results that differ from default parsing."""
    return cleaning.parse_dates_with_formats(
        read_table(spark, data_dir, "visits"), "record_id", "visit_date", formats
    )


def coerce_invalid_numbers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert string price columns to numbers, and report the count of invalid values per column."""
    visits = read_table(spark, data_dir, "flat_visits")
    prices = cleaning.coerce_numbers(
        visits,
        "row_id",
        [name for name in get_text_columns(visits) if name.endswith("_price")],
    )
    invalid_counts = prices.groupBy("column_name").agg(
        count_if(col("status") == "invalid").alias("invalid_count")
    )
    write_json(
        invalid_counts,
        child(output or make_unique_path(spark, "coerce_invalid_numbers"), "report"),
    )
    return prices


def fold_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each categorical column after lowercasing."""
    return cleaning.list_categories(read_table(spark, data_dir, "flat_visits"))


def category_columns_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that per-batch cleaning would lowercase. Casing is inconsistent where batches disagree."""
    return cleaning.find_category_columns_by_group(
        read_table(spark, data_dir, "flat_visits"), "batch_id"
    )


def write_all_text_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the uncleaned table with all columns as strings, read it back, and return the non-null data cells."""
    path = child(output or make_unique_path(spark, "write_all_text_csv"), "csv")
    reloaded = write_as_text(read_table(spark, data_dir, "flat_visits"), path)
    cells = stack(
        reloaded, get_text_columns(reloaded.drop(*FLAT_ID_COLUMNS)), ["row_id"]
    ).filter(isnotnull("value"))
    return cells.select(
        col("row_id").cast("bigint"), "column_name", col("value").alias("cell_text")
    )


def _write_report(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    visits = read_table(spark, data_dir, "flat_visits")
    report = table_report(
        visits, FLAT_ID_COLUMNS, source=table_path(data_dir, "flat_visits")
    )
    return write_cleaning_report(report, child(output, "report"))

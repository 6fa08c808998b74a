"""Streaming jobs that run until all available data in the source table is processed.

Rerun a job with the same `output` to process only the files added since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.concurrency import ensure_parallelism
from visitloom.sources import tables
from visitloom.storage import make_unique_path
from visitloom.streaming import jobs
from visitloom.streaming.arrivals import read_file_stream

CATEGORY_COLUMNS = ("channel", "member_tier", "device_category", "device_auto_update")


def stream_expand_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Expand incoming visits into the main and outlier tables, and return a summary of each stored record."""
    visits = _read_table_stream(spark, data_dir, "visits", tables.VISITS_SCHEMA)
    expanded = jobs.expand_visit_stream(
        visits, output or make_unique_path(spark, "stream_expand_visits")
    ).catch_up()
    return expanded.select(
        "record_id", "route", "hits_count", "cell_count", "unreadable_cells"
    )


def stream_hourly_hits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate visits, hits and outliers per hour, updating the totals for late-arriving visits."""
    visits = _read_table_stream(spark, data_dir, "visits", tables.VISITS_SCHEMA)
    return jobs.aggregate_hourly_hits(
        visits, output or make_unique_path(spark, "stream_hourly_hits")
    ).catch_up()


def stream_new_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the registry of expanded column names as new keys and visits with more hits arrive."""
    visits = _read_table_stream(spark, data_dir, "visits", tables.VISITS_SCHEMA)
    return jobs.register_columns(
        visits, output or make_unique_path(spark, "stream_new_columns")
    ).catch_up()


def stream_clean_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean incoming flat visits using predefined categorical columns, and return the table they are appended to."""
    visits = _read_table_stream(
        spark, data_dir, "flat_visits", tables.FLAT_VISITS_SCHEMA
    )
    return jobs.clean_row_stream(
        visits, output or make_unique_path(spark, "stream_clean_rows"), CATEGORY_COLUMNS
    ).catch_up()


def stream_latest_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest version of each visit from a re-export stream with duplicate and out-of-order rows."""
    reexports = _read_table_stream(
        spark, data_dir, "visit_reexports", tables.REEXPORTS_SCHEMA
    )
    return jobs.upsert_latest_visits(
        reexports, output or make_unique_path(spark, "stream_latest_visits")
    ).catch_up()


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    path = tables.table_path(data_dir, table_name)
    return ensure_parallelism(
        read_file_stream(spark, path, schema),
        like=spark.read.schema(schema).parquet(path),
    )

"""Schemas and readers for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitloom.concurrency import ensure_parallelism
from visitloom.session import configure_session
from visitloom.storage import child, require_input

_SCALAR_COLUMNS_DDL = """
    record_id bigint, batch_id bigint, exported_at timestamp_ntz, visit_id bigint, visitor_id bigint,
    visit_date string, start_time timestamp_ntz, channel string, traffic_src string
"""

VISITS_SCHEMA = f"{_SCALAR_COLUMNS_DDL}, device string, geo string, totals string, custom_dims string, hits string"

REEXPORTS_SCHEMA = f"{_SCALAR_COLUMNS_DDL}, campaign string, device string, geo string, totals string, hits string"

FLAT_ID_COLUMNS = ("row_id", "batch_id", "visit_id", "visitor_id")

FLAT_VISITS_SCHEMA = """
    row_id bigint, batch_id bigint, visit_id bigint, visitor_id bigint, visit_date string, fecha_alta string,
    channel string, traffic_src string, search_text string, member_tier string,
    device_browser string, device_category string, device_auto_update string, device_is_mobile boolean,
    geo_country string, geo_city string,
    totals_pageviews bigint, totals_time_on_site double, totals_revenue double, totals_refund double,
    hits_count bigint,
    hits_1_page string, hits_1_title string, hits_1_time bigint, hits_1_products_1_price string,
    hits_2_page string, hits_2_title string, hits_2_time bigint, hits_2_products_1_price string,
    hits_3_page string, hits_3_title string, hits_3_time bigint, hits_3_products_1_price string
"""

EXPORT_RECORD_SCHEMA = """
    visit_id bigint, visitor_id bigint, start_time timestamp_ntz, visit_date string, channel string,
    traffic_src string, device string, geo string, totals string, custom_dims string, hits string, notes string
"""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory. It may be a single file or a directory."""
    return child(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    path = table_path(data_dir, name)
    require_input(spark, path)
    return configure_session(spark).read.parquet(path)


def read_flat_visits_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `flat_visits` without its ID columns, for which statistics are meaningless."""
    return read_table(spark, data_dir, "flat_visits").drop(*FLAT_ID_COLUMNS)


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning a small table to use all cores."""
    return ensure_parallelism(read_table(spark, data_dir, name))

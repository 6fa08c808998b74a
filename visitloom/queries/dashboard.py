"""Dashboard feeds and data quality checks on their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from visitloom.operators import dashboard, quality
from visitloom.plans.dashboard_model import DashboardModel
from visitloom.sinks.tables import write_csv
from visitloom.sources.tables import read_for_parsing, read_table
from visitloom.storage import checkpoint, child, make_unique_path


def daily_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily KPIs for main and outlier visits, write them as CSV, and return them."""
    kpis = checkpoint(
        dashboard.compute_daily_kpis(read_for_parsing(spark, data_dir, "visits"))
    )
    write_csv(kpis, child(output or make_unique_path(spark, "daily_kpis"), "csv"))
    return kpis


def publish_dashboard_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the earlier and then the later batches into the star schema, and return facts joined to their dimensions."""
    visits = read_for_parsing(spark, data_dir, "visits")
    model = DashboardModel(
        spark, output or make_unique_path(spark, "publish_dashboard_model")
    )
    median_batch_id = (
        visits.select("batch_id")
        .distinct()
        .agg(percentile_approx("batch_id", 0.5))
        .first()[0]
    )
    is_earlier_batch = col("batch_id") <= lit(median_batch_id)
    model.load(visits.filter(is_earlier_batch))
    model.load(visits.filter(~is_earlier_batch))
    return model.joined()


def traffic_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, buyers and revenue by channel and traffic source."""
    return dashboard.summarize_traffic_sources(
        read_table(spark, data_dir, "flat_visits")
    )


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up visits, visitors and revenue by city, country and region, with a grand total."""
    return dashboard.rollup_by_geo(read_for_parsing(spark, data_dir, "visits"))


def device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize engagement by device category, browser and operating system."""
    return dashboard.summarize_devices(read_for_parsing(spark, data_dir, "visits"))


def page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, visitors, entrances and exits per page."""
    return dashboard.pages(read_for_parsing(spark, data_dir, "visits"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive pages within a visit."""
    return dashboard.transitions(read_for_parsing(spark, data_dir, "visits"))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, add-to-cart events, purchases and revenue per product."""
    return dashboard.products(read_for_parsing(spark, data_dir, "visits"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per channel at each funnel stage: product view, add to cart, checkout and purchase."""
    return dashboard.compute_funnel(read_for_parsing(spark, data_dir, "visits"))


def batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing ids, unparseable cells, invalid dates, duplicates and export delay per batch."""
    return quality.score_deliveries(read_for_parsing(spark, data_dir, "visits"))


def repeated_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits that appending the re-exports would count more than once, as duplicates or as revisions."""
    visits, reexports = (
        read_table(spark, data_dir, name) for name in ("visits", "visit_reexports")
    )
    return quality.find_duplicate_visits(visits, reexports)


def visitor_hit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hits and visit frequency per visitor, to trace outlier visits to bots and heavy users."""
    return quality.summarize_visitors(read_for_parsing(spark, data_dir, "visits"))

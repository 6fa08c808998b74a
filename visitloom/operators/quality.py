"""Data quality checks on batches, duplicate visits and visitors, run before the data reaches the dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    sha2,
    to_date,
)

from visitloom.functions.dates import to_timestamp
from visitloom.functions.json_cells import is_unreadable
from visitloom.functions.numbers import floor_divide, total
from visitloom.functions.text import tidy
from visitloom.functions.wide_names import HITS, HITS_COUNT
from visitloom.operators import distribution
from visitloom.operators.expansion import HIT_LIMIT, count_hits, nested_cells
from visitloom.operators.lookup import Lookup

_SECOND_US = 1_000_000
_HOUR_US = 3600 * _SECOND_US


def score_deliveries(visits: DataFrame) -> DataFrame:
    """Report missing IDs, unparseable cells, invalid or conflicting dates, duplicates and maximum delay per batch."""
    date = col("date")
    delay = _microseconds_between(col("start_time"), col("exported_at"))
    checked_df = visits.withColumns(
        {
            "date": to_timestamp(tidy(col("visit_date"))),
            "unreadable": exists(
                nested_cells(visits), lambda pair: is_unreadable(pair["cell"])
            ),
        }
    )
    batch_metrics = checked_df.groupBy("batch_id").agg(
        count("*").alias("record_count"),
        count_if(isnull("visit_id") | isnull("visitor_id")).alias("missing_ids"),
        count_if("unreadable").alias("unreadable_records"),
        count_if(isnotnull("visit_date") & date.isNull()).alias("bad_dates"),
        count_if(to_date(date) != to_date("start_time")).alias("date_conflicts"),
        count("visit_id").alias("repeats"),
        floor_divide(F.max(delay), _HOUR_US).alias("max_delay_hours"),
    )
    # Count duplicates as records with a visit ID minus first occurrences, which avoids a record-level join.
    first_batches = (
        visits.filter(isnotnull("visit_id"))
        .groupBy("visit_id")
        .agg(min_by("batch_id", "record_id").alias("batch_id"))
    )
    first_seen_counts = first_batches.groupBy("batch_id").agg(
        count("*").alias("firsts")
    )
    duplicate_count = col("repeats") - coalesce("firsts", lit(0))
    return (
        batch_metrics.join(first_seen_counts, "batch_id", "left")
        .withColumn("repeats", duplicate_count)
        .drop("firsts")
    )


def find_duplicate_visits(visits: DataFrame, reexports: DataFrame) -> DataFrame:
    """Find visits with multiple rows across both tables. `hits_versions` is 1 for copies and higher for revisions.

    Hits cells are compared by SHA-256 digest to avoid shuffling the raw text. If the set of duplicate IDs is
    small enough to broadcast, only the matching rows are parsed.
    """
    columns = ["visit_id", "exported_at", HITS]
    combined_df = (
        visits.select(*columns, lit(False).alias("is_reexport"))
        .union(reexports.select(*columns, lit(True)))
        .filter(isnotnull("visit_id"))
    )
    duplicate_ids = Lookup(
        combined_df.groupBy("visit_id")
        .count()
        .filter(col("count") > 1)
        .select("visit_id"),
        ["visit_id"],
    )
    if duplicate_ids.is_small:
        combined_df = combined_df.join(
            broadcast(duplicate_ids.frame), "visit_id", "semi"
        )
    versioned_df = count_hits(combined_df).withColumn(
        "version", coalesce(sha2(HITS, 256), lit(""))
    )
    visit_stats = versioned_df.groupBy("visit_id").agg(
        count("*").alias("row_count"),
        count_if("is_reexport").alias("reexport_rows"),
        count_distinct("version").alias("hits_versions"),
        F.min("exported_at").alias("first_exported"),
        F.max("exported_at").alias("last_exported"),
        F.min(HITS_COUNT).alias("min_hits"),
        F.max(HITS_COUNT).alias("max_hits"),
    )
    return visit_stats.filter(col("row_count") > 1)


def summarize_visitors(visits: DataFrame, hit_limit: int = HIT_LIMIT) -> DataFrame:
    """Compute record and visit counts, hit statistics and visit timing per visitor for bot detection."""
    identified_visits = visits.filter(isnotnull("visitor_id"))
    value = col("value")
    histogram = distribution.build_histogram(
        count_hits(identified_visits), ["visitor_id"], HITS_COUNT
    )
    hit_stats = (
        distribution.rank_low_cardinality(histogram, ["visitor_id"])
        .groupBy("visitor_id")
        .agg(
            total("n").alias("record_count"),
            distribution.count_where(value > hit_limit).alias("outlier_records"),
            total(value * col("n")).alias("hit_total"),
            F.max(value).alias("max_hits"),
            distribution.quantile(0.5).alias("median_hits"),
        )
    )
    visit_counts = identified_visits.groupBy("visitor_id").agg(
        count_distinct("visit_id").alias("visit_count")
    )
    summary = hit_stats.join(visit_counts, "visitor_id").join(
        _compute_visit_timing(identified_visits), "visitor_id", "left"
    )
    leading_cols = ["visitor_id", "record_count", "visit_count"]
    return summary.select(
        *leading_cols, *[name for name in summary.columns if name not in leading_cols]
    )


def _compute_visit_timing(visits: DataFrame) -> DataFrame:
    """Compute each visitor's first and last start times and the longest gap between consecutive starts.

    Start times are sorted within hourly buckets and the buckets are then sorted separately, so a bot's visits
    are never all sorted in a single task.
    """
    start = col("start_time")
    hour = floor_divide(
        _microseconds_between(lit("1970-01-01").cast("timestamp_ntz"), start), _HOUR_US
    )
    previous_start = lag(start).over(
        Window.partitionBy("visitor_id", "hour").orderBy(start)
    )
    previous_hour_end = lag("last_start").over(
        Window.partitionBy("visitor_id").orderBy("hour")
    )
    hourly_stats = (
        visits.filter(start.isNotNull())
        .select("visitor_id", start, hour.alias("hour"))
        .distinct()
        .withColumn("gap", _microseconds_between(previous_start, start))
        .groupBy("visitor_id", "hour")
        .agg(
            F.min(start).alias("first_start"),
            F.max(start).alias("last_start"),
            F.max("gap").alias("gap"),
        )
    )
    gaps = hourly_stats.withColumn(
        "gap",
        greatest("gap", _microseconds_between(previous_hour_end, col("first_start"))),
    )
    return gaps.groupBy("visitor_id").agg(
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        floor_divide(F.max("gap"), _SECOND_US).alias("longest_gap_seconds"),
    )


def _microseconds_between(start: Column, end: Column) -> Column:
    """Return the microseconds between two NTZ timestamps. Unlike `timestamp_diff`, ignores the session time zone."""
    return ((end - start).cast("decimal(20,6)") * _SECOND_US).cast("bigint")

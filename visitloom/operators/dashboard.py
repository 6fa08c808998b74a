"""Aggregate tables for the dashboard. All records are counted, including duplicate visits and outliers.

Distinct visitor counts are exact. Spark computes them in two stages, aggregating by group and visitor first, so
neither a large group nor a very active visitor is concentrated in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping,
    inline,
    isnotnull,
    lit,
    struct,
    substring_index,
    to_date,
    transform,
    try_divide,
    try_element_at,
    try_sum,
    when,
)

from visitloom.functions.arrays import tally
from visitloom.functions.json_cells import parse_objects
from visitloom.functions.json_values import as_string
from visitloom.functions.numbers import finite_or_null, total
from visitloom.functions.text import label
from visitloom.functions.wide_names import HITS_COUNT
from visitloom.operators import distribution
from visitloom.operators.expansion import HIT_LIMIT, count_hits
from visitloom.operators.ordering import with_running_totals
from visitloom.operators.typed_tables import explode_hit_products, with_visit_fields

# Hit actions in funnel order, each mapped to the column that counts the visits reaching that stage.
FUNNEL_STAGES = {
    "view": "viewed",
    "add": "added",
    "checkout": "checked_out",
    "purchase": "purchased",
}


def compute_daily_kpis(visits_df: DataFrame, hit_limit: int = HIT_LIMIT) -> DataFrame:
    """Aggregate visits, visitors, hits, bounces and sales by day and route. A missing start time gives a null day."""
    enriched_df = with_visit_fields(
        count_hits(visits_df, hit_limit), "totals_transactions", "totals_revenue"
    )
    return enriched_df.groupBy(to_date("start_time").alias("visit_day"), "route").agg(
        count("*").alias("record_count"),
        count_distinct("visitor_id").alias("visitors"),
        total(HITS_COUNT).alias("hit_total"),
        avg(HITS_COUNT).alias("mean_hits"),
        count_if(col(HITS_COUNT) == 1).alias("bounces"),
        total("totals_transactions").alias("transactions"),
        total("totals_revenue").alias("revenue_cents"),
    )


def summarize_traffic_sources(flat_visits_df: DataFrame) -> DataFrame:
    """Aggregate rows, visitors, buyers and revenue by cleaned channel and source, with each source's channel share."""
    revenue = finite_or_null(col("totals_revenue"))
    labelled_df = flat_visits_df.withColumns(
        {name: label(col(name)) for name in ("channel", "traffic_src")}
    )
    sources_df = labelled_df.groupBy("channel", "traffic_src").agg(
        count("*").alias("row_count"),
        count_distinct("visitor_id").alias("visitors"),
        count_if(revenue > 0).alias("buying_rows"),
        total(revenue).alias("revenue"),
    )
    return _with_share(
        sources_df, "channel", "traffic_src", "row_count", "channel_share"
    )


def rollup_by_geo(visits_df: DataFrame) -> DataFrame:
    """Roll up visits, visitors and revenue by city, country, region and grand total, identified by `geo_level`."""
    geo_cols = ("region", "country", "city")
    geo_level = (
        when(grouping("region") == 1, "all")
        .when(grouping("country") == 1, "region")
        .when(grouping("city") == 1, "country")
        .otherwise("city")
    )
    labelled_df = _with_labels(
        with_visit_fields(visits_df, "totals_revenue"), "geo", geo_cols
    )
    rollup_df = labelled_df.rollup(*geo_cols).agg(
        geo_level.alias("geo_level"),
        count("*").alias("record_count"),
        count_distinct("visitor_id").alias("visitors"),
        total("totals_revenue").alias("revenue_cents"),
    )
    return rollup_df.select(
        "geo_level", *geo_cols, "record_count", "visitors", "revenue_cents"
    )


def summarize_devices(visits_df: DataFrame) -> DataFrame:
    """Compute visit share, bounce rate and median hits by device category, browser and operating system."""
    group_cols = ("category", "browser", "os")
    histogram_df = distribution.build_histogram(
        _with_labels(count_hits(visits_df), "device", group_cols),
        group_cols,
        HITS_COUNT,
    )
    bounces = distribution.count_where(col("value") == 1)
    metrics_df = (
        distribution.rank_low_cardinality(histogram_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            total("n").alias("record_count"),
            try_divide(bounces, distribution.value_count()).alias("bounce_rate"),
            distribution.quantile(0.5).alias("median_hits"),
        )
    )
    share = col("record_count") / visits_df.agg(count("*")).scalar()
    return metrics_df.select(
        *group_cols,
        "record_count",
        share.alias("record_share"),
        "bounce_rate",
        "median_hits",
    )


def pages(visits_df: DataFrame) -> DataFrame:
    """Count views, visits, visitors, entrances and exits per page."""
    entry_exit_cols = [
        try_element_at("pages", lit(index)).alias(name)
        for name, index in (("first", 1), ("last", -1))
    ]
    visit_pages_df = (
        visits_df.select("visitor_id", _extract_viewed_pages().alias("pages"))
        .select("visitor_id", "pages", *entry_exit_cols)
        .select(
            "visitor_id",
            "first",
            "last",
            inline(tally(col("pages"))).alias("page", "views"),
        )
    )
    return visit_pages_df.groupBy("page").agg(
        F.sum("views").alias("view_count"),
        count("*").alias("record_count"),
        count_distinct("visitor_id").alias("visitors"),
        count_if(col("page") == col("first")).alias("entrances"),
        count_if(col("page") == col("last")).alias("exits"),
    )


def transitions(visits_df: DataFrame) -> DataFrame:
    """Count transitions between consecutive page views in a visit, with each pair's share of its `from_page` total."""
    page_pairs = transform("pages", lambda page, i: struct(page, get("pages", i + 1)))
    counts_df = (
        visits_df.select(_extract_viewed_pages().alias("pages"))
        .select(inline(page_pairs).alias("from_page", "to_page"))
        .filter(isnotnull("to_page"))
        .groupBy("from_page", "to_page")
        .agg(count("*").alias("transitions"))
    )
    return _with_share(counts_df, "from_page", "to_page", "transitions", "from_share")


def products(visits_df: DataFrame) -> DataFrame:
    """Aggregate views, cart adds, purchases, units and revenue per product. Sums that overflow 64 bits are null."""
    action = col("hit_action")
    price = col("price_cents")
    quantity = col("quantity").cast("decimal(19)")
    is_purchase = action == "purchase"

    def sum_purchases(amount: Column) -> Column:
        return try_sum(coalesce(when(is_purchase, amount), lit(0))).try_cast("bigint")

    return (
        explode_hit_products(visits_df)
        .filter(isnotnull("sku"))
        .groupBy("sku")
        .agg(
            count("*").alias("entry_count"),
            count_if(action == "view").alias("view_count"),
            count_if(action == "add").alias("add_count"),
            count_if(is_purchase).alias("purchase_count"),
            sum_purchases(quantity).alias("units"),
            sum_purchases(price * quantity).alias("revenue_cents"),
            count_if(is_purchase & (price.isNull() | quantity.isNull())).alias(
                "unpriced_count"
            ),
        )
    )


def compute_funnel(visits_df: DataFrame) -> DataFrame:
    """Count the visits per channel that reach each of the `FUNNEL_STAGES` in order."""
    actions = lit(list(FUNNEL_STAGES))

    def advance_stage(stage: Column, hit: Column) -> Column:
        return when(
            as_string(hit["action"]) == get(actions, stage), stage + 1
        ).otherwise(stage)

    stages_df = visits_df.select(
        label(col("channel")).alias("channel"),
        aggregate(parse_objects(col("hits"), ["action"]), lit(0), advance_stage).alias(
            "reached"
        ),
    )
    return stages_df.groupBy("channel").agg(
        count("*").alias("record_count"),
        *[
            count_if(col("reached") >= stage).alias(name)
            for stage, name in enumerate(FUNNEL_STAGES.values(), 1)
        ],
    )


def _extract_viewed_pages() -> Column:
    """Extract the pages of a visit's PAGE hits in order, stripping query strings."""

    def extract_page(hit: Column) -> Column:
        return when(
            as_string(hit["type"]) == "PAGE",
            substring_index(as_string(hit["page"]), "?", 1),
        )

    return array_compact(
        transform(parse_objects(col("hits"), ["type", "page"]), extract_page)
    )


def _with_labels(
    visits_df: DataFrame, nested_col: str, keys: Sequence[str]
) -> DataFrame:
    fields = {key: f"{nested_col}_{key}" for key in keys}
    enriched_df = with_visit_fields(visits_df, *fields.values())
    return enriched_df.withColumns(
        {key: label(col(field)) for key, field in fields.items()}
    )


def _with_share(
    counts_df: DataFrame, group_col: str, item_col: str, count_col: str, share_col: str
) -> DataFrame:
    """Add each item's share of its group total. Avoids a plain window because groups may be heavily skewed."""
    totals_df = with_running_totals(
        counts_df, [group_col], item_col, {"group": col(count_col)}
    )
    return totals_df.select(
        *counts_df.columns, (col(count_col) / col("group_total")).alias(share_col)
    )

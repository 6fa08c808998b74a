"""Typed tables of visits, hits and products, covering the fields that the tracker is known to send.

Parsing materializes only the keys a table needs. Fields that are missing, null or of the wrong type become null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    when,
    year,
)

from visitloom.functions.json_cells import parse, parse_object, parse_objects
from visitloom.functions.json_values import (
    as_boolean,
    as_integer,
    as_list,
    as_object,
    as_string,
    get_member,
)

# Maps each visit table column to its nested source column, JSON key and type converter.
VISIT_FIELDS = {
    "device_browser": ("device", "browser", as_string),
    "device_os": ("device", "os", as_string),
    "device_category": ("device", "category", as_string),
    "device_language": ("device", "language", as_string),
    "device_is_mobile": ("device", "isMobile", as_boolean),
    "geo_region": ("geo", "region", as_string),
    "geo_country": ("geo", "country", as_string),
    "geo_city": ("geo", "city", as_string),
    "totals_pageviews": ("totals", "pageviews", as_integer),
    "totals_time_on_site": ("totals", "timeOnSite", as_integer),
    "totals_transactions": ("totals", "transactions", as_integer),
    "totals_revenue": ("totals", "revenue", as_integer),
    "totals_new_visit": ("totals", "newVisit", as_boolean),
}

_TEN_THOUSAND_YEARS_MS = 10_000 * 366 * 86_400_000


def with_visit_fields(visits: DataFrame, *names: str) -> DataFrame:
    """Add the named `VISIT_FIELDS`, parsing each required nested column only once."""
    field_specs = {name: VISIT_FIELDS[name] for name in names}
    keys: dict[str, list[str]] = {}
    for column, key, _ in field_specs.values():
        keys.setdefault(column, []).append(key)
    parsed_df = visits.withColumns(
        {f"parsed_{column}": parse_object(col(column), keys[column]) for column in keys}
    )
    fields = [
        convert(col(f"parsed_{column}.{key}")).alias(name)
        for name, (column, key, convert) in field_specs.items()
    ]
    return parsed_df.select(*visits.columns, *fields)


def extract_visit_attributes(visits: DataFrame) -> DataFrame:
    """Return one row per visit with all `VISIT_FIELDS` and the length and first element of its custom dimensions."""
    dimension_count = array_size("dimensions")
    first_dimension = get("dimensions", 0)
    return (
        with_visit_fields(visits, *VISIT_FIELDS)
        .withColumn("dimensions", parse(col("custom_dims"), "array<variant>"))
        .select(
            "record_id",
            "visit_id",
            "visitor_id",
            "start_time",
            *VISIT_FIELDS,
            when(dimension_count > 0, dimension_count).alias("custom_dims_list_length"),
            as_integer(get_member(first_dimension, "index")).alias(
                "custom_dims_item1_index"
            ),
            as_string(get_member(first_dimension, "value")).alias(
                "custom_dims_item1_value"
            ),
        )
    )


def hits(visits: DataFrame) -> DataFrame:
    """Return one row per hit, with its visit, time, page and event."""
    return (
        _explode_hits(
            visits,
            (
                "time",
                "type",
                "page",
                "title",
                "action",
                "isInteraction",
                "event",
                "products",
            ),
        )
        .withColumn("time_ms", as_integer(col("hit.time")))
        .select(
            "record_id",
            "hit_index",
            "visit_id",
            "visitor_id",
            "time_ms",
            _add_milliseconds(col("start_time"), col("time_ms")).alias("hit_time"),
            as_string(col("hit.type")).alias("hit_type"),
            as_string(col("hit.page")).alias("page"),
            as_string(col("hit.title")).alias("title"),
            as_string(col("hit.action")).alias("hit_action"),
            as_boolean(col("hit.isInteraction")).alias("is_interaction"),
            as_string(get_member(col("hit.event"), "category")).alias("event_category"),
            as_string(get_member(col("hit.event"), "name")).alias("event_name"),
            coalesce(array_size(as_list(col("hit.products"))), lit(0)).alias(
                "product_count"
            ),
        )
    )


def explode_hit_products(visits: DataFrame) -> DataFrame:
    """Return one row per product of each hit, unlike the wide format, which keeps only the first product."""
    product = col("product")
    return (
        _explode_hits(visits, ("action", "products"))
        .select(
            "record_id",
            "hit_index",
            "hit.action",
            posexplode(as_list(col("hit.products"))),
        )
        .withColumn("product", as_object(col("col")))
        .filter(product.isNotNull())
        .select(
            "record_id",
            "hit_index",
            (col("pos") + 1).alias("product_index"),
            as_string(col("action")).alias("hit_action"),
            as_string(product["sku"]).alias("sku"),
            as_string(product["name"]).alias("product_name"),
            as_string(product["category"]).alias("category"),
            as_integer(product["price"]).alias("price_cents"),
            as_integer(product["quantity"]).alias("quantity"),
        )
    )


def _explode_hits(visits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per `hit`. Non-object elements are dropped but still count toward `hit_index`."""
    exploded_df = visits.select(
        "*", posexplode(parse_objects(col("hits"), keys)).alias("position", "hit")
    )
    return exploded_df.filter(isnotnull("hit")).withColumn(
        "hit_index", col("position") + 1
    )


def _add_milliseconds(start: Column, milliseconds: Column) -> Column:
    """Add `milliseconds` to `start`, returning null if the result falls outside the years 1 to 9999."""
    valid_offset_ms = when(
        milliseconds.between(-_TEN_THOUSAND_YEARS_MS, _TEN_THOUSAND_YEARS_MS),
        milliseconds,
    )
    timestamp = start + valid_offset_ms * expr("INTERVAL '0.001' SECOND")
    return when(year(timestamp).between(1, 9999), timestamp)

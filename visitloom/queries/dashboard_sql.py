"""DuckDB SQL equivalents of the `dashboard` queries."""

from visitloom.queries.expanding_sql import (
    BOTH_EXPORTS,
    FLATTEN_VISIT_ATTRIBUTES,
    HIT_PRODUCTS_TABLE,
    HITS_TABLE,
)
from visitloom.queries.shared_sql import (
    with_hit_counts,
    date_parse_attempts,
    label,
    parsed,
    normalize_whitespace,
)

_VISITS = f"""(
    SELECT attributes.*, hits_count, route
    FROM ({FLATTEN_VISIT_ATTRIBUTES}) attributes JOIN {with_hit_counts()} USING (record_id))"""

_PAGE_VIEWS = f"""(
    SELECT record_id, visitor_id, path, lag(path) OVER visit AS previous, lead(path) OVER visit AS following
    FROM (SELECT *, split_part(page, '?', 1) AS path FROM ({HITS_TABLE}) WHERE hit_type = 'PAGE' AND page IS NOT NULL)
    WINDOW visit AS (PARTITION BY record_id ORDER BY hit_index))"""

_HAS_UNREADABLE_CELL = " OR ".join(
    f"({name} IS NOT NULL AND {parsed(name)} IS NULL)"
    for name in ("device", "geo", "totals", "custom_dims", "hits")
)

DAILY_KPIS = f"""
SELECT start_time::DATE AS visit_day, route, count(*) AS record_count, count(DISTINCT visitor_id) AS visitors,
       coalesce(sum(hits_count), 0)::BIGINT AS hit_total, avg(hits_count) AS mean_hits,
       count(*) FILTER (hits_count = 1) AS bounces, coalesce(sum(totals_transactions), 0)::BIGINT AS transactions,
       coalesce(sum(totals_revenue), 0)::BIGINT AS revenue_cents
FROM {_VISITS} GROUP BY ALL
"""

TRAFFIC_SOURCE_SUMMARY = f"""
WITH labelled AS (
    SELECT {label("channel")} AS channel, {label("traffic_src")} AS traffic_src, visitor_id,
           CASE WHEN isfinite(totals_revenue) THEN totals_revenue END AS amount
    FROM flat_visits)
SELECT channel, traffic_src, count(*) AS row_count, count(DISTINCT visitor_id) AS visitors,
       count(*) FILTER (amount > 0) AS buying_rows, coalesce(sum(amount), 0) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY channel) AS channel_share
FROM labelled GROUP BY channel, traffic_src
"""

GEO_ROLLUP = f"""
WITH labelled AS (
    SELECT {label("geo_region")} AS region, {label("geo_country")} AS country, {label("geo_city")} AS city, *
    FROM ({FLATTEN_VISIT_ATTRIBUTES}))
SELECT CASE grouping(region, country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' WHEN 3 THEN 'region'
            ELSE 'all' END AS geo_level,
       region, country, city, count(*) AS record_count, count(DISTINCT visitor_id) AS visitors,
       coalesce(sum(totals_revenue), 0)::BIGINT AS revenue_cents
FROM labelled GROUP BY ROLLUP (region, country, city) HAVING count(*) > 0
"""

DEVICE_SUMMARY = f"""
SELECT {label("device_category")} AS category, {label("device_browser")} AS browser, {label("device_os")} AS os,
       count(*) AS record_count, count(*) / (SELECT count(*) FROM visits) AS record_share,
       avg((hits_count = 1)::INTEGER) AS bounce_rate, median(hits_count) AS median_hits
FROM {_VISITS} GROUP BY 1, 2, 3
"""

PAGE_SUMMARY = f"""
SELECT path AS page, count(*) AS view_count, count(DISTINCT record_id) AS record_count,
       count(DISTINCT visitor_id) AS visitors, count(*) - count(previous) AS entrances,
       count(*) - count(following) AS exits
FROM {_PAGE_VIEWS} GROUP BY path
"""

PAGE_TRANSITIONS = f"""
SELECT path AS from_page, following AS to_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY path) AS from_share
FROM {_PAGE_VIEWS} WHERE following IS NOT NULL GROUP BY path, following
"""

PRODUCT_SUMMARY = f"""
SELECT sku, count(*) AS entry_count, count(*) FILTER (hit_action = 'view') AS view_count,
       count(*) FILTER (hit_action = 'add') AS add_count, count(*) FILTER (bought) AS purchase_count,
       coalesce(sum(quantity) FILTER (bought), 0)::BIGINT AS units,
       coalesce(sum(price_cents * quantity) FILTER (bought), 0)::BIGINT AS revenue_cents,
       count(*) FILTER (bought AND price_cents * quantity IS NULL) AS unpriced_count
FROM (SELECT *, hit_action = 'purchase' AS bought FROM ({HIT_PRODUCTS_TABLE}))
WHERE sku IS NOT NULL GROUP BY sku
"""

PURCHASE_FUNNEL = f"""
WITH paths AS (
    SELECT record_id, string_agg(hit_action[1], '' ORDER BY hit_index) AS path
    FROM ({HITS_TABLE}) WHERE hit_action IN ('view', 'add', 'checkout', 'purchase') GROUP BY record_id)
SELECT {label("channel")} AS channel, count(*) AS record_count,
       count(*) FILTER (path LIKE '%v%') AS viewed, count(*) FILTER (path LIKE '%v%a%') AS added,
       count(*) FILTER (path LIKE '%v%a%c%') AS checked_out, count(*) FILTER (path LIKE '%v%a%c%p%') AS purchased
FROM visits LEFT JOIN paths USING (record_id) GROUP BY 1
"""

BATCH_QUALITY = f"""
WITH checked AS (
    SELECT *, list_any_value({date_parse_attempts("tidied")}) AS moment, {_HAS_UNREADABLE_CELL} AS unreadable,
           min(record_id) OVER (PARTITION BY visit_id) AS first_record
    FROM (SELECT *, {normalize_whitespace("visit_date")} AS tidied FROM visits))
SELECT batch_id, count(*) AS record_count, count(*) FILTER (visit_id IS NULL OR visitor_id IS NULL) AS missing_ids,
       count(*) FILTER (unreadable) AS unreadable_records, count(visit_date) - count(moment) AS bad_dates,
       count(*) FILTER (moment::DATE <> start_time::DATE) AS date_conflicts,
       count(visit_id) FILTER (record_id > first_record) AS repeats,
       floor(max(epoch_us(exported_at) - epoch_us(start_time)) / 3600e6)::BIGINT AS max_delay_hours
FROM checked GROUP BY batch_id
"""

REPEATED_VISITS = f"""
SELECT visit_id, count(*) AS row_count, count(*) FILTER (is_reexport) AS reexport_rows,
       count(DISTINCT [hits]) AS hits_versions, min(exported_at) AS first_exported,
       max(exported_at) AS last_exported, min(hits_count) AS min_hits, max(hits_count) AS max_hits
FROM {BOTH_EXPORTS} WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING count(*) > 1
"""

VISITOR_HIT_SUMMARY = f"""
WITH spaced AS (
    SELECT *, epoch_us(start_time) - lag(epoch_us(start_time)) OVER (PARTITION BY visitor_id ORDER BY start_time) AS gap
    FROM {with_hit_counts()})
SELECT visitor_id, count(*) AS record_count, count(DISTINCT visit_id) AS visit_count,
       count(*) FILTER (route = 'outlier') AS outlier_records, coalesce(sum(hits_count), 0)::BIGINT AS hit_total,
       max(hits_count) AS max_hits, median(hits_count) AS median_hits, min(start_time) AS first_start,
       max(start_time) AS last_start, nullif(max(gap), 0) // 1000000 AS longest_gap_seconds
FROM spaced WHERE visitor_id IS NOT NULL GROUP BY visitor_id
"""

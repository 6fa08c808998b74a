"""DuckDB SQL equivalents of the queries in `expanding`."""

from visitloom.queries.shared_sql import (
    HITS,
    WIDE_NAMES,
    boolean_field,
    with_hit_counts,
    json_array_elements,
    integer_field,
    json_member,
    parsed,
    text_field,
)

FLATTEN_VISIT_ATTRIBUTES = f"""
WITH cells AS MATERIALIZED (
    SELECT *, {parsed("device")} AS d, {parsed("geo")} AS g, {parsed("totals")} AS t, {parsed("custom_dims")} AS dims
    FROM visits)
SELECT record_id, visit_id, visitor_id, start_time,
       {text_field("d", "browser")} AS device_browser,
       {text_field("d", "os")} AS device_os,
       {text_field("d", "category")} AS device_category,
       {text_field("d", "language")} AS device_language,
       {boolean_field("d", "isMobile")} AS device_is_mobile,
       {text_field("g", "region")} AS geo_region,
       {text_field("g", "country")} AS geo_country,
       {text_field("g", "city")} AS geo_city,
       {integer_field("t", "pageviews")} AS totals_pageviews,
       {integer_field("t", "timeOnSite")} AS totals_time_on_site,
       {integer_field("t", "transactions")} AS totals_transactions,
       {integer_field("t", "revenue")} AS totals_revenue,
       {boolean_field("t", "newVisit")} AS totals_new_visit,
       nullif(len(items), 0)::INTEGER AS custom_dims_list_length,
       {integer_field("items[1]", "index")} AS custom_dims_item1_index,
       {text_field("items[1]", "value")} AS custom_dims_item1_value
FROM (SELECT *, {json_array_elements("dims")} AS items FROM cells)
"""

HITS_TABLE = f"""
WITH timed AS (
    SELECT *, {integer_field("hit", "time")} AS time_ms, {json_member("hit", "event")} AS event,
           try(start_time + to_microseconds(time_ms * 1000)) AS moment
    FROM {HITS})
SELECT record_id, hit_index, visit_id, visitor_id, time_ms,
       CASE WHEN year(moment) BETWEEN 1 AND 9999 THEN moment END AS hit_time,
       {text_field("hit", "type")} AS hit_type,
       {text_field("hit", "page")} AS page,
       {text_field("hit", "title")} AS title,
       {text_field("hit", "action")} AS hit_action,
       {boolean_field("hit", "isInteraction")} AS is_interaction,
       {text_field("event", "category")} AS event_category,
       {text_field("event", "name")} AS event_name,
       coalesce(len({json_array_elements(json_member("hit", "products"))}), 0)::INTEGER AS product_count
FROM timed
"""

HIT_PRODUCTS_TABLE = f"""
WITH products AS (
    SELECT record_id, hit_index, {text_field("hit", "action")} AS hit_action,
           unnest(items) AS product, generate_subscripts(items, 1)::INTEGER AS product_index
    FROM (SELECT *, {json_array_elements(json_member("hit", "products"))} AS items FROM {HITS}))
SELECT record_id, hit_index, product_index, hit_action,
       {text_field("product", "sku")} AS sku,
       {text_field("product", "name")} AS product_name,
       {text_field("product", "category")} AS category,
       {integer_field("product", "price")} AS price_cents,
       {integer_field("product", "quantity")} AS quantity
FROM products WHERE json_type(product) = 'OBJECT'
"""

EXPAND_WITH_RESTART = f"""
SELECT batch_id, count(*) FILTER (route = 'main') AS main_rows, count(*) FILTER (route = 'outlier') AS outlier_rows,
       coalesce(sum(hits_count), 0)::BIGINT AS hit_total, coalesce(sum(names), 0)::BIGINT AS cell_count
FROM {with_hit_counts()} LEFT JOIN (SELECT record_id, count(*) AS names FROM {WIDE_NAMES} GROUP BY ALL) USING (record_id)
GROUP BY batch_id
"""

BOTH_EXPORTS = with_hit_counts(
    "(SELECT *, false AS is_reexport FROM visits UNION ALL BY NAME SELECT *, true AS is_reexport FROM visit_reexports)"
)

UPSERT_REEXPORTED_VISITS = f"""
SELECT visit_id, record_id, exported_at, visitor_id, hits_count, route,
       CASE WHEN bool_and(is_reexport) OVER (PARTITION BY visit_id) THEN 'inserted'
            WHEN is_reexport THEN 'updated' ELSE 'kept' END AS outcome
FROM {BOTH_EXPORTS}
WHERE visit_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY exported_at DESC, is_reexport DESC, record_id DESC) = 1
"""

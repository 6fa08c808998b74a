"""DuckDB SQL equivalents of the final results of the queries in `streams`."""

from visitloom.queries.cleaning_sql import build_cleaned_table_sql
from visitloom.queries.shared_sql import WIDE_NAMES, with_hit_counts

STREAM_CLEAN_ROWS = build_cleaned_table_sql(
    "column_name IN ('channel', 'member_tier', 'device_category', 'device_auto_update')"
)

STREAM_HOURLY_HITS = f"""
SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS record_count, count(hits_count) AS counted_records,
       coalesce(sum(hits_count), 0)::BIGINT AS hit_total, max(hits_count) AS max_hits,
       count(*) FILTER (route = 'outlier') AS outlier_records
FROM {with_hit_counts()} WHERE start_time IS NOT NULL GROUP BY ALL
"""

STREAM_NEW_COLUMNS = f"""
SELECT column_name, min(exported_at) AS first_exported, max(exported_at) AS last_exported, count(*) AS record_count
FROM {WIDE_NAMES} GROUP BY column_name
"""

STREAM_LATEST_VISITS = f"""
SELECT visit_id, record_id, exported_at, visitor_id, campaign, hits_count,
       count(DISTINCT record_id) OVER (PARTITION BY visit_id) AS versions
FROM {with_hit_counts("visit_reexports")}
WHERE visit_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY exported_at DESC, record_id DESC) = 1
"""

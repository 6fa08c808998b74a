"""DuckDB SQL equivalents of the queries in `structure`."""

from visitloom.queries.shared_sql import WIDE_NAMES, with_hit_counts

_SCALAR_COLUMNS = "record_id batch_id exported_at visit_id visitor_id visit_date start_time channel traffic_src".split()
_SCALAR_NOT_NULL_EXPRS = ", ".join(f"{name} IS NOT NULL" for name in _SCALAR_COLUMNS)

COLUMN_CENSUS = f"""
SELECT column_name, count(*) FILTER (route = 'main') AS main_records,
       count(*) FILTER (route = 'outlier') AS outlier_records, count(*) FILTER (filled) AS filled_records,
       min(record_id) AS first_record_id
FROM (SELECT record_id, route, column_name, filled FROM {WIDE_NAMES}
      UNION ALL SELECT record_id, route, unnest({_SCALAR_COLUMNS}), unnest([{_SCALAR_NOT_NULL_EXPRS}]) FROM {with_hit_counts()})
GROUP BY column_name
"""

RUNNING_LOAD_TOTALS = f"""
WITH firsts AS (SELECT min(batch_id) AS first_batch FROM {WIDE_NAMES} GROUP BY column_name)
SELECT batch_id, count(*) AS batch_rows, (sum(count(*)) OVER so_far)::BIGINT AS rows_so_far,
       100 * rows_so_far / (SELECT count(*) FROM visits) AS percent_done,
       coalesce(max(max(hits_count)) OVER so_far, 0) AS max_hits_so_far,
       (sum(count(*) FILTER (route = 'outlier')) OVER so_far)::BIGINT AS outliers_so_far,
       {len(_SCALAR_COLUMNS)} + (SELECT count(*) FROM firsts WHERE first_batch <= batch_id) AS columns_so_far
FROM {with_hit_counts()} GROUP BY batch_id WINDOW so_far AS (ORDER BY batch_id)
"""

HIT_LIMIT_TRADEOFF = f"""
WITH needs AS (SELECT min(coalesce(hits_count, 0)) AS least_limit FROM {WIDE_NAMES} GROUP BY column_name)
SELECT hits_count AS hit_limit, count(*) AS records_at,
       coalesce(sum(count(*)) OVER above, 0)::BIGINT AS outlier_records,
       coalesce(sum(sum(hits_count)) OVER above, 0)::BIGINT AS outlier_hits,
       {len(_SCALAR_COLUMNS)} + (SELECT count(*) FROM needs WHERE least_limit <= hits_count) AS main_columns
FROM {with_hit_counts()} WHERE hits_count IS NOT NULL GROUP BY hits_count
WINDOW above AS (ORDER BY hits_count ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
"""

"""DuckDB SQL equivalents of the queries in `hits`."""

from visitloom.queries.shared_sql import with_hit_counts

HITS_REPORT = f"""
SELECT count(*) AS row_count, count(hits_count) AS counted_rows, min(hits_count) AS min_hits,
       quantile_cont(hits_count, 0.25) AS q1, median(hits_count) AS median_hits, avg(hits_count) AS mean_hits,
       quantile_cont(hits_count, 0.75) AS q3, max(hits_count) AS max_hits, stddev_pop(hits_count) AS std_hits,
       count(*) FILTER (route = 'outlier') AS outlier_rows
FROM {with_hit_counts()}
"""

HITS_BOXPLOT = f"""
WITH boxed AS (
    SELECT hits_count AS n, quantile_cont(n, 0.25) OVER () AS low, quantile_cont(n, 0.75) OVER () AS high,
           n < low - 1.5 * (high - low) AS is_low, n > high + 1.5 * (high - low) AS is_high
    FROM {with_hit_counts()})
SELECT min(low) AS q1, median(n) AS median_hits, min(high) AS q3,
       least(min(n) FILTER (NOT is_low), min(low)) AS whisker_low,
       greatest(max(n) FILTER (NOT is_high), min(high)) AS whisker_high,
       count(*) FILTER (is_low) AS fliers_low, count(*) FILTER (is_high) AS fliers_high,
       coalesce(list(DISTINCT n ORDER BY n) FILTER (is_low OR is_high), []) AS flier_values
FROM boxed
"""

NUMBER_AND_ROUTE_VISITS = f"""
SELECT record_id, row_number() OVER (ORDER BY record_id) AS row_no, hits_count, route FROM {with_hit_counts()}
"""

TOP_OUTLIER_VISITS = f"""
SELECT (row_number() OVER (ORDER BY hits_count DESC, record_id))::INTEGER AS place, record_id, row_no, visit_id,
       hits_count, greatest(count(*) OVER () - 10, 0) AS more_outliers
FROM ({NUMBER_AND_ROUTE_VISITS}) JOIN visits USING (record_id)
WHERE route = 'outlier'
QUALIFY place <= 10
"""

MAX_HITS_SAMPLE = f"""
SELECT 'visits' AS source_table, count(*) AS sample_rows, false AS used_count_column,
       coalesce(max(hits_count), 0)::BIGINT AS max_hits
FROM {with_hit_counts("(FROM visits ORDER BY record_id LIMIT 5000)")}
UNION ALL
SELECT 'flat_visits', count(*), true, coalesce(max(hits_count), 0) FROM (FROM flat_visits ORDER BY row_id LIMIT 5000)
"""

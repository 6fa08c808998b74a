"""DuckDB SQL equivalents of the queries in `profiles`."""

from visitloom.queries.shared_sql import (
    FINITE_VALUE_TEMPLATE,
    TEXT_CELLS,
    flat_cells,
    flat_columns,
)


def _build_padded_cells_sql(value_template: str, *data_types: str) -> str:
    """Build SQL to unpivot the flat visits. An empty table yields one row per column with a null `row_id`."""
    column_names_sql = f"(SELECT unnest({flat_columns(*data_types)}) AS column_name)"
    return f"{column_names_sql} LEFT JOIN {flat_cells(value_template, *data_types)} USING (column_name)"


PROFILE_NUMERIC_COLUMNS = f"""
SELECT column_name, coalesce(avg(value), 0) AS mean_value, coalesce(median(value), 0) AS median_value,
       CASE WHEN count(value) = 0 THEN 0 ELSE stddev_samp(value) END AS std_value,
       coalesce(min(value), 0) AS min_value, coalesce(max(value), 0) AS max_value,
       count(row_id) - count(value) AS null_count, count(*) FILTER (value = 0) AS zero_count
FROM {_build_padded_cells_sql(FINITE_VALUE_TEMPLATE, "bigint", "double", "boolean")} GROUP BY column_name
"""

PROFILE_TEXT_COLUMNS = f"""
SELECT column_name, count(row_id) - count(value) AS null_count, count(*) FILTER (value = '') AS empty_count,
       count(DISTINCT value) AS distinct_count,
       avg(coalesce(length(value), 0)) FILTER (row_id IS NOT NULL) AS mean_length
FROM {_build_padded_cells_sql("{0}", "string")} GROUP BY column_name
"""

TOP_VALUES = f"""
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INTEGER AS place,
       value AS full_value, CASE WHEN length(value) > 50 THEN left(value, 47) || '...' ELSE value END AS display_value,
       count(*) AS value_count
FROM {TEXT_CELLS} WHERE value IS NOT NULL GROUP BY column_name, value
QUALIFY place <= 5
"""


def _with_outlier_fences(group: str) -> str:
    return f"""(
        SELECT *, quantile_cont(value, 0.25) OVER peers AS q1, quantile_cont(value, 0.75) OVER peers AS q3,
               q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
        FROM {_build_padded_cells_sql(FINITE_VALUE_TEMPLATE, "bigint", "double")} WINDOW peers AS (PARTITION BY {group}))"""


SEVERE_OUTLIER_COUNTS = f"""
SELECT column_name, count(value) AS value_count, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (value < lower_fence) AS low_outliers, count(*) FILTER (value > upper_fence) AS high_outliers
FROM {_with_outlier_fences("column_name")} GROUP BY ALL
"""

SEVERE_OUTLIERS_PER_BATCH = f"""
SELECT row_id, column_name, batch_id, value AS outlier_value, lower_fence, upper_fence
FROM {_with_outlier_fences("batch_id, column_name")} WHERE value NOT BETWEEN lower_fence AND upper_fence
"""

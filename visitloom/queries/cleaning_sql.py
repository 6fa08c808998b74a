"""DuckDB SQL equivalents of the `cleaning` queries."""

from visitloom.queries.profiles_sql import SEVERE_OUTLIER_COUNTS
from visitloom.queries.shared_sql import (
    FINITE_VALUE_TEMPLATE,
    MISSING_MARKERS_SQL,
    MONTH_FIRST_DATE_FORMATS,
    TEXT_CELLS,
    date_parse_attempts,
    first_non_null_position,
    flat_columns,
    normalize_whitespace,
)

_NORMALIZED_CELLS = f"""(
    SELECT *, {normalize_whitespace("value")} AS tidied, regexp_matches(column_name, 'date|fecha') AS is_date FROM {TEXT_CELLS})"""

_CLEANING_STAGES = f"""(
    SELECT *, count(DISTINCT prepared) OVER (PARTITION BY column_name) < 20 AS is_category
    FROM (SELECT *, list_any_value(attempts) AS moment, coalesce(moment::VARCHAR, tidied) AS prepared
          FROM (SELECT *, CASE WHEN is_date THEN {date_parse_attempts("tidied")} END AS attempts FROM {_NORMALIZED_CELLS})))"""


def build_cleaned_table_sql(category_predicate: str) -> str:
    """Build the SQL for the cleaned flat visits, given a predicate that matches cells of categorical columns."""
    string_exprs = [f"cells['{name}'] AS {name}" for name in flat_columns("string")]
    double_exprs = [
        f"{FINITE_VALUE_TEMPLATE.format(name)} AS {name}"
        for name in flat_columns("double")
    ]
    return f"""
    WITH cleaned AS (
        SELECT row_id, map_from_entries(list((column_name, if({category_predicate}, lower(prepared), prepared)))) AS cells
        FROM {_CLEANING_STAGES} GROUP BY row_id)
    SELECT flat_visits.* REPLACE ({", ".join(string_exprs + double_exprs)}) FROM flat_visits JOIN cleaned USING (row_id)
    """


CLEAN_FLAT_VISITS = build_cleaned_table_sql("is_category")

CLEANING_REPORT = f"""
WITH changes AS (
    SELECT column_name, unnest([
        CASE WHEN tidied <> value THEN 'white_space' END,
        CASE WHEN moment IS NOT NULL THEN 'date_parsed' WHEN is_date AND value IS NOT NULL THEN 'date_unparsed' END,
        CASE WHEN is_category AND lower(prepared) <> prepared THEN 'category_folded' END]) AS change_type
    FROM {_CLEANING_STAGES})
SELECT change_type, column_name, count(*) AS cell_count FROM changes WHERE change_type IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'severe_outlier', column_name, low_outliers + high_outliers AS n FROM ({SEVERE_OUTLIER_COUNTS}) WHERE n > 0
UNION ALL
SELECT 'rows_processed', '*', count(*) FROM flat_visits
"""

WHITE_SPACE_CHANGES = f"""
SELECT row_id, column_name, value AS raw_value, tidied AS clean_value FROM {_NORMALIZED_CELLS} WHERE tidied <> value
"""

PARSE_DATE_COLUMNS = f"""
SELECT row_id, column_name, value AS raw_value, moment AS parsed, {first_non_null_position("attempts")} AS form_no,
       CASE WHEN value IS NULL THEN 'null' WHEN moment IS NULL THEN 'unparsed' ELSE 'parsed' END AS status
FROM {_CLEANING_STAGES} WHERE is_date
"""

PARSE_DATES_CUSTOM_FORMATS = f"""
WITH tried AS (
    SELECT record_id, {date_parse_attempts("tidied", MONTH_FIRST_DATE_FORMATS)} AS own,
           list_any_value({date_parse_attempts("tidied")}) AS usual
    FROM (SELECT record_id, {normalize_whitespace("visit_date")} AS tidied FROM visits))
SELECT record_id, coalesce(list_any_value(own), usual) AS parsed,
       coalesce({first_non_null_position("own")}, CASE WHEN usual IS NOT NULL THEN 0 END) AS format_no,
       parsed IS DISTINCT FROM usual AS differs
FROM tried
"""

COERCE_INVALID_NUMBERS = rf"""
WITH converted AS (
    SELECT *, try_cast(regexp_extract(tidied, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS number
    FROM {_NORMALIZED_CELLS} WHERE column_name LIKE '%price' AND value IS NOT NULL)
SELECT row_id, column_name, value AS raw_value, {FINITE_VALUE_TEMPLATE.format("number")} AS number_value,
       CASE WHEN tidied IN {MISSING_MARKERS_SQL} THEN 'missing' WHEN isfinite(number) THEN 'valid' ELSE 'invalid' END AS status
FROM converted
"""

FOLD_CATEGORIES = f"""
SELECT column_name, lower(tidied) AS category, count(*) AS row_count, count(DISTINCT tidied)::INTEGER AS spellings,
       (sum(spellings) OVER (PARTITION BY column_name))::INTEGER AS column_spellings
FROM {_NORMALIZED_CELLS} WHERE value IS NOT NULL GROUP BY 1, 2
QUALIFY column_spellings < 20
"""

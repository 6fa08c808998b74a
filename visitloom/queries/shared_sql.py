"""Shared DuckDB SQL fragments for the *_sql modules, which provide reference queries for the tests.

The statements refer to the source tables by name.
"""

from __future__ import annotations

from visitloom.functions.text import MISSING_MARKERS, WHITESPACE
from visitloom.sources.tables import FLAT_ID_COLUMNS, FLAT_VISITS_SCHEMA

MISSING_MARKERS_SQL = "(" + ", ".join(f"'{marker}'" for marker in MISSING_MARKERS) + ")"

_DAY_FIRST = r"\d\d?{0}\d\d?{0}\d{{4}}"
_YEAR_FIRST = r"\d{4}-\d\d?-\d\d?"
_TIME = r" \d\d?:\d\d?:\d\d?"
DEFAULT_DATE_FORMATS = (
    ("%d/%m/%Y", _DAY_FIRST.format("/")),
    ("%Y-%m-%d", _YEAR_FIRST),
    ("%d-%m-%Y", _DAY_FIRST.format("-")),
    ("%d/%m/%Y %H:%M:%S", _DAY_FIRST.format("/") + _TIME),
    ("%Y-%m-%d %H:%M:%S", _YEAR_FIRST + _TIME),
    (
        "%Y-%m-%dT%H:%M:%S",
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?",
    ),
    ("%m/%d/%Y", _DAY_FIRST.format("/")),
    ("%m/%d/%Y %H:%M:%S", _DAY_FIRST.format("/") + _TIME),
    ("%Y%m%d", r"\d{8}"),
)
MONTH_FIRST_DATE_FORMATS = (
    DEFAULT_DATE_FORMATS[6],
    ("%m-%d-%Y", _DAY_FIRST.format("-")),
    DEFAULT_DATE_FORMATS[7],
)


def normalize_whitespace(text: str) -> str:
    """Build SQL to collapse and trim whitespace."""
    return f"trim(regexp_replace({text}, '{WHITESPACE}+', ' ', 'g'), ' ')"


def label(text: str) -> str:
    """Build SQL to normalize whitespace and lowercase text, defaulting to '(not set)' if null or empty."""
    return f"coalesce(nullif(lower({normalize_whitespace(text)}), ''), '(not set)')"


def date_parse_attempts(
    text: str, formats: tuple[tuple[str, str], ...] = DEFAULT_DATE_FORMATS
) -> str:
    """Build SQL to parse whitespace-normalized text into a list with one timestamp per format, null on failure."""
    offset = rf"coalesce(try_cast(ltrim(regexp_extract({text}, '[+-]\d\d:\d\d$'), '+') AS INTERVAL), INTERVAL 0 DAY)"
    attempts = ", ".join(
        f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime(left({text}, 19), '{date_format}') END"
        for date_format, pattern in formats
    )
    return f"[CASE WHEN year(t) BETWEEN 1678 AND 2261 THEN t - {offset} END FOR t IN [{attempts}]]"


def first_non_null_position(attempts: str) -> str:
    """Build SQL for the 1-based position of the first non-null parse attempt."""
    return f"list_position([t IS NOT NULL FOR t IN {attempts}], true)"


def parsed(cell: str) -> str:
    """Build SQL to parse a JSON or Python literal cell as JSON, or null if invalid.

    NaN and trailing commas are rejected explicitly because DuckDB's parser accepts them.
    """
    tokens = rf"""regexp_extract_all({cell}, '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|\w+|,\s*[\]}}]|.')"""
    characters = (
        r"regexp_extract_all(token[2:-2], '(?s)\\x[[:xdigit:]]{2}|\\.|[^\\\x22]+|.')"
    )
    json_string = rf"""'"' || array_to_string([
        CASE WHEN c = '"' THEN '\"' WHEN c = '\''' THEN '''' WHEN c LIKE '\x__' THEN '\u00' || c[3:] ELSE c END
        FOR c IN {characters}], '') || '"'"""
    return f"""try_cast(array_to_string([
        CASE WHEN token IN ('True', 'False') THEN lower(token)
             WHEN token = 'None' THEN 'null'
             WHEN regexp_full_match(token, '(?is)nan|inf|infinity|,.+') THEN '?'
             WHEN length(token) > 1 AND token[1] IN ('"', '''') THEN {json_string}
             ELSE token END
        FOR token IN {tokens}], '') AS JSON)"""


def json_member(json_obj: str, key: str) -> str:
    """Build SQL to extract a JSON object field, using the last value if the key is duplicated."""
    return f"list_reverse(json_extract({json_obj}, '$.*'))[list_position(list_reverse(json_keys({json_obj})), '{key}')]"


def json_array_elements(value: str) -> str:
    """Build SQL to extract the elements of a JSON array, or null for any other type."""
    return f"(CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') END)"


def text_field(json_obj: str, key: str) -> str:
    """Build SQL to extract a JSON string field, or null for any other type."""
    value = json_member(json_obj, key)
    return f"(CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END)"


def integer_field(json_obj: str, key: str) -> str:
    """Build SQL to extract a JSON field as BIGINT, or null unless it is an integer or an integer string."""
    text = f"json_extract_string({json_member(json_obj, key)}, '$')"
    return f"try_cast(regexp_extract({normalize_whitespace(text)}, '^[+-]?[0-9]+$') AS BIGINT)"


def boolean_field(json_obj: str, key: str) -> str:
    """Build SQL to extract a JSON boolean field, or null for any other type."""
    return f"(CASE {json_member(json_obj, key)}::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END)"


def with_hit_counts(table: str = "visits") -> str:
    """Build a subquery that adds `hit_list`, `hits_count` and `route` to a table."""
    return f"""(
        SELECT *, {json_array_elements("hits_json")} AS hit_list, len(hit_list)::INTEGER AS hits_count,
               CASE WHEN hits_count > 250 THEN 'outlier' ELSE 'main' END AS route
        FROM (SELECT *, {parsed("hits")} AS hits_json FROM {table}))"""


HITS = f"""(
    SELECT * FROM (
        SELECT record_id, visit_id, visitor_id, start_time, unnest(hit_list) AS hit,
               generate_subscripts(hit_list, 1)::INTEGER AS hit_index
        FROM {with_hit_counts()})
    WHERE json_type(hit) = 'OBJECT')"""

_NON_HIT_CELLS = " UNION ALL ".join(
    f"SELECT record_id, '{name}', {parsed(name)}, 0, false FROM visits"
    for name in ("device", "geo", "totals", "custom_dims")
)

# One row per visit and expanded column name, with the visit's columns and a `filled` flag for non-null values.
WIDE_NAMES = f"""(
    WITH members AS (
        SELECT record_id, 'hits_' || hit_index || '_' || unnest(json_keys(hit)) AS name,
               unnest(json_extract(hit, '$.*')) AS value, generate_subscripts(json_keys(hit), 1) AS place
        FROM {HITS}),
    holders AS (
        SELECT *, true AS in_hit FROM members QUALIFY place = max(place) OVER (PARTITION BY record_id, name)
        UNION ALL {_NON_HIT_CELLS}),
    lists AS (FROM (SELECT *, {json_array_elements("value")} AS items FROM holders) WHERE len(items) > 0),
    objects AS (
        SELECT record_id, name, value, place FROM holders
        UNION ALL SELECT record_id, name || if(in_hit, '_1', '_item1'), items[1], place FROM lists),
    cells AS (
        SELECT record_id, name || '_' || unnest(json_keys(value)) AS column_name, place,
               json_type(unnest(json_extract(value, '$.*'))) <> 'NULL' AS filled
        FROM objects
        UNION ALL SELECT record_id, name || if(in_hit, '_count', '_list_length'), place, true FROM lists
        UNION ALL SELECT record_id, name, place, json_type(value) <> 'NULL' FROM holders
                  WHERE in_hit AND json_type(value) <> 'OBJECT' AND json_array_length(value) = 0
        UNION ALL SELECT record_id, 'hits_count', 0, true FROM {with_hit_counts()} WHERE hits_count IS NOT NULL)
    FROM (SELECT record_id, column_name, arg_max(filled, place) AS filled FROM cells GROUP BY ALL)
    JOIN {with_hit_counts()} USING (record_id))"""


def flat_columns(*data_types: str) -> list[str]:
    """Return the non-ID columns of the flat visits that have one of the given Spark types."""
    fields = (field.split() for field in FLAT_VISITS_SCHEMA.split(","))
    return [
        name
        for name, data_type in fields
        if data_type in data_types and name not in FLAT_ID_COLUMNS
    ]


def flat_cells(value_template: str, *data_types: str) -> str:
    """Build a subquery that unpivots the flat visits to one row per visit and column.

    In `value_template`, {0} is the placeholder for the column name.
    """
    selects = (
        f"SELECT row_id, batch_id, '{name}' AS column_name, {value_template.format(name)} AS value FROM flat_visits"
        for name in flat_columns(*data_types)
    )
    return f"({' UNION ALL '.join(selects)})"


FINITE_VALUE_TEMPLATE = "CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE END"
TEXT_CELLS = flat_cells("{0}", "string")

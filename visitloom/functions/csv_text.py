"""Parse CSV records into arrays of fields, and serialize sparse cells as CSV records.

Spark's CSV reader requires one schema for all files, plans one column per field and cannot distinguish records with
too few fields from those with too many. Arrays have none of these limitations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    array_repeat,
    array_size,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from visitloom.functions import csv_batches
from visitloom.functions.arrays import empty_if_null, cumulative_sums, tally
from visitloom.functions.binding import let
from visitloom.functions.text import is_missing

# Serialize these helpers with the task so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(csv_batches)


@dataclass(frozen=True)
class Dialect:
    """Parsing rules for a CSV dialect."""

    field_pattern: str
    unquote: Callable[[Column], Column]
    multi_line: bool
    detects_encoding: bool
    allows_crlf: bool = True
    splits_in_batches: bool = False


def _strip_quotes(field: Column) -> Column:
    return substring(field.cast("binary"), 2, octet_length(field) - 2).cast("string")


def _unquote_standard(field: Column) -> Column:
    unescaped = F.replace(_strip_quotes(field), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _unquote_tolerant(raw: Column) -> Column:
    field = ltrim(raw)
    return (
        when(
            field.startswith('"'),
            regexp_replace(_strip_quotes(field), r'(?s)[\\"](.)', "$1"),
        )
        .when(field.contains("\\"), regexp_replace(field, r"(?s)\\(.)", "$1"))
        .otherwise(field)
    )


# Raw exports: doubled quotes, line breaks inside quotes, UTF-8 or Latin-1.
STANDARD = Dialect(
    field_pattern=r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+',
    unquote=_unquote_standard,
    multi_line=True,
    detects_encoding=True,
)

# This library's output: line endings are always LF, so a preceding CR is part of a quoted value.
OWN_OUTPUT = replace(STANDARD, allows_crlf=False, splits_in_batches=True)

# Wide files from other tools: one record per line, always UTF-8; also allows backslash escapes and leading spaces.
TOLERANT = Dialect(
    field_pattern=r' *+(?:"[^"\\]*+(?:(?:""|\\.)[^"\\]*+)*+"|(?!")[^,\\]*+(?:\\.[^,\\]*+)*+)',
    unquote=_unquote_tolerant,
    multi_line=False,
    detects_encoding=False,
)


def split_record(text: Column, dialect: Dialect) -> Column:
    """Parse a record into runs (a count of `empty` fields followed by one unquoted `field`), or null if malformed.

    Consecutive empty fields in a wide record therefore need only one regex match. An empty sentinel field is appended
    before splitting. A malformed field consumes the remaining text, so the record is valid if and only if the last
    field parsed is the sentinel. `count_fields` and `all_fields` exclude the sentinel.
    """
    pattern = rf"(?s),++(?:(?:{dialect.field_pattern})(?=,|\z)|.*+)"

    def parse_token(token: Column) -> Column:
        def build_run(comma_count: Column) -> Column:
            field = let(
                substr(token.cast("binary"), comma_count + 1).cast("string"),
                dialect.unquote,
            )
            return struct((comma_count - 1).alias("empty"), field.alias("field"))

        leading_commas = octet_length(regexp_extract(token, ",++", 0))
        return let(when(token.startswith(",,"), leading_commas).otherwise(1), build_run)

    def parse_if_valid(tokens: Column) -> Column:
        return when(
            element_at(tokens, -1).rlike(r"\A,++\z"), transform(tokens, parse_token)
        )

    return let(
        regexp_extract_all(concat(lit(","), text, lit(",")), lit(pattern), 0),
        parse_if_valid,
    )


def split_records(text: Column, dialect: Dialect) -> Column:
    """Apply `split_record` to a DataFrame column. Do not use inside a higher-order function's lambda.

    If the dialect sets `splits_in_batches`, only records with stray quotes fall back to row-by-row parsing.
    """
    if not dialect.splits_in_batches:
        return split_record(text, dialect)
    split_udf = arrow_udf(
        csv_batches.split_well_quoted, "array<struct<empty:int,field:string>>"
    )
    return coalesce(split_udf(text), split_record(text, dialect))


def count_fields(runs: Column) -> Column:
    """Return the number of fields in a parsed record."""
    return aggregate(
        runs["empty"], array_size(runs) - 1, lambda acc, empty_count: acc + empty_count
    )


def all_fields(runs: Column) -> Column:
    """Expand a parsed record into an array with one string per field."""
    fields = transform(
        runs,
        lambda run: concat(array_repeat(lit(""), run["empty"]), array(run["field"])),
    )
    return F.slice(flatten(fields), 1, count_fields(runs))


def distinct_names(names: Column) -> Column:
    """Deduplicate header names by giving each duplicate the lowest unused suffix (.1, .2, ...).

    Sorting groups duplicates together, which avoids a search per name in very wide headers.
    """

    def build_unique_names(name: Column, count: Column, reserved: Column) -> Column:
        candidates = transform(
            sequence(lit(1), count + array_size(reserved)),
            lambda n: concat_ws(".", name, n),
        )
        suffixed = when(
            count > 1, F.slice(array_except(candidates, reserved), 1, count - 1)
        )
        return concat(array(name), empty_if_null(suffixed))

    def deduplicate_sorted(reserved: Column) -> Column:
        return flatten(
            transform(
                tally(names),
                lambda group: build_unique_names(group["item"], group["n"], reserved),
            )
        )

    positions = sort_array(
        transform(names, lambda name, i: struct(name, i.alias("place")))
    )["place"]
    renamed = let(F.filter(names, lambda name: name.contains(".")), deduplicate_sorted)
    return sort_array(
        zip_with(positions, renamed, lambda pos, name: struct(pos, name.alias("name")))
    )["name"]


def get_field_by_name(fields: Column, columns: Column, name: str) -> Column:
    """Return the field for a column name, or null if it is missing from the header or the record."""
    return get(fields, (array_position(columns, name) - 1).cast("int"))


def cell(ordinal: Column, value: Column) -> Column:
    """Build the struct for one populated field of a wide row. Ordinals are 1-based; names are stored in the header."""
    return struct(ordinal.alias("ordinal"), value.alias("value"))


def non_empty_cells(runs: Column) -> Column:
    """Convert a parsed record to sparse form, with one `cell` per non-empty field. Empty fields add no overhead."""
    ordinals = cumulative_sums(
        transform(runs["empty"], lambda empty_count: empty_count + 1)
    )
    return F.filter(
        zip_with(ordinals, runs["field"], cell), lambda entry: entry["value"] != ""
    )


def non_missing_cells(runs: Column) -> Column:
    """Return `non_empty_cells`, excluding missing-value markers."""
    return F.filter(non_empty_cells(runs), lambda entry: ~is_missing(entry["value"]))


def to_dense_values(cells: Column, width: Column) -> Column:
    """Convert sparse cells to a dense array with one value per column, filling gaps with null."""
    null_value = lit(None).cast("string")
    runs = transform(
        cells,
        lambda entry, i: array_append(
            array_repeat(null_value, _count_empty_columns(cells, i, entry["ordinal"])),
            entry["value"],
        ),
    )
    return concat(
        flatten(runs),
        array_repeat(
            null_value, _count_empty_columns(cells, array_size(cells), width + 1)
        ),
    )


def quote(value: Column) -> Column:
    """Format a value as a standard CSV field, quoting it if a reader could otherwise alter it."""
    quoted = concat(lit('"'), F.replace(value, lit('"'), lit('""')), lit('"'))
    return when(value.rlike(r'[",\r\n]|\A[ \x{feff}]'), quoted).otherwise(value)


def render_header(names: Column) -> Column:
    """Format column names as a standard CSV header."""
    return array_join(transform(names, quote), ",")


def pad_record(text: Column, empty_fields: Column) -> Column:
    """Append empty fields. Quote a record with a single empty field so readers do not skip it as a blank line."""
    padded = concat(text, repeat(lit(","), empty_fields))
    return when((text == "") & (empty_fields == 0), '""').otherwise(padded)


def _count_empty_columns(cells: Column, i: Column, ordinal: Column) -> Column:
    """Count the empty columns between the cell at index `i - 1` and column `ordinal`."""
    return ordinal - coalesce(get(cells, i - 1)["ordinal"], lit(0)) - 1

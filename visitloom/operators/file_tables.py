"""Build tables from the lines and records of CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_prepend,
    array_size,
    col,
    element_at,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

from visitloom.functions import encoding
from visitloom.functions.binding import let
from visitloom.functions.csv_text import get_field_by_name, non_missing_cells
from visitloom.functions.dates import to_timestamp
from visitloom.functions.numbers import floor_divide, to_integer, to_number
from visitloom.functions.text import null_if_missing, tidy, to_boolean
from visitloom.functions.wide_names import field_name, hit_index
from visitloom.operators.lookup import Lookup
from visitloom.operators.ordering import with_row_numbers, with_block
from visitloom.sources.csv_files import CsvFiles, is_loadable

# A column's role is an integer sort key that encodes its hit index and which of these keys it holds (0 for any other).
_HIT_KEYS = ("type", "page", "title", "time")
_ROLES_PER_HIT = len(_HIT_KEYS) + 1
_VISIT_ID_ROLE = -1

# String parser for each data type supported in a declared schema.
_PARSERS_BY_TYPE = {
    "string": lambda text: text,
    "bigint": to_integer,
    "double": to_number,
    "boolean": to_boolean,
    "timestamp_ntz": lambda text: to_timestamp(tidy(text)),
}


def apply_schema(records_df: DataFrame, schema: str) -> DataFrame:
    """Apply a DDL schema to the retained records, matching columns by name and adding a per-file `row_no`.

    Undeclared columns are dropped. Absent fields, missing-value markers and unparseable values become null.
    """
    columns = [_parse_declared_field(field) for field in StructType.fromDDL(schema)]
    typed_df = records_df.select("file_id", "line_no", *columns)
    return with_row_numbers(typed_df, "line_no", ["file_id"]).select(
        "file_id", "row_no", *typed_df.columns[1:]
    )


def unpivot_hits(csv_files: CsvFiles, index_base: int = 1) -> DataFrame:
    """Unpivot each loadable wide record to one row per hit that has a value in any of its hits_<i>_ columns.

    Column names are parsed once per header. Populated cells are sorted by hit within each record to avoid a shuffle.
    """

    def encode_role(name: Column) -> Column:
        offset = array_position(
            lit([f"hits_n_{key}" for key in _HIT_KEYS]), field_name(name)
        )
        hit_role = when(
            hit_index(name) >= index_base,
            hit_index(name).cast("bigint") * _ROLES_PER_HIT + offset,
        )
        return when(name == "visit_id", _VISIT_ID_ROLE).otherwise(hit_role)

    def with_role(cell: Column) -> Column:
        return struct(
            element_at("roles", cell["ordinal"]).alias("role"),
            cell["value"].alias("value"),
        )

    def decode_hit_index(cell: Column) -> Column:
        return floor_divide(cell["role"], _ROLES_PER_HIT).cast("int")

    def group_by_hit(cells: Column) -> Column:
        boundaries = transform(
            cells,
            lambda cell, i: when(
                ~decode_hit_index(cell).eqNullSafe(decode_hit_index(get(cells, i + 1))),
                i + 1,
            ),
        )

        def slice_cells(ends: Column) -> Column:
            starts = F.slice(array_prepend(ends, 0), 1, array_size(ends))
            return zip_with(
                starts,
                ends,
                lambda start, end: struct(
                    get(cells, 0), F.slice(cells, start + 1, end - start)
                ),
            )

        return let(array_compact(boundaries), slice_cells)

    def get_hit_field(key: str) -> Column:
        offset = _HIT_KEYS.index(key) + 1
        return get(
            F.filter("hit", lambda cell: cell["role"] % _ROLES_PER_HIT == offset), 0
        )["value"]

    role_lookup = Lookup(
        csv_files.files.select(
            "file_id", transform("columns", encode_role).alias("roles")
        ),
        ["file_id"],
    )
    cells = F.filter(
        transform(non_missing_cells(col("runs")), with_role),
        lambda cell: cell["role"].isNotNull(),
    )
    return (
        role_lookup.join(csv_files.records().filter(is_loadable()), salt="block")
        .select(
            "file_id",
            "line_no",
            inline(let(sort_array(cells), group_by_hit)).alias("first", "hit"),
        )
        .withColumn("hit_index", decode_hit_index(get("hit", 0)))
        .filter(col("hit_index") >= 0)
        .select(
            "file_id",
            "line_no",
            "hit_index",
            when(
                col("first.role") == _VISIT_ID_ROLE, to_integer(col("first.value"))
            ).alias("visit_id"),
            get_hit_field("type").alias("hit_type"),
            get_hit_field("page").alias("page"),
            get_hit_field("title").alias("title"),
            let(get_hit_field("time"), to_integer).alias("time_ms"),
            array_size("hit").alias("filled_fields"),
        )
    )


def repair_lines(lines_df: DataFrame) -> DataFrame:
    """Decode each line to valid UTF-8 `line_text`, with its `block` and the number of `replacements` made."""
    file_start_lookup = Lookup(
        lines_df.groupBy("file_id").agg(F.min("line_no").alias("file_start")),
        ["file_id"],
    )
    line = col("line_bytes")
    text = encoding.decode(
        encoding.content(line, col("line_no") == col("file_start")), lit(encoding.UTF_8)
    )
    replacements = encoding.replacement_count(line, col("line_text"))
    return (
        file_start_lookup.join(with_block(lines_df, "line_no"), salt="block")
        .withColumn("line_text", text)
        .select(
            "file_id",
            "block",
            "line_no",
            "line_text",
            replacements.alias("replacements"),
        )
    )


def _parse_declared_field(field: StructField) -> Column:
    parser = _PARSERS_BY_TYPE.get(field.dataType.simpleString())
    if parser is None:
        raise ValueError(
            f"Column {field.name} must have one of the types {', '.join(_PARSERS_BY_TYPE)}"
        )
    text = get_field_by_name(col("fields"), col("columns"), field.name)
    return let(text, lambda raw_value: parser(null_if_missing(raw_value))).alias(
        field.name
    )

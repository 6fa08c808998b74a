"""Step one: flatten nested cells into wide column names and values, and route each visit by its hit count.

Each expanded visit remains a single row with its plain columns, `hits_count`, `route`, and `cells`, a map from wide
column name to value. Expansion therefore requires no shuffle and no prior knowledge of the keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    flatten,
    get,
    inline,
    is_variant_null,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
)

from visitloom.functions.binding import let, evaluate_once
from visitloom.functions.json_cells import list_length
from visitloom.functions.json_values import value_text
from visitloom.functions.strict_json import to_strict_json, hits_to_strict_json
from visitloom.functions.wide_names import (
    HITS,
    HITS_COUNT,
    EmitFunction,
    FieldPath,
    wide_entries,
)
from visitloom.operators.columns import column
from visitloom.session import configure_session

NESTED_COLUMNS = ("device", "geo", "totals", "custom_dims", HITS)
HIT_LIMIT = 250
MAIN, OUTLIER = "main", "outlier"

CellRenderer = Callable[[Column], Column]


@dataclass(frozen=True)
class ExpansionOptions:
    """Options for the expansion step.

    hit_limit: visits with more hits than this are outliers.
    index_base: the starting index, 0 or 1, for list positions in wide column names.
    strict: parse cells with the lossy `strict_json` rules instead of as JSON or literal notation.
    nested_share: a CSV column is treated as nested if at least this fraction of its populated fields is enclosed
        in brackets. If None, nested columns are inferred from the first retained record only.
    """

    hit_limit: int = HIT_LIMIT
    index_base: int = 1
    strict: bool = False
    nested_share: float | None = None

    def __post_init__(self) -> None:
        if self.hit_limit < 0:
            raise ValueError(f"hit_limit must not be negative: {self.hit_limit}")
        if self.index_base not in (0, 1):
            raise ValueError(f"index_base must be 0 or 1: {self.index_base}")
        if self.nested_share is not None and not 0 < self.nested_share <= 1:
            raise ValueError(
                f"nested_share must be above 0 and at most 1: {self.nested_share}"
            )


DEFAULT_EXPANSION = ExpansionOptions()


def route(hit_limit: int = HIT_LIMIT) -> Column:
    """Return 'outlier' if `hits_count` exceeds the limit, otherwise 'main' (including for null counts)."""
    return when(col(HITS_COUNT) > hit_limit, OUTLIER).otherwise(MAIN)


def count_hits(visits_df: DataFrame, hit_limit: int = HIT_LIMIT) -> DataFrame:
    """Add `hits_count` and `route` without expanding the nested columns."""
    return visits_df.withColumn(
        HITS_COUNT, evaluate_once(list_length(col(HITS)))
    ).withColumn("route", route(hit_limit))


def split_columns(
    visits_df: DataFrame, nested_cols: Sequence[str] = NESTED_COLUMNS
) -> tuple[list[str], list[str]]:
    """Split the column names into plain and nested lists, preserving schema order."""
    names = visits_df.columns
    return [name for name in names if name not in nested_cols], [
        name for name in names if name in nested_cols
    ]


def named_cell(name: Column, cell: Column) -> Column:
    """Build a struct with `column_name` and `cell` fields."""
    return struct(name.alias("column_name"), cell.alias("cell"))


def nested_cells(
    visits_df: DataFrame, nested_cols: Sequence[str] = NESTED_COLUMNS
) -> Column:
    """Return a row's nested cells as an array of `named_cell` structs."""
    pairs = [
        named_cell(lit(name), column(name))
        for name in split_columns(visits_df, nested_cols)[1]
    ]
    return array(*pairs).cast("array<struct<column_name:string,cell:string>>")


def entries(
    cells: Column, emit: EmitFunction, options: ExpansionOptions = DEFAULT_EXPANSION
) -> Column:
    """Flatten a row's nested cells into wide entries, using a single expression for any number of columns."""

    def flatten_cell(pair: Column) -> Column:
        name, cell = pair["column_name"], pair["cell"]
        if options.strict:
            cell = when(name == HITS, hits_to_strict_json(cell)).otherwise(
                to_strict_json(cell)
            )
        return let(
            cell, lambda text: wide_entries(name, text, emit, options.index_base)
        )

    return flatten(transform(cells, flatten_cell))


def is_filled(value: Column) -> Column:
    """Check that a variant is not null. Use as a cheaper `render` callback when the value's text is not needed."""
    return ~is_variant_null(value)


def no_value(_: Column) -> Column:
    """Return a null string. Use as the `render` callback when only the column names are needed."""
    return lit(None).cast("string")


def with_cells(
    df: DataFrame,
    cells: Column,
    options: ExpansionOptions,
    render: CellRenderer = value_text,
) -> DataFrame:
    """Add `hits_count`, `cells` and `route` from the given nested cells, replacing any existing `hits_count`."""
    configure_session(df.sparkSession)

    def make_entry(path: FieldPath, value: Column) -> Column:
        return struct(path.name.alias("name"), value.alias("value"))

    def build_expanded_row(fields: Column) -> Column:
        hit_count = get(
            fields, (array_position(fields["name"], HITS_COUNT) - 1).cast("int")
        )["value"]
        values_by_name = map_from_arrays(
            fields["name"], transform(fields["value"], render)
        )
        return array(
            struct(
                hit_count.cast("int").alias(HITS_COUNT), values_by_name.alias("cells")
            )
        )

    expanded_df = df.drop(HITS_COUNT).select(
        "*", inline(let(entries(cells, make_entry, options), build_expanded_row))
    )
    return expanded_df.withColumn("route", route(options.hit_limit))


def expand(
    visits_df: DataFrame,
    nested_cols: Sequence[str] = NESTED_COLUMNS,
    options: ExpansionOptions = DEFAULT_EXPANSION,
    render: CellRenderer = value_text,
) -> DataFrame:
    """Replace the nested columns with the `cells` map. If a cell cannot be parsed, only its own entries are lost."""
    return with_cells(
        visits_df, nested_cells(visits_df, nested_cols), options, render
    ).drop(*nested_cols)


def filter_main_visits(routed_df: DataFrame) -> DataFrame:
    """Return the visits that are not outliers."""
    return routed_df.filter(col("route") == MAIN)


def to_long(expanded_df: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Explode `cells` to one row per visit and wide column, with `id_cols`, `column_name` and `cell_value`."""
    return expanded_df.select(
        *id_cols, explode("cells").alias("column_name", "cell_value")
    )


def to_wide(expanded_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Extract the given `cells` keys into top-level columns. To export all keys, use the wide CSV sink."""
    return expanded_df.select(
        "*", *[col("cells")[name].alias(name) for name in names]
    ).drop("cells")

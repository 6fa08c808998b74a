"""Naming convention for flattening a nested cell into wide columns.

    object cell                 <column>_<key>
    non-empty list cell         <column>_list_length, <column>_item1_<key>
    the hits list               hits_count, and for the object at position i and each of its keys k:
      k holds an object           hits_<i>_<k>_<subkey>
      k holds a non-empty list    hits_<i>_<k>_count, hits_<i>_<k>_1_<subkey>
      anything else               hits_<i>_<k>

Column names are stored as data rather than in the schema. Each cell becomes an array of entries, so the query plan
is the same for 5 names or 50,000.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    map_concat,
    map_entries,
    regexp_extract,
    regexp_replace,
    transform,
    when,
)

from visitloom.functions.arrays import empty_if_null
from visitloom.functions.binding import let
from visitloom.functions.json_cells import parse, parse_objects
from visitloom.functions.json_values import as_list, as_object

HITS = "hits"
HITS_COUNT = "hits_count"


@dataclass(frozen=True)
class FieldPath:
    """The path from a nested column to one of its values."""

    kinds: tuple[str, ...]
    labels: tuple[Column, ...]
    name_parts: tuple[Column, ...]

    def then(self, kind: str, label: Column | str) -> FieldPath:
        """Return a new path with one segment appended."""
        label = lit(label)
        return FieldPath(
            (*self.kinds, kind),
            (*self.labels, label),
            (*self.name_parts, lit("_"), label),
        )

    def named_once(self, body: Callable[[FieldPath], Column]) -> Column:
        """Evaluate `body` with this path's name computed once, rather than once per nested value."""
        return let(self.name, lambda name: body(replace(self, name_parts=(name,))))

    @property
    def name(self) -> Column:
        """The wide column name. Different paths can produce the same name."""
        return concat(*self.name_parts)

    @property
    def source(self) -> Column:
        """An identifier that disambiguates paths with the same name, built from the segment kinds, column and first key."""
        first_key = [
            label for kind, label in zip(self.kinds, self.labels) if kind == "key"
        ][:1]
        return concat_ws("/", lit("/".join(self.kinds)), self.labels[0], *first_key)


EmitFunction = Callable[[FieldPath, Column], Column]


def wide_entries(
    column_name: Column, cell: Column, emit: EmitFunction, index_base: int = 1
) -> Column:
    """Flatten a cell of the named column into an array with one `emit(path, value)` entry per value.

    Values are variants. Null cells, malformed cells and unsupported shapes yield an empty array. When two entries
    share a name, the last takes precedence. A duplicate key keeps its first position and its last value, as in a
    Python dict.
    """
    root = FieldPath(("column",), (column_name,), (column_name,))
    hit_entries = let(
        parse_objects(cell),
        lambda parsed: _hits_entries(parsed, root, emit, index_base),
    )
    other_entries = let(
        parse(cell),
        lambda value: _inner_entries(
            value, root, "list_length", f"item{index_base}", emit
        ),
    )
    return empty_if_null(
        when(column_name == HITS, hit_entries).otherwise(other_entries)
    )


def hit_index(name: Column) -> Column:
    """Extract the index i from a name that starts with hits_<i>_; return null for any other name."""
    pattern = rf"\A{HITS}_(0|[1-9][0-9]{{0,8}})_"
    return when(name.rlike(pattern), regexp_extract(name, pattern, 1).cast("int"))


def field_name(name: Column) -> Column:
    """Replace the hit index in a name with n, so that hits_7_page becomes hits_n_page."""
    return regexp_replace(name, rf"\A{HITS}_[0-9]+_", f"{HITS}_n_")


def _hits_entries(
    hits: Column, root: FieldPath, emit: EmitFunction, index_base: int
) -> Column:
    def flatten_field(path: FieldPath, value: Column) -> Column:
        nested_entries = _inner_entries(value, path, "count", str(index_base), emit)
        return coalesce(nested_entries, array(emit(path, value)))

    def flatten_hit(hit: Column, i: Column) -> Column:
        hit_path = root.then("position", (i + index_base).cast("string"))
        # The parsed map still contains duplicate keys; rebuilding it keeps the last value for each key.
        return empty_if_null(
            flatten(
                hit_path.named_once(
                    lambda path: _member_entries(map_concat(hit), path, flatten_field)
                )
            )
        )

    count_entry = emit(root.then("length", "count"), _size_as_variant(hits))
    return concat(array(count_entry), flatten(transform(hits, flatten_hit)))


def _member_entries(members: Column, path: FieldPath, emit: EmitFunction) -> Column:
    return transform(
        map_entries(members),
        lambda member: emit(path.then("key", member["key"]), member["value"]),
    )


def _inner_entries(
    value: Column,
    path: FieldPath,
    length_label: str,
    first_label: str,
    emit: EmitFunction,
) -> Column:
    """Emit an object's members, or a non-empty list's length and first element's members; otherwise return null."""

    def flatten_list(items: Column) -> Column:
        length_entry = emit(path.then("length", length_label), _size_as_variant(items))
        first_item_entries = _member_entries(
            as_object(get(items, 0)), path.then("position", first_label), emit
        )
        return when(
            array_size(items) > 0,
            concat(array(length_entry), empty_if_null(first_item_entries)),
        )

    return coalesce(
        _member_entries(as_object(value), path, emit), let(as_list(value), flatten_list)
    )


def _size_as_variant(items: Column) -> Column:
    return array_size(items).cast("variant")

"""Array helpers that operate on each record without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    collect_list,
    expr,
    get,
    length,
    lit,
    reverse,
    sort_array,
    struct,
    transform,
    when,
)

from visitloom.functions.binding import let


def empty_if_null(items: Column) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())


def tally(items: Column) -> Column:
    """Return the value counts of a null-free array as structs of `item` and its count `n`."""

    def run_length_encode(sorted_items: Column) -> Column:
        run_ends = transform(
            sorted_items,
            lambda item, i: when(~item.eqNullSafe(get(sorted_items, i + 1)), i),
        )
        return let(
            array_compact(run_ends),
            lambda ends: transform(
                ends, lambda end, i: encode_run(sorted_items, ends, end, i)
            ),
        )

    def encode_run(
        sorted_items: Column, ends: Column, end: Column, i: Column
    ) -> Column:
        previous_end = coalesce(get(ends, i - 1), lit(-1))
        return struct(
            get(sorted_items, end).alias("item"), (end - previous_end).alias("n")
        )

    return let(sort_array(items), run_length_encode)


def cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array. Each pass doubles the window that the sums cover."""

    def add_shifted(sums: Column, offset: Column) -> Column:
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    return let(
        numbers.cast("array<int>"),
        lambda initial: aggregate(_powers_of_two(initial), initial, add_shifted),
    )


def search_floor(sorted_items: Column, value: Column) -> Column:
    """Binary search a sorted array for the largest element <= `value`, falling back to the first element."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(sorted_items, index + step) <= value, index + step).otherwise(
            index
        )

    return get(
        sorted_items, aggregate(reverse(_powers_of_two(sorted_items)), lit(0), advance)
    )


def collect_sorted(item: Column, *sort_keys: Column | str) -> Column:
    """Collect a group's items into an array ordered by `sort_keys`. Use only for groups of bounded size."""
    return sort_array(collect_list(struct(*sort_keys, item.alias("item"))))["item"]


def _powers_of_two(items: Column) -> Column:
    """Return the powers of two (1, 2, 4, ...) up to the array length."""
    powers = expr(f"array({', '.join(str(2**exponent) for exponent in range(31))})")
    return F.slice(powers, 1, length(F.bin(array_size(items))))

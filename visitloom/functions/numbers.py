"""Numeric parsing, formatting and arithmetic helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    format_string,
    get,
    greatest,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    substring_index,
    when,
)

from visitloom.functions.binding import let
from visitloom.functions.text import WHITESPACE, tidy

# These patterns are stricter than Spark's cast, which also accepts '15f', hexadecimal and 'Infinity'.
_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# A double needs 15, 16 or 17 significant digits to round-trip.
_ROUND_TRIP_FORMATS = ("%.14E", "%.15E", "%.16E")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(F.abs(number) < math.inf, number)


def to_number(text: Column) -> Column:
    """Parse text as a double, ignoring surrounding whitespace; return null if it is not a finite number."""
    return when(
        _matches_trimmed(text, _NUMBER), finite_or_null(tidy(text).try_cast("double"))
    )


def to_integer(text: Column) -> Column:
    """Parse text as a 64-bit integer, ignoring surrounding whitespace; return null if it is invalid."""
    return when(_matches_trimmed(text, _INTEGER), tidy(text).try_cast("bigint"))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    truncated = call_function("div", dividend, lit(divisor))
    return truncated - (dividend % divisor < 0).cast("bigint")


def total(value: Column | str) -> Column:
    """Return the aggregate sum, defaulting to 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def plain_decimal(number: Column) -> Column:
    """Format a finite double as the shortest decimal that round-trips, with a fractional part and no exponent."""
    default = number.cast("string")
    candidates = array(*[format_string(fmt, number) for fmt in _ROUND_TRIP_FORMATS])
    shortest = get(F.filter(candidates, lambda text: text.cast("double") == number), 0)
    return when(
        default.contains("E") | (length(default) > 16),
        let(shortest, _expand_scientific_notation),
    ).otherwise(default)


def _matches_trimmed(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{WHITESPACE}*+{pattern}{WHITESPACE}*+\z")


def _expand_scientific_notation(scientific: Column) -> Column:
    """Rewrite '-1.250E+02' as '-125.0' by zero-padding the digits and shifting the decimal point."""
    exponent = substring_index(scientific, "E", -1).cast("int")
    zero = lit("0")
    digits = regexp_replace(scientific, r"[-.]|E.*", "")
    padded = concat(repeat(zero, -exponent), digits, repeat(zero, exponent))
    unsigned_decimal = overlay(padded, lit("."), greatest(exponent, lit(0)) + 2, 0)
    return concat(
        regexp_extract(scientific, r"\A-?", 0),
        regexp_replace(unsigned_decimal, r"(?<=[0-9])0+\z", ""),
    )

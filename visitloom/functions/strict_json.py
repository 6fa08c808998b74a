"""Strict parsing: fixed text replacements followed by a standard JSON parse.

Naive loaders handle single-quoted exports this way. The replacements ignore string boundaries, so they invalidate
some parseable cells and alter others. This module exists to measure that data loss and to reproduce such loads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from visitloom.functions.binding import let
from visitloom.functions.json_cells import (
    PYTHON_TO_JSON_LITERALS,
    QUOTED_STRING,
    is_standard_json,
    is_unreadable,
    replace_all,
)
from visitloom.functions.text import WHITESPACE

# Applied in order: escape double quotes, double-quote keys, then convert the remaining single quotes.
_QUOTE_REPLACEMENTS = (
    (r'(?<!\\)"', r'\\"'),
    (rf"'([^']*+)'({WHITESPACE}*+:)", r'"$1"$2'),
    (r"(?<!\\)'", '"'),
)


def normalize_json(cell: Column) -> Column:
    """Replace quotes and Python constants unless the cell is already standard JSON. The result may be invalid."""
    text = cell
    for pattern, replacement in _QUOTE_REPLACEMENTS:
        text = regexp_replace(text, pattern, replacement)
    return when(is_standard_json(cell), cell).otherwise(
        replace_all(text, PYTHON_TO_JSON_LITERALS)
    )


def to_strict_json(cell: Column) -> Column:
    """Normalize a nested cell other than hits for strict parsing; return null if strict parsing rejects it."""
    return _standard_json_or_null(normalize_json(cell))


def hits_to_strict_json(cell: Column) -> Column:
    """Normalize a hits cell for strict parsing; return null if strict parsing rejects it.

    A list of objects whose text contains True or False may use pure Python literal syntax. Any other cell must be
    standard JSON once its constants are replaced.
    """
    contains_boolean = cell.contains("True") | cell.contains("False")
    no_json_constants = cell.rlike(rf"""\A(?:[^"'tfnN]++|None|{QUOTED_STRING})*+\z""")
    is_python_literal = (
        cell.startswith("[{")
        & contains_boolean
        & no_json_constants
        & ~is_unreadable(cell)
    )
    return when(is_python_literal, cell).otherwise(
        _standard_json_or_null(replace_all(cell, PYTHON_TO_JSON_LITERALS))
    )


def _standard_json_or_null(text: Column) -> Column:
    return let(text, lambda candidate: when(is_standard_json(candidate), candidate))

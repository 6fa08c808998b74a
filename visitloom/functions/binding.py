"""Helpers that ensure an expensive expression is evaluated only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, explode


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `body`, however often `body` references it.

    Aggregating an empty array passes the initial value straight to the finish function, duplicating neither expression.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda bound: body(bound))


def evaluate_once(value: Column) -> Column:
    """Wrap `value` for use in a select so downstream filters reuse the result instead of recomputing it.

    Catalyst's predicate pushdown inlines the projected expression into the filter, which would parse
    a cell a second time. It cannot push a filter below the generator that produces the filtered column.
    """
    return explode(array(value))

"""String helpers for whitespace normalization, missing values and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
    trim,
    when,
)

# All code points treated as whitespace. Java's \s does not match no-break or ideographic spaces.
WHITESPACE = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# Missing-value markers written by spreadsheets, databases and DataFrame libraries. They must match the whole field.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

NOT_SET = "(not set)"
MAX_DISPLAY_LENGTH = 50
_ELLIPSIS = "..."


def tidy(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    # Fast path: most values are printable ASCII with single spaces, which a much simpler pattern can detect.
    may_change = text.rlike("[^ -~]") | text.contains("  ")
    return trim(
        when(may_change, regexp_replace(text, f"{WHITESPACE}+", " ")).otherwise(text)
    )


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace only."""
    return regexp_replace(
        text, rf"\A{WHITESPACE}++|(?<!{WHITESPACE}){WHITESPACE}++\z", ""
    )


def is_missing(text: Column) -> Column:
    """Return whether the text exactly matches a missing-value marker, or null for null input."""
    return text.isin(*MISSING_MARKERS)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~is_missing(text), text)


def to_boolean(text: Column) -> Column:
    """Parse 'true' or 'false' case-insensitively; return null for any other text."""
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def label(text: Column) -> Column:
    """Return a lowercase, whitespace-normalized grouping label, or '(not set)' for null or empty text."""
    return coalesce(nullif(lower(tidy(text)), lit("")), lit(NOT_SET))


def truncate_text(text: Column, max_length: int = MAX_DISPLAY_LENGTH) -> Column:
    """Limit text to `max_length` characters for reports, including a trailing '...' if it is truncated."""
    truncated = concat(substring(text, 1, max_length - len(_ELLIPSIS)), lit(_ELLIPSIS))
    return when(length(text) > max_length, truncated).otherwise(text)

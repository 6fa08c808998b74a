"""Parse dates in mixed formats.

Each format uses a regular expression to rewrite the string in ISO order; Spark's cast then validates the date and
time. Unlike datetime pattern parsing, this neither depends on the session time zone and parser policy nor
throws a JVM exception for each format that does not match.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, substring, when

from visitloom.functions.binding import let

# A column is treated as a date column if its lowercase name contains one of these keywords (English and Spanish).
DATE_NAME_KEYWORDS = ("date", "fecha")

# Limit years to 1678-2261, the range supported by readers that use 64-bit nanosecond timestamps.
_YEAR = r"167[89]|16[89][0-9]|1[7-9][0-9]{2}|2[01][0-9]{2}|22[0-5][0-9]|226[01]"
_OFFSET = r"[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"
_DIRECTIVES = "YmdHMS"


@dataclass(frozen=True)
class DateFormat:
    """A date format defined by a regex and an ISO replacement template."""

    pattern: str
    iso_template: str
    zoned: bool

    @classmethod
    def of(cls, fmt: str, *, padded: bool = False, zoned: bool = False) -> DateFormat:
        """Build a format from a string such as '%d/%m/%Y', made of %Y, %m, %d, %H, %M, %S and literal text.

        Fields other than the year accept one or two digits, or exactly two if `padded` or if any fields are adjacent.
        `zoned` allows a trailing Z, +HH:MM or -HH:MM.
        """
        fields = re.findall(r"%(.?)", fmt)
        if not set("Ymd") <= set(fields) <= set(_DIRECTIVES) or len(fields) != len(
            set(fields)
        ):
            raise ValueError(
                f"A date format needs %Y, %m and %d and may have %H, %M and %S, once each: {fmt}"
            )
        digits = "[0-9]{2}" if padded or re.search(r"%.%", fmt) else "[0-9]{1,2}"
        date_pattern = re.sub(
            r"%(.)",
            lambda m: f"(?<{m[1]}>{_YEAR if m[1] == 'Y' else digits})",
            re.escape(fmt),
        )
        zone_pattern = f"(?:Z|{_OFFSET})?" if zoned else ""
        parts = [f"${{{field}}}" if field in fields else "0" for field in _DIRECTIVES]
        return cls(
            rf"\A{date_pattern}{zone_pattern}\z",
            "{}-{}-{} {}:{}:{}".format(*parts),
            zoned,
        )

    def read(self, text: Column) -> Column:
        """Parse normalized text in this format as a UTC timestamp, or return null."""
        timestamp = regexp_replace(text, self.pattern, self.iso_template).try_cast(
            "timestamp_ntz"
        )
        if self.zoned:
            offset = when(
                text.rlike(rf"{_OFFSET}\z"), substring(text, -6, 6)
            ).otherwise("0:0")
            timestamp = timestamp - offset.cast("interval hour to minute")
        return when(text.rlike(self.pattern), timestamp)


# Default formats in order of precedence: day first, then ISO, then month first.
DEFAULT_DATE_FORMATS = (
    DateFormat.of("%d/%m/%Y"),
    DateFormat.of("%Y-%m-%d"),
    DateFormat.of("%d-%m-%Y"),
    DateFormat.of("%d/%m/%Y %H:%M:%S"),
    DateFormat.of("%Y-%m-%d %H:%M:%S"),
    DateFormat.of("%Y-%m-%dT%H:%M:%S", padded=True, zoned=True),
    DateFormat.of("%m/%d/%Y"),
    DateFormat.of("%m/%d/%Y %H:%M:%S"),
    DateFormat.of("%Y%m%d"),
)


def resolve_date_formats(formats: Sequence[str] = ()) -> tuple[DateFormat, ...]:
    """Return the custom formats followed by the defaults."""
    return (*map(DateFormat.of, formats), *DEFAULT_DATE_FORMATS)


def to_timestamp(
    tidied: Column, forms: Sequence[DateFormat] = DEFAULT_DATE_FORMATS
) -> Column:
    """Parse normalized text with the first format that yields a valid timestamp, or return null."""
    return _coalesce_attempts(tidied, lambda text: [fmt.read(text) for fmt in forms])


def form_number(
    tidied: Column, forms: Sequence[DateFormat] = DEFAULT_DATE_FORMATS
) -> Column:
    """Return the 1-based index of the format that `to_timestamp` uses, or null if none matches."""
    return _coalesce_attempts(
        tidied,
        lambda text: [
            when(fmt.read(text).isNotNull(), n) for n, fmt in enumerate(forms, 1)
        ],
    )


def standard_date(
    tidied: Column, forms: Sequence[DateFormat] = DEFAULT_DATE_FORMATS
) -> Column:
    """Reformat normalized text as YYYY-MM-DD HH:MM:SS, or return null if it is not a valid date."""
    return to_timestamp(tidied, forms).cast("string")


def is_date_name(name: str) -> bool:
    """Check whether a column name indicates a date column."""
    return any(keyword in name.lower() for keyword in DATE_NAME_KEYWORDS)


def has_date_name(name: Column) -> Column:
    """Apply the `is_date_name` check to column names stored as row values."""
    return name.rlike("(?i)" + "|".join(DATE_NAME_KEYWORDS))


def _coalesce_attempts(
    tidied: Column, build_attempts: Callable[[Column], list[Column]]
) -> Column:
    """Return the first non-null parse result. Skip parsing if the text has no four-digit year."""
    return let(
        tidied,
        lambda text: when(text.rlike("[0-9]{4}"), coalesce(*build_attempts(text))),
    )

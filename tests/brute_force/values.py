"""Helpers for text normalization, number and date parsing, and summary statistics."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from pandas._libs.parsers import STR_NA_VALUES as MISSING

_D, _Y = "[0-9]{1,2}", "[0-9]{4}"
_TIME = f" {_D}:{_D}:{_D}"
DEFAULT_DATE_FORMATS = [
    (f"{_D}/{_D}/{_Y}", "dmy"),
    (f"{_Y}-{_D}-{_D}", "ymd"),
    (f"{_D}-{_D}-{_Y}", "dmy"),
    (f"{_D}/{_D}/{_Y}{_TIME}", "dmy"),
    (f"{_Y}-{_D}-{_D}{_TIME}", "ymd"),
    (r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?", "ymd"),
    (f"{_D}/{_D}/{_Y}", "mdy"),
    (f"{_D}/{_D}/{_Y}{_TIME}", "mdy"),
    (r"\d{8}", "ymd"),
]
MONTH_FIRST_FORMATS = [
    (f"{_D}/{_D}/{_Y}", "mdy"),
    (f"{_D}-{_D}-{_Y}", "mdy"),
    (f"{_D}/{_D}/{_Y}{_TIME}", "mdy"),
]


def tidy(text):
    return None if text is None else " ".join(text.split())


def label(text):
    return (tidy(text) or "(not set)").lower()


def truncate_text(text):
    return text if text is None or len(text) <= 50 else text[:47] + "..."


def present(text):
    return None if text in MISSING else text


def finite(number):
    return number if number is not None and math.isfinite(number) else None


def number(text):
    if text is not None and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", tidy(text)
    ):
        return finite(float(tidy(text)))
    return None


def integer(text):
    if (
        text is not None
        and re.fullmatch(r"[+-]?[0-9]+", tidy(text))
        and -(2**63) <= int(tidy(text)) < 2**63
    ):
        return int(tidy(text))
    return None


def format_plain_decimal(value):
    digits = format(Decimal(repr(value)), "f")
    return digits if "." in digits else digits + ".0"


def parse_date(text, formats=DEFAULT_DATE_FORMATS):
    """Return the parsed timestamp and the 1-based index of its format, or (None, None) if parsing fails."""
    text = tidy(text) or ""
    for format_no, (pattern, field_order) in enumerate(formats, 1):
        if not re.fullmatch(pattern, text, re.ASCII):
            continue
        parts = (
            [text[:4], text[4:6], text[6:]]
            if text.isdigit()
            else re.findall("[0-9]+", text)
        )
        parts = [int(part) for part in parts]
        date_fields = dict(zip(field_order, parts))
        try:
            timestamp = datetime(
                date_fields["y"], date_fields["m"], date_fields["d"], *parts[3:6]
            )
        except ValueError:
            continue
        if 1678 <= timestamp.year <= 2261:
            if len(parts) == 8:
                timestamp -= timedelta(hours=parts[6], minutes=parts[7]) * (
                    1 if text[-6] == "+" else -1
                )
            return timestamp, format_no
    return None, None


def is_date_name(name):
    return "date" in name.lower() or "fecha" in name.lower()


def normalize_date(name, text):
    timestamp = parse_date(text)[0] if is_date_name(name) else None
    return text if timestamp is None else str(timestamp)


def quantile(values, p):
    if not values:
        return None
    sorted_values = sorted(values)
    position = p * (len(values) - 1)
    low = sorted_values[math.floor(position)]
    high = sorted_values[math.ceil(position)]
    return low + (high - low) * (position % 1)


def iqr_bounds(values, multiplier=3):
    if not values:
        return None, None
    q1 = quantile(values, 0.25)
    q3 = quantile(values, 0.75)
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)


def mean(values):
    return math.fsum(values) / len(values) if values else None


def rank_by_frequency(values):
    return sorted(
        Counter(drop_nulls(values)).items(), key=lambda item: (-item[1], item[0])
    )


def drop_nulls(values):
    return [value for value in values if value is not None]


def distinct(values):
    return len(set(drop_nulls(values)))


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups

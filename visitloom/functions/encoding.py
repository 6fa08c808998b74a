"""Encode and decode lines as UTF-8 or Latin-1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    endswith,
    is_valid_utf8,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    startswith,
    transform,
    when,
)

UTF_8 = "utf-8"
LATIN_1 = "latin-1"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_NON_LATIN_1_PATTERN = r"[^\x00-\xff]"


def is_utf8(line: Column) -> Column:
    """Check whether the bytes are valid UTF-8."""
    return is_valid_utf8(line.cast("string"))


def has_byte_order_mark(line: Column) -> Column:
    """Check whether the bytes start with the UTF-8 byte-order mark (BOM)."""
    return startswith(line, lit(BYTE_ORDER_MARK))


def content(line: Column, is_first_line: Column, allows_crlf: bool = True) -> Column:
    """Strip the BOM from a file's first line and, if `allows_crlf` is set, a trailing CR from any line."""
    bom_length = when(
        is_first_line & has_byte_order_mark(line), len(BYTE_ORDER_MARK)
    ).otherwise(0)
    cr_length = endswith(line, lit(b"\r")).cast("int") if allows_crlf else 0
    return F.substring(line, bom_length + 1, length(line) - bom_length - cr_length)


def decode(line: Column, encoding: Column) -> Column:
    """Decode bytes to text. For UTF-8, replace each malformed sequence with one U+FFFD."""
    lossy_utf8 = make_valid_utf8(line.cast("string"))
    return when(encoding == LATIN_1, F.decode(line, "ISO-8859-1")).otherwise(lossy_utf8)


def exceeds_latin_1(text: Column) -> Column:
    """Check whether the text contains a character outside Latin-1."""
    return text.rlike(_NON_LATIN_1_PATTERN)


def encode(text: Column, encoding: Column) -> Column:
    """Encode text as bytes.

    In a Latin-1 file, characters outside Latin-1 can only have come from JSON escape sequences, so they are
    escaped again on write.
    """

    def escape(segment: Column) -> Column:
        code_units = lower(F.hex(F.encode(segment, "UTF-16BE")))
        return when(
            exceeds_latin_1(segment), regexp_replace(code_units, ".{4}", r"\\u$0")
        ).otherwise(segment)

    segments = regexp_extract_all(
        text, lit(rf"[\x00-\xff]++|{_NON_LATIN_1_PATTERN}++"), 0
    )
    encodable = when(
        exceeds_latin_1(text), array_join(transform(segments, escape), "")
    ).otherwise(text)
    return when(encoding == LATIN_1, F.encode(encodable, "ISO-8859-1")).otherwise(
        text.cast("binary")
    )


def count_occurrences(line: Column, substring: str) -> Column:
    """Count occurrences of UTF-8-encoded `substring` in a binary or string column, which need not be valid UTF-8."""
    removed_bytes = octet_length(line) - octet_length(
        replace(line.cast("string"), lit(substring))
    )
    return (removed_bytes / len(substring.encode())).cast("int")


def replacement_count(line: Column, decoded: Column) -> Column:
    """Count the U+FFFD characters inserted during decoding, excluding any already present in the input."""
    return count_occurrences(decoded, _REPLACEMENT_CHAR) - count_occurrences(
        line, _REPLACEMENT_CHAR
    )

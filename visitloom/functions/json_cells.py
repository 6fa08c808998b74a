"""Parse cells that contain JSON or Python literals.

Python literal syntax is the repr of a dict or list: single quotes, the escapes \\' and \\xNN, and True, False and
None. A cell is parseable if it contains exactly one value in either syntax or a mix of the two.

Cells that exceed Spark's parser limits cannot be parsed: a nesting depth of about 1,000, numbers of 1,000 digits, and
keys of 50,000 characters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    isnull,
    lit,
    map_keys,
    regexp_replace,
    replace,
    struct,
    transform_values,
    when,
    zip_with,
)

from visitloom.functions.binding import let
from visitloom.functions.json_values import as_object, get_member

# Python constants and their JSON equivalents.
PYTHON_TO_JSON_LITERALS = {"True": "true", "False": "false", "None": "null"}

# Matches a double- or single-quoted string. Possessive quantifiers keep matching linear and avoid stack overflows.
QUOTED_STRING = "|".join(
    rf"{quote}[^{quote}\\]*+(?:\\.[^{quote}\\]*+)*+{quote}" for quote in "\"'"
)

# These replacements alter string contents but preserve a cell's structure and validity. The spaces and the
# question mark prevent the invalid escapes \T, \N and \F from becoming valid ones.
_STRUCTURE_PRESERVING_REPLACEMENTS = {
    "\\x": "\\u00",
    "\\F": "\\?",
    "True": " true",
    "False": "false",
    "None": " null",
}

_SENTINEL_KEY = "end-of-cell-7c1f0b9e54d2"


def parse(cell: Column, data_type: str = "variant") -> Column:
    """Parse the cell as `data_type`, returning null if it is null, malformed or of another type."""
    return _parse_single_value(_to_lenient_json(cell), data_type, single_quotes=True)


def parse_standard(cell: Column, data_type: str = "variant") -> Column:
    """Parse the cell like `parse`, but accept standard JSON only."""
    # Each failed parse incurs an exception, so skip cells that open with a single quote.
    return when(
        ~cell.rlike(r"\A[\[{]*+'"),
        _parse_single_value(cell, data_type, single_quotes=False),
    )


def parse_object(cell: Column, keys: Sequence[str]) -> Column:
    """Parse an object cell into a struct with one variant per requested key, without materializing other members."""
    return parse(cell, _object_schema(keys))


def parse_objects(cell: Column, keys: Sequence[str] | None = None) -> Column:
    """Parse a list cell into an array, replacing non-object elements with null.

    Objects become structs of the requested `keys` or, if `keys` is None, maps of all members in source order.
    """
    element_type = _object_schema(keys)

    def parse_element(value: Column, raw_json: Column) -> Column:
        # The raw JSON preserves key order but rounds long numbers, so take the values from the variant.
        if keys is not None:
            return when(
                as_object(value).isNotNull(),
                struct(*[get_member(value, key).alias(key) for key in keys]),
            )
        ordered_map = when(
            as_object(value).isNotNull(), from_json(raw_json, element_type)
        )
        return let(
            as_object(value),
            lambda members: transform_values(ordered_map, lambda key, _: members[key]),
        )

    def parse_array(text: Column) -> Column:
        object_array = _parse_single_value(
            text, f"array<{element_type}>", single_quotes=True
        )
        mixed_array = zip_with(
            _parse_single_value(text, "array<variant>", single_quotes=True),
            _parse_single_value(text, "array<string>", single_quotes=True),
            parse_element,
        )
        return coalesce(object_array, mixed_array)

    return let(_to_lenient_json(cell), parse_array)


def list_length(cell: Column) -> Column:
    """Return the number of elements in a list cell, or null if the cell is not a parseable list."""
    return array_size(_parse_structure(cell, "array<string>"))


def is_unreadable(cell: Column) -> Column:
    """Return whether the cell is non-null and cannot be parsed."""
    return cell.isNotNull() & _parse_structure(cell, "variant").isNull()


def is_standard_json(cell: Column) -> Column:
    """Return whether the cell contains exactly one standard JSON value."""
    return parse_standard(cell).isNotNull()


def detect_notation(cell: Column) -> Column:
    """Classify the cell's syntax as 'null', 'json', 'literal' or 'unreadable'."""
    return (
        when(cell.isNull(), "null")
        .when(is_standard_json(cell), "json")
        .when(is_unreadable(cell), "unreadable")
        .otherwise("literal")
    )


def detect_shape(cell: Column) -> Column:
    """Classify the cell as 'object', 'list' or 'scalar'. Assumes the cell is parseable."""
    return (
        when(cell.rlike(r"\A\s*\{"), "object")
        .when(cell.rlike(r"\A\s*\["), "list")
        .otherwise("scalar")
    )


def looks_like_json(text: Column) -> Column:
    """Return whether the untrimmed text is enclosed in {} or [], indicating a nested column; false for null."""
    has_braces = text.startswith("{") & text.endswith("}")
    has_brackets = text.startswith("[") & text.endswith("]")
    return coalesce(has_braces | has_brackets, lit(False))


def replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply substring replacements in order, including inside quoted strings."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def _parse_structure(cell: Column, data_type: str) -> Column:
    """Parse the cell's structure. Faster than `parse`, but may alter string contents."""
    return _parse_single_value(
        replace_all(cell, _STRUCTURE_PRESERVING_REPLACEMENTS),
        data_type,
        single_quotes=True,
    )


def _object_schema(keys: Sequence[str] | None) -> str:
    if keys is None:
        return "map<string,variant>"
    return "struct<" + ",".join(f"`{key}`:variant" for key in keys) + ">"


def _to_lenient_json(cell: Column) -> Column:
    """Rewrite the Python literal syntax that Spark's JSON parser rejects; single quotes are already supported.

    A single regex pass skips quoted strings and marks each potential constant with a tab. A tab is whitespace outside
    a string and never valid inside one, so substring replacement can distinguish the constant True from 'True story'.
    """
    marked = regexp_replace(
        cell, rf"""\G((?:[^"'TFN]++|{QUOTED_STRING})*+)([TFN])""", "$1\t$2"
    )
    with_json_constants = replace_all(
        marked, {f"\t{old}": f"\t{new}" for old, new in PYTHON_TO_JSON_LITERALS.items()}
    )
    has_constants = (
        cell.contains("True") | cell.contains("False") | cell.contains("None")
    )
    with_json_escapes = regexp_replace(
        with_json_constants, r"(?<!\\)((?:\\\\)*+\\)x(?=\p{XDigit}{2})", "$1u00"
    )
    return (
        when(cell.contains("\\x"), with_json_escapes)
        .when(has_constants, with_json_constants)
        .otherwise(cell)
    )


def _parse_single_value(text: Column, data_type: str, *, single_quotes: bool) -> Column:
    """Parse exactly one value, rejecting trailing content.

    Spark's parser stops after the first value and ignores the rest. The text is therefore wrapped as the first
    member of an object, and accepted only if the parser reaches the trailing sentinel key without an error.
    """
    wrapped = concat(
        lit('{"members":{"value":'), text, lit(f',"{_SENTINEL_KEY}":null}}}}')
    )
    options = {
        "allowSingleQuotes": str(single_quotes).lower(),
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "corrupt",
    }

    def extract_value(parsed: Column) -> Column:
        members = parsed["members"]
        is_complete = isnull(parsed["corrupt"]) & (
            get(map_keys(members), 1) == _SENTINEL_KEY
        )
        return when(is_complete, members["value"])

    return let(
        from_json(wrapped, f"members map<string,{data_type}>, corrupt string", options),
        extract_value,
    )

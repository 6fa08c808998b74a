"""Typed accessors for parsed JSON values (variants). Accessors return null on a type mismatch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    create_map,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from visitloom.functions.binding import let
from visitloom.functions.numbers import plain_decimal, to_integer

_JSON_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[-0-9][-0-9.E]*+|[^-0-9"]++'


def as_string(value: Column) -> Column:
    """Return the contents of a JSON string, unchanged."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Convert a JSON integer, or a string representing one, to a bigint."""
    return when(schema_of_variant(value) == "BIGINT", value.cast("bigint")).otherwise(
        let(as_string(value), to_integer)
    )


def as_boolean(value: Column) -> Column:
    """Convert JSON true or false to a boolean."""
    return when(schema_of_variant(value) == "BOOLEAN", value.cast("boolean"))


def as_object(value: Column) -> Column:
    """Convert a JSON object to a map of variants."""
    return value.try_cast("map<string,variant>")


def as_list(value: Column) -> Column:
    """Convert a JSON list to an array of variants."""
    return value.try_cast("array<variant>")


def get_member(value: Column, key: str) -> Column:
    """Return the member of a JSON object that matches `key` exactly."""
    return try_variant_get(value, f'$["{key}"]', "variant")


def scalar_type(value: Column) -> Column:
    """Classify the value as 'string', 'boolean', 'null' or 'number'. Assumes the value is a scalar."""
    type_names = create_map(
        *map(lit, ("STRING", "string", "BOOLEAN", "boolean", "VOID", "null"))
    )
    return coalesce(try_element_at(type_names, schema_of_variant(value)), lit("number"))


def value_text(value: Column) -> Column:
    """Serialize a value to cell text: strings unquoted, null as null, anything else as compact JSON with sorted keys.

    Spark formats numbers parsed from scientific notation as doubles ('1.0E-7', '100.0'); these are rewritten as plain
    decimals. Variant limitations apply: numbers over 38 digits are rounded to a double, those outside the double
    range become 'Infinity', and keys sort by UTF-16 code units.
    """

    def normalize_numbers(text: Column) -> Column:
        may_contain_double = (text.contains("E") | text.contains(".0")) & (
            schema_of_variant(value) != "STRING"
        )
        tokens = regexp_extract_all(text, lit(_JSON_TOKEN), 0)
        return when(
            may_contain_double,
            array_join(transform(tokens, _normalize_number_token), ""),
        ).otherwise(text)

    return let(value.cast("string"), normalize_numbers)


def _normalize_number_token(token: Column) -> Column:
    decimal_text = regexp_replace(plain_decimal(token.cast("double")), r"\.0\z", "")
    return when(token.rlike(r"\A[-0-9.]+(?:E|\.0\z)"), decimal_text).otherwise(token)

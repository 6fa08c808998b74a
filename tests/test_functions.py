"""Test column expressions against brute-force implementations using random and malformed input."""

import json
import random
import struct
import sys

import pytest
from pyspark.sql.functions import col, lit

from tests.brute_force import cells, files, values
from tests.support import frame, collect_rows
from visitloom.functions import (
    csv_text,
    dates,
    encoding,
    json_cells,
    numbers,
    strict_json,
    text,
)
from visitloom.functions.arrays import tally
from visitloom.functions.binding import let
from visitloom.operators.dashboard import products
from visitloom.operators.expansion import ExpansionOptions, expand

EDGE_CASE_STRINGS = [
    "True",
    ", None",
    "'",
    '"',
    "\\",
    "x41",
    "{",
    "]",
    "\xa0",
    "\xe9",
    "1E5",
    "1.0",
]
JSON_TOKENS = ["[", "]", "{", "}", ",", ":", "1", '"a"', "'a'", "None", " ", "null"]


@pytest.fixture
def draw():
    return random.Random(11)


@pytest.fixture
def check(spark):
    def assert_matches_reference(expression, reference_fn, inputs, input_type="string"):
        df = frame(spark, [(value,) for value in inputs], f"x {input_type}")
        for input_value, actual in collect_rows(
            df.select("x", expression(col("x")).alias("y"))
        ):
            assert actual == reference_fn(input_value), repr(input_value)

    return assert_matches_reference


def joined(rng, tokens, token_limit, count=4000):
    return [
        tokens[0][:0].join(rng.choices(tokens, k=rng.randrange(token_limit)))
        for _ in range(count)
    ]


def random_cells(rng, count=4000):
    """Generate JSON or Python literal cells, corrupting about half by insertion, deletion or truncation."""

    def random_value(depth):
        kind = rng.random() * (1 if depth else 0.5)
        if kind > 0.75:
            return {
                rng.choice(
                    ["a", "b", "a_b", "a_count", "a_1_b", "A", "it's"]
                ): random_value(depth - 1)
                for _ in range(3)
            }
        if kind > 0.5:
            return [random_value(depth - 1) for _ in range(rng.randrange(3))]
        word = "".join(rng.choices(EDGE_CASE_STRINGS, k=2))
        return rng.choice([word, word, True, False, None, -12, 0.25, 1e-9])

    def corrupt(cell):
        pos = rng.randrange(len(cell) + 1)
        return cell[:pos] + rng.choice(
            ["", cell[pos + 1 :], rng.choice("'\",:]}\\ \tT0") + cell[pos:]]
        )

    valid_cells = [
        rng.choice([repr, json.dumps])(
            [random_value(3), random_value(2)] if i % 4 else random_value(3)
        )
        for i in range(count)
    ]
    return [corrupt(cell) if rng.random() < 0.5 else cell for cell in valid_cells]


def test_json_cell_parsing(check, draw):
    inputs = random_cells(draw) + joined(draw, JSON_TOKENS, 7)
    inputs += [
        f"['{word}']"
        for word in joined(
            draw, ["\\", "\\", "x", "u00", "4", "True", "False", "None"], 6
        )
    ]
    check(
        json_cells.is_unreadable,
        lambda cell: cells.read(cell) is cells.UNPARSEABLE,
        inputs,
    )
    check(
        json_cells.is_standard_json,
        lambda cell: cells.parse_standard_json(cell) is not cells.UNPARSEABLE,
        inputs,
    )
    check(json_cells.list_length, lambda cell: cells.length(cells.read(cell)), inputs)
    check(strict_json.normalize_json, cells.normalized, inputs)


@pytest.mark.parametrize(
    "options", [ExpansionOptions(), ExpansionOptions(index_base=0, strict=True)]
)
def test_flattened_column_names(spark, draw, options):
    df = frame(
        spark,
        [(cell,) * 3 for cell in random_cells(draw)],
        "cell string, geo string, hits string",
    )
    parser = cells.read_strictly if options.strict else lambda _, cell: cells.read(cell)
    for cell, actual in collect_rows(
        expand(df, options=options).select("cell", "cells")
    ):
        assert dict(actual) == cells.flatten_cells(
            {"geo": cell, "hits": cell}, options.index_base, parser
        ), cell


def test_very_long_cells_and_records_do_not_overflow_the_stack(check):
    cell = repr([{"title": 'it\'s "True"\\', "ok": True}] * 50_000 + ["\\'" * 200_000])
    check(json_cells.list_length, lambda _: 50_001, [cell])
    for dialect in (csv_text.STANDARD, csv_text.TOLERANT):
        records = ['"' + 'a""\\\\' * 200_000 + '"' + ",x," * 100_000]
        check(
            lambda x: let(csv_text.split_record(x, dialect), csv_text.count_fields),
            lambda _: 200_001,
            records,
        )


@pytest.mark.parametrize("dialect", [csv_text.STANDARD, csv_text.TOLERANT])
def test_splits_csv_records(check, draw, dialect):
    check(
        lambda x: let(csv_text.split_record(x, dialect), csv_text.all_fields),
        lambda record: files.split(record, dialect is csv_text.TOLERANT),
        joined(
            draw, [",", ",", '"', '"', "\\", " ", "a", "\xe9", "\n", "\r"], 10, 10_000
        ),
    )


def test_renames_duplicate_header_columns(check, draw):
    def get_expected_columns(names):
        return files.ParsedCsvFile(
            0, [{"line_no": 1, "line_bytes": ",".join(names).encode()}], tolerant=True
        ).columns

    headers = [
        draw.choices(["a", "a", "A", "a.1", "a.2", "a.1.1", "b"], k=draw.randrange(9))
        for _ in range(500)
    ]
    check(csv_text.distinct_names, get_expected_columns, headers, "array<string>")
    wide_header = ["a", *(f"a.{n}" for n in range(1, 60_000))]
    check(
        csv_text.distinct_names,
        lambda _: wide_header,
        [["a"] * len(wide_header), [*wide_header[:-1], "a"]],
        "array<string>",
    )


def test_whitespace_handling_matches_python(check):
    whitespace = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    ]
    inputs = [
        f"{char}a{char} {char}b{char}"
        for char in (*whitespace, *map(chr, range(0x3100)))
    ]
    check(text.tidy, values.tidy, inputs)
    check(text.strip, str.strip, inputs)
    assert set(text.MISSING_MARKERS) == values.MISSING


def test_numeric_parsing_and_floor_division(check, draw):
    tokens = [
        "1",
        "0",
        "9" * 18,
        "+",
        "-",
        ".",
        "e",
        "E",
        " ",
        "\n",
        "f",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]
    inputs = joined(draw, tokens, 6)
    check(numbers.to_number, values.number, inputs)
    check(numbers.to_integer, values.integer, inputs)
    check(
        lambda x: numbers.floor_divide(x, 7),
        lambda n: n // 7,
        [-(2**63), -8, -7, -1, 0, 6, 7, 2**63 - 1],
        "bigint",
    )


def test_plain_decimals_are_shortest_and_round_trip(spark, draw):
    doubles = values.drop_nulls(
        values.finite(struct.unpack("d", draw.randbytes(8))[0]) for _ in range(2000)
    )
    doubles += [
        float(f"{mantissa}e{exponent}")
        for mantissa in (1, 2, -25)
        for exponent in range(-30, 30)
    ] + [0.0, 0.1 + 0.2]
    doubles = [x for x in doubles if x == 0 or abs(x) >= sys.float_info.min]
    df = frame(spark, [(x,) for x in doubles], "x double")
    for double, formatted in collect_rows(
        df.select("x", numbers.plain_decimal(col("x")).alias("y"))
    ):
        assert float(formatted) == double and len(formatted) == len(
            values.format_plain_decimal(double)
        ), double


def test_date_parsing(check, draw):
    def random_date():
        day, month = (
            draw.choice(["0", "1", "02", "12", "13", "29", "31", "001"])
            for _ in range(2)
        )
        year = draw.choice(
            ["1677", "1678", "1900", "2023", "2024", "2261", "2262", "24"]
        )
        parts = draw.choice([(day, month, year), (year, month, day)])
        time = draw.choice(
            [
                "",
                "",
                " 1:2:3",
                " 23:59:59",
                " 24:00:00",
                "T01:02:03",
                "T1:02:03",
                " 1:60:0",
            ]
        )
        return (
            draw.choice(["/", "-", "-", ""]).join(parts)
            + time
            + draw.choice(["", "", "", "Z", "-00:30", "+24:00"])
        )

    inputs = [random_date() for _ in range(20_000)]
    check(dates.to_timestamp, lambda date_str: values.parse_date(date_str)[0], inputs)
    check(dates.form_number, lambda date_str: values.parse_date(date_str)[1], inputs)


def test_custom_date_formats(check):
    formats = dates.resolve_date_formats(["%d.%m.%Y at %H h"])
    expected = {
        "1.2.2024 at 7 h": "2024-02-01 07:00:00",
        "1x2x2024 at 7 h": None,
        "20240301": "2024-03-01 00:00:00",
    }
    check(lambda x: dates.standard_date(x, formats), expected.get, expected)
    for invalid_format in ("%d/%m", "%d/%m/%y", "%Y-%m-%d %d", "%Y-%m-%d %"):
        with pytest.raises(ValueError, match="A date format needs"):
            dates.DateFormat.of(invalid_format)


def test_invalid_utf8_is_replaced_per_unicode_standard(check, draw):
    tokens = [
        bytes([byte])
        for byte in b"A\x80\x8f\x90\x9f\xa0\xbd\xbf\xc0\xc2\xe0\xe2\xed\xef\xf0\xf4\xf5"
    ]
    inputs = joined(draw, tokens, 7, 20_000)
    check(
        lambda x: encoding.decode(x, lit("utf-8")),
        lambda raw: raw.decode(errors="replace"),
        inputs,
        "binary",
    )
    check(encoding.is_utf8, files.is_utf8, inputs, "binary")


def test_tally(check):
    def get_expected_counts(items):
        return [{"item": item, "n": items.count(item)} for item in sorted(set(items))]

    check(tally, get_expected_counts, [[], ["a"], list("abracadabra")], "array<string>")


def expanded_hits(spark, *hits):
    return [
        row.cells
        for row in expand(
            frame(spark, [(cell,) for cell in hits], "hits string")
        ).collect()
    ]


def test_value_formatting_is_independent_of_sibling_elements(spark):
    hit = '{"x": 0.1234567890123456789012}'
    actual = expanded_hits(spark, f"[{hit}]", f"[{hit}, 7]")
    assert [row_cells["hits_1_x"] for row_cells in actual] == [
        "0.1234567890123456789012"
    ] * 2


def test_duplicate_key_keeps_position_of_first_occurrence(spark):
    (actual,) = expanded_hits(
        spark,
        '[{"event_label": "first", "event": {"label": "middle"}, "event_label": "last"}]',
    )
    assert actual["hits_1_event_label"] == "middle"


def test_variant_type_limits(spark):
    unicode_keys_json = '{"\N{GRINNING FACE}":1,"\N{FULLWIDTH TILDE}":2}'
    (actual,) = expanded_hits(
        spark,
        f'[{{"long": {"1234567890" * 4}12, "vast": 1e400, "a": {{"b": {unicode_keys_json}}}}}]',
    )
    assert (actual["hits_1_long"], actual["hits_1_vast"]) == (
        "12345678901234568" + "0" * 25,
        "Infinity",
    )
    assert actual["hits_1_a_b"] == unicode_keys_json


def test_json_parser_limits(spark):
    def build_cells(depth, num_digits, key_length):
        return (
            "[" * depth + "]" * depth,
            f"[{'1' * num_digits}]",
            f'[{{"{"k" * key_length}": 1}}]',
        )

    assert all(expanded_hits(spark, *build_cells(900, 1000, 50_000)))
    assert not any(expanded_hits(spark, *build_cells(1001, 1001, 50_001)))


def test_overflow_nulls_totals_only_for_affected_product(spark):
    purchased_items = [
        {"sku": "A", "price": 2**63 - 1, "quantity": 2**63 - 1},
        {"sku": "B", "price": 5, "quantity": 2},
    ]
    hits = json.dumps([{"action": "purchase", "products": purchased_items * 2}])
    summary_df = products(frame(spark, [(1, hits)], "record_id int, hits string"))
    assert sorted(collect_rows(summary_df.select("sku", "units", "revenue_cents"))) == [
        ("A", None, None),
        ("B", 4, 20),
    ]

"""Parse nested cells and flatten them into wide columns."""

import json
import re
from functools import cache

from tests.brute_force.values import integer, format_plain_decimal

UNPARSEABLE = object()
PYTHON_TO_JSON_LITERALS = {"True": "true", "False": "false", "None": "null"}
STRING = r""""(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'"""


def _reject_constant(constant):
    raise ValueError(constant)


def parse_standard_json(text):
    try:
        return json.JSONDecoder(parse_constant=_reject_constant).decode(text)
    except ValueError:
        return UNPARSEABLE


def _to_json_token(match):
    def reescape(part):
        return {"\\'": "'", '"': '\\"'}.get(
            part[0], f"\\u00{part[1]}" if part[1] else part[0]
        )

    token = match[0]
    return (
        PYTHON_TO_JSON_LITERALS.get(token)
        or '"' + re.sub(r'\\x([0-9a-fA-F]{2})|\\.|"', reescape, token[1:-1]) + '"'
    )


@cache
def read(text):
    if text is None:
        return UNPARSEABLE
    return parse_standard_json(
        re.sub(f"{STRING}|True|False|None", _to_json_token, text)
    )


def replace_python_literals(text):
    return re.sub(
        "True|False|None", lambda match: PYTHON_TO_JSON_LITERALS[match[0]], text
    )


def normalized(text):
    if parse_standard_json(text) is not UNPARSEABLE:
        return text
    escaped = "".join(
        '\\"' if char == '"' and prev != "\\" else char
        for prev, char in zip(" " + text, text)
    )
    requoted = re.sub(r"'[^']*'(?=\s*:)", lambda match: f'"{match[0][1:-1]}"', escaped)
    return replace_python_literals(
        "".join(
            '"' if c == "'" and prev != "\\" else c
            for prev, c in zip(" " + requoted, requoted)
        )
    )


def read_strictly(column, text):
    if text is None:
        return UNPARSEABLE
    if column != "hits":
        return parse_standard_json(normalized(text))
    no_json_literals = not re.search("true|false|null", re.sub(STRING, "", text))
    if (
        text.startswith("[{")
        and re.search("True|False", text)
        and no_json_literals
        and read(text) is not UNPARSEABLE
    ):
        return read(text)
    return parse_standard_json(replace_python_literals(text))


def compact(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(value[key])}" for key in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, float):
        return format_plain_decimal(value).removesuffix(".0")
    return json.dumps(value, ensure_ascii=False)


def sources(column, value, base=1):
    """Yield (path, value). Path steps are keys, or 1-tuples for an index or length, and join into the column name."""

    def expand_nested(steps, nested, length_key, first_key):
        if isinstance(nested, list) and nested:
            yield (*steps, (length_key,)), len(nested)
            steps, nested = (*steps, (first_key,)), nested[0]
        if isinstance(nested, dict):
            yield from (((*steps, key), member) for key, member in nested.items())

    if column != "hits":
        yield from expand_nested((column,), value, "list_length", f"item{base}")
    elif isinstance(value, list):
        yield (column, ("count",)), len(value)
        for position, hit in enumerate_objects(value, base):
            for key, member in hit.items():
                steps = (column, (str(position),), key)
                is_leaf = member == [] or not isinstance(member, dict | list)
                yield from (
                    [(steps, member)]
                    if is_leaf
                    else expand_nested(steps, member, "count", str(base))
                )


def wide_name(steps):
    return "_".join(step if isinstance(step, str) else step[0] for step in steps)


def flatten_cells(cells, base=1, reader=lambda column, text: read(text)):
    """Flatten a dict of nested cells into a mapping of wide column name to string value."""
    return {
        wide_name(steps): (
            value if value is None or isinstance(value, str) else compact(value)
        )
        for column, text in cells.items()
        for steps, value in sources(column, reader(column, text), base)
    }


def enumerate_objects(value, base=1):
    return (
        [(i, item) for i, item in enumerate(value, base) if isinstance(item, dict)]
        if type(value) is list
        else []
    )


def length(value):
    return len(value) if isinstance(value, list) else None


def field(obj, key, expected_type=str):
    value = obj.get(key) if isinstance(obj, dict) else None
    if expected_type is int and type(value) in (int, str):
        return integer(str(value))
    return value if type(value) is expected_type else None

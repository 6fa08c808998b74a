"""Small tables of edge-case rows. All data is synthetic, and much of it is deliberately malformed."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

from tests.brute_force.visits import source_values
from visitloom.sources import tables

BOM = b"\xef\xbb\xbf"
LINES_SCHEMA = "file_id bigint, line_no bigint, line_bytes binary"
SCHEMAS = {
    "visits": tables.VISITS_SCHEMA,
    "visit_reexports": tables.REEXPORTS_SCHEMA,
    "flat_visits": tables.FLAT_VISITS_SCHEMA,
    "export_lines": LINES_SCHEMA,
    "expanded_lines": LINES_SCHEMA,
    "appended_lines": LINES_SCHEMA,
}

GENERIC_CELLS = [
    None,
    "",
    " ",
    "None",
    "null",
    "0",
    '"text"',
    "[]",
    "{}",
    "[[]]",
    "[3]",
    "{...}",
    "[]]",
    "{}}",
    "1,2",
]
GENERIC_CELLS += [
    '{"a": NaN}',
    '{"a": 1} xx',
    '{"a": 1',
    "[{'a': 1},]",
    ' \n[{"a": 1}]\t',
    '1,"b":2',
    '["a\tb"]',
]
OBJECT_CELLS = [
    """{"browser": "Fox", "Browser": "Owl", "os": 7, "category": " Mobile ", "isMobile": "true"}""",
    """{'browser': "it's", 'os': 'a\\'b\\xe9\\\\xe9', 'isMobile': True, 'language': None, 'darkMode': False}""",
    """{"region": 0, "region": "Norte", "country": "ESPA\\u00d1A", "city": "", "screen": {"w": 1, "h": {}, "w": 2}}""",
    """{"region": "norte\\u00a0", "country": "Espa\\u00f1a", "city": "True, None", "a.b": 1, "a": {"b": "x"}}""",
    """{"pageviews": "12", "timeOnSite": 1.5, "transactions": " 2 ", "revenue": 250, "newVisit": false}""",
    """{"pageviews": 99999999999999999999, "timeOnSite": "1e3", "transactions": true, "revenue": "-7"}""",
    """{"x": 1.10, "y": 1e2, "z": [1E-7, "2E5", 2.50, 1e22], "list_length": "\\ud83d\\ude00", "": "{\\"a\\": 1}"}""",
    """[{"index": "1", "value": "\\u00c9lite", "browser": "x"}, {"index": 2}]""",
    """[7, {'index': 1, 'value': 'second'}]""",
]
HITS_CELLS = [
    """[{"type": "PAGE", "page": "/a?x=1", "time": 5}, 3, null, "{}", {"type": "PAGE", "page": "/a", "time": "9"}]""",
    """[{'type': 'PAGE', 'page': '/b', 'title': 'True story, None such'}, {'type': 'page', 'page': '/c'}]""",
    """[{'type': 'PAGE', 'page': '?', 'isInteraction': True, 'title': null}, [], {"type": "PAGE", "page": 4}]""",
    """[{"event_label": "first", "event": {"label": "last", "name": "n", "category": 1},
        "time": 9223372036854775807}]""",
    """[{"event": {"label": "first"}, "event_label": null, "Event": {"Label": 1}, "time": -63900000000000}]""",
    """["x", {"event_label": "first", "event": {"label": 0.0001}, "k": {"gone": 1}, "k": [], "o": {}}]""",
    """[{"l": [{"p": 9, "q": {"b": 1, "a": [true]}}, {"p": 8}], "l_count": "x", "m": [1, 2],
        "title": "a,\\"b\\"\\n"}]""",
    """[{"action": "add"}, {"action": "view"}, {"action": "checkout"}, {"action": "add"}, {"action": "purchase"}]""",
    """[{'action': 'view', 'isInteraction': False}, {'action': 'add'}, {'action': 'checkout'}, {'action': 'purchase',
        'products': [{'sku': 'A', 'price': '100', 'quantity': 2}, 5, {'sku': 'A', 'price': 'n.d.', 'quantity': 1},
        {'sku': None}, {'sku': 'B', 'name': 'Lamp', 'price': 3}]}]""",
    """[{"title": "NA", "products": {"sku": "C"}, "update": "1/2/2024"},
        {"title": "line\\r\\nbreak\\r", "page": " "}]""",
    """[{"title": "\\True"}]""",
]
DATES = [
    *(
        None,
        "",
        "1/2/2024",
        " 2024-2-29 ",
        "01-02-2024",
        "02-13-2024",
        "31/02/2024",
        "02/13/2024",
        "20240801",
        "zz",
    ),
    *(
        "1/2/2024\t 3:4:5",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-03-10 02:30:00",
        "1/1/1677",
        "2262-1-1",
    ),
    *(
        "2024-01-01T23:30:00-01:45",
        "2024-01-01T00:00:00Z",
        "2024-1-1T00:00:00",
        "2024-01-01T01:00:00+23:00",
    ),
    "1678-1-1",
]
TEXTS = [
    *(
        None,
        "",
        " ",
        "Direct",
        "DIRECT",
        "\x1cDirect\x85",
        "NA",
        "a\N{IDEOGRAPHIC SPACE}\xa0b",
        "\N{ZERO WIDTH SPACE}",
    ),
    *(
        '"quoted", \\',
        "two\r\nlines\r",
        "\xc9LITE",
        "#note",
        "x" * 50,
        "\N{GRINNING FACE}" * 51,
        "\N{FULLWIDTH TILDE}",
    ),
]
NUMBER_TEXTS = [
    None,
    "",
    " 12 ",
    "+1.",
    ".5e-3",
    "1e999",
    "1,5",
    "15f",
    "0x1F",
    "Infinity",
    " null ",
    "9" * 20,
]
DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -3600.0,
    1e-7,
    2e23,
    0.1 + 0.2,
    12345678.9,
]


def build_tables():
    """Build the six test tables as lists of tuples, keyed by table name."""
    rng = random.Random(7)
    visits = [_make_visit(rng, i, 3 * i - 40) for i in range(140)]
    reexports = [_make_visit(rng, i, rng.randrange(10**6)) for i in range(45)]
    reexports = [
        (*row[:9], rng.choice(TEXTS), *row[9:12], row[13]) for row in reexports
    ]
    return {
        "visits": rng.sample(visits, len(visits)),
        "visit_reexports": reexports + reexports[::4],
        "flat_visits": [_make_flat_visit(rng, i) for i in range(200)],
        "export_lines": to_shuffled_lines(rng, _make_export_files(rng, visits)),
        "expanded_lines": to_shuffled_lines(rng, _make_wide_files(rng)),
        "appended_lines": to_shuffled_lines(rng, _make_appended_files(visits)),
    }


def to_shuffled_lines(rng, files):
    """Split file contents into line rows in random order. Line numbers may have gaps and may not start at 1."""
    lines = [
        (file_id, file_id % 3 + line_index * (1 + file_id % 2), line)
        for file_id, content in enumerate(files)
        for line_index, line in enumerate(content.split(b"\n"))
    ]
    return rng.sample(lines, len(lines))


def make_fuzz_file(rng, fragments, num_fragments):
    """Return a short CSV header followed by randomly chosen fragments."""
    return b"a,b,c\n" + b"".join(rng.choices(fragments, k=num_fragments))


def _make_visit(rng, i, record_id):
    large_hit_arrays = [
        json.dumps([{"n": n % 2} for n in range(size)])
        for size in (250, 251, 251, *range(252, 262))
    ]
    hits = [*HITS_CELLS, *GENERIC_CELLS, *large_hit_arrays]
    start = datetime(2024, 2, 20) + timedelta(
        days=rng.randrange(20), microseconds=rng.randrange(3) * 2_000_500_000
    )
    return (
        record_id,
        rng.choice([1, 1, 2, 5]),
        datetime(2024, 3, rng.randint(1, 3)),
        rng.choice(
            [None, 7, 7, rng.randrange(90), rng.randrange(90), rng.randrange(90)]
        ),
        rng.choice([None, 1, 1, rng.randrange(30)]),
        DATES[i % len(DATES)],
        start if i % 9 else None,
        rng.choice(TEXTS),
        rng.choice(TEXTS),
        *(rng.choice(OBJECT_CELLS * 5 + GENERIC_CELLS) for _ in range(4)),
        hits[i] if i < len(hits) else rng.choice(HITS_CELLS),
    )


def _make_flat_visit(rng, i):
    def random_count():
        return rng.choice(
            [None, -1, 0, 1, 1, 2, 3, 4, 5, int(1.6 ** rng.randrange(30))]
        )

    def random_hit():
        return (
            rng.choice(TEXTS),
            f"Title  {rng.randrange(40)}",
            random_count(),
            rng.choice(NUMBER_TEXTS),
        )

    return (
        *(5 * i - 17, rng.choice([1, 1, 2]) if i else 9, i, rng.choice([None, 1, i])),
        *(
            DATES[i % len(DATES)],
            rng.choice(["Soon", f"{i % 28 + 1}/3/2023"]),
            rng.choice(TEXTS),
            rng.choice(TEXTS),
        ),
        *(
            None,
            f" Tier {i % 19}",
            f"Browser {i % 20}",
            rng.choice(TEXTS),
            rng.choice(["On", "20240101"]),
        ),
        *(rng.choice([None, True, False]), rng.choice(TEXTS), rng.choice(TEXTS)),
        *(
            random_count(),
            rng.choice(DOUBLES[:7] + [rng.random() * 900] * 20),
            rng.choice(DOUBLES),
            None if i else 2.5,
        ),
        *(random_count(), *random_hit(), *random_hit(), None, None, None, None),
    )


def _to_csv(rows, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue().removesuffix("\n")


def _make_export_files(rng, visits):
    header = "visit_id visitor_id visit_date start_time channel traffic_src device geo totals custom_dims hits".split()
    first_row = (
        1,
        " 2 ",
        "1/2/2024",
        "2024-01-01T00:00:00Z",
        "caf\xe9",
        "NA",
        *OBJECT_CELLS[4:8],
        HITS_CELLS[0],
    )
    rows = [header, first_row, *(row[3:] for row in visits)]
    return [
        _to_csv(rows[:60]).encode(),
        BOM
        + _to_csv([row[::-1] for row in rows[:2] + rows[60:]], "\r\n").encode(
            "latin-1", "replace"
        ),
        b'\n\r\nnotes,notes,notes.1,"de\nvice",geo,geo_a\n1,2,3,4,5,6,7\n'
        b'"a"b\n\n,NA,"null",x,"{""a"":1}",p\n5\n,,,,{},q',
        b'visit_id,notes,hits\n1,15" screen,x\n2,17" screen\n3,"long\n\n,\n""\n\n\n\n\n\n\n\nnote",[]\n'
        b'4,"cut\n' + b"5,6\n" * 20,
        b'hits,hits\n"[{""a"":1}]","[{""a"":1}]"\nx,y\n[]',
        BOM + b"\n" + BOM + b"\nvisit_id",
        b'"broken"header,b\n1,2',
        b"visit_id,hits",
        b"\n\r",
        *(
            make_fuzz_file(
                rng, [b"x", b",", b"\n", b"\n", b'"', b'""', b"\r", b"{}"], 150
            )
            for _ in range(4)
        ),
        *(
            make_fuzz_file(
                rng, [b"x", b"\n"] * 12 + [b',"', b'",', b'"\n', b'"', b","], 500
            )
            for _ in range(6)
        ),
    ]


def _make_wide_files(rng):
    header = [
        "visit_id",
        "Fecha_Alta",
        "update",
        "channel",
        "channel",
        "notes, free",
        "flag",
        "price",
        "nothing",
    ]
    header += [
        "hits_count",
        "hits_1_type",
        "hits_1_time",
        "hits_2_page",
        "hits_02_page",
        "hits_0_page",
        "hits_3_",
    ]

    def make_row(i):
        texts = [
            text.replace("\n", "\t").replace("\\", "\\\\")
            for text in rng.choices(TEXTS[1:], k=2)
        ]
        typed_cells = [
            rng.choice(["TRUE", "false", "NA"]),
            rng.choice(["1E3", "2.0 ", "3", "4", "3", "5", ""]),
            "null",
        ]
        hits = [
            2,
            f"Type {i % 19}",
            rng.choice(NUMBER_TEXTS),
            f"/Page/{i % 20}",
            "a",
            "b",
            rng.choice(["", "c"]),
        ]
        return [
            i,
            rng.choice(DATES),
            rng.choice(["20240101", "1E1"]),
            *texts,
            "a, b",
            *typed_cells,
            *hits,
        ]

    csv_text = _to_csv([header, *map(make_row, range(60))], "\r\n")
    invalid_utf8 = [
        b"P\xe2\x82G",
        b"\xed\xa0\x80",
        b"\xef\xbf\xbd\xc0\xaf",
        b"\xf4\x90\x80\x80",
    ]
    invalid_utf8 += [b"\xf0\x9f\x98", b"\xff" * 60]
    return [
        BOM + csv_text.encode(),
        csv_text.encode("latin-1", "replace"),
        b'a, "b\\"c",d\\,e\n \n 1, "x""y\\"z",\\ w\nend\\\n"a" ,b\n \t1,2,3,4 \n'
        + b"\n".join(invalid_utf8 * 2),
        b'\n"a,b, c\n1,2',
        b"only\nNA\n Text",
        b"visit_id,visit_date",
        BOM,
        *(
            make_fuzz_file(
                rng,
                [b"X", b"1", b",", b",", b"\n", b"\n", b'"', b"\\", b" ", b"\r"],
                300,
            )
            for _ in range(4)
        ),
    ]


def _make_appended_files(visits):
    column_names = [column.split()[0] for column in tables.VISITS_SCHEMA.split(",")]
    records = [source_values(dict(zip(column_names, row))) for row in visits]

    def chunks_to_csv(*chunks):
        rows = []
        for chunk in chunks:
            columns = list(dict.fromkeys(name for record in chunk for name in record))
            rows += [columns] * (not rows)
            rows += [
                [record.get(name, "").replace("\\", "\\\\") for name in columns]
                for record in chunk
            ]
        return _to_csv(rows).encode()

    return [
        chunks_to_csv(records[2:12], records[12:20], records[12:20], records[50:60])
        + b'\n\n1000,x\nnone,1\n,5\n7,"cut',
        chunks_to_csv(records[8:10] + records[100:104], records[110:111]),
        b"record_id,channel,channel\n 323\t,NA, \t ,more\n+326",
        b"record_id",
    ]

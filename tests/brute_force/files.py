"""Reference queries on CSV files, parsed one file at a time, character by character."""

from collections import Counter, namedtuple
from functools import cache
from itertools import count
from operator import attrgetter, itemgetter
from types import SimpleNamespace

from tests.brute_force import cells, flat, values, visits
from tests.brute_force.values import (
    distinct,
    group_by,
    integer,
    drop_nulls,
    present,
    tidy,
)

BOM = b"\xef\xbb\xbf"
Record = namedtuple("Record", "line_no line_count text fields shape is_utf8")


def is_utf8(raw):
    return raw.decode("utf-8", "ignore").encode() == raw


@cache
def split(text, tolerant):
    """Split a CSV record into fields, or return None if it is malformed."""
    fields = [""]
    state = "start"
    characters = iter(text)
    for char in characters:
        if state == "start" and tolerant and char == " ":
            continue
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed" or (
            tolerant and char == "\\" and (char := next(characters, None)) is None
        ):
            return None
        else:
            fields[-1] += char
            state = "plain" if state == "start" else state
    return None if state == "quoted" else fields


class ParsedCsvFile:
    def __init__(self, file_id, rows, tolerant):
        self.id = file_id
        self.raw = {
            row["line_no"]: row["line_bytes"]
            for row in sorted(rows, key=itemgetter("line_no"))
        }
        self.invalid = [
            line_no for line_no, raw in self.raw.items() if not is_utf8(raw)
        ]
        self.encoding = "latin-1" if self.invalid and not tolerant else "utf-8"
        self.start = min(self.raw)
        self.lines = {
            n: raw.removeprefix(BOM if n == self.start else b"")
            .removesuffix(b"\r")
            .decode(self.encoding, "replace")
            for n, raw in self.raw.items()
        }
        line_groups, in_quotes = [], False
        for line_no, text in self.lines.items():
            if in_quotes:
                line_groups[-1].append(line_no)
            elif text:
                line_groups.append([line_no])
            in_quotes ^= not tolerant and text.count('"') % 2 == 1
        texts = ["\n".join(map(self.lines.get, group)) for group in line_groups]
        self.header_broken = bool(texts) and split(texts[0], tolerant) is None
        self.header = (
            (split(texts[0], tolerant) or texts[0].split(",")) if texts else []
        )
        self.columns = []
        for name in self.header:
            unused_names = (
                f"{name}.{n}"
                for n in count(1)
                if f"{name}.{n}" not in self.header + self.columns
            )
            self.columns.append(next(unused_names) if name in self.columns else name)
        self.records = [
            self._record(group, text, tolerant)
            for group, text in zip(line_groups[1:], texts[1:])
        ]
        self.kept = {
            record.line_no: dict.fromkeys(self.columns)
            | dict(zip(self.columns, map(present, record.fields)))
            for record in self.records
            if record.shape in ("short", "full")
        }
        self.nested = [
            name
            for name, text in next(iter(self.kept.values()), {}).items()
            if looks_like_json(text)
        ]

    def _record(self, group, text, tolerant):
        fields = split(text, tolerant)
        n_columns = len(self.columns)
        shape = "broken"
        if fields is not None:
            shape = (
                "short"
                if len(fields) < n_columns
                else "long" if len(fields) > n_columns else "full"
            )
        return Record(
            group[0],
            len(group),
            text,
            fields,
            shape,
            all(is_utf8(self.raw[n]) for n in group),
        )

    def expanded(self):
        return {
            line_no: {
                name: text for name, text in row.items() if name not in self.nested
            }
            | cells.flatten_cells({name: row[name] for name in self.nested})
            for line_no, row in self.kept.items()
        }


def looks_like_json(text):
    return text is not None and text[:1] + text[-1:] in ("{}", "[]")


def parse_export_files(tables):
    return [
        ParsedCsvFile(*item, tolerant=False)
        for item in group_by(tables.export_lines, itemgetter("file_id")).items()
    ]


def parse_wide_files(tables):
    return [
        ParsedCsvFile(*item, tolerant=True)
        for item in group_by(tables.expanded_lines, itemgetter("file_id")).items()
    ]


def parse_appended_files(tables):
    lines_by_file = sorted(
        group_by(tables.appended_lines, itemgetter("file_id")).items()
    )
    return [ParsedCsvFile(*item, tolerant=True) for item in lines_by_file]


def infer_type(texts):
    type_checks = {
        "empty": lambda text: False,
        "integer": lambda text: integer(text) is not None,
        "decimal": lambda text: values.number(text) is not None,
        "boolean": lambda text: text.lower() in ("true", "false"),
    }
    return next(
        (name for name, check in type_checks.items() if all(map(check, texts))), "text"
    )


def clean(rows, all_text=False):
    """Return the cleaned non-null values, keyed by (line number, column name)."""
    entries = (
        (name, line_no, text)
        for line_no, row in rows.items()
        for name, text in row.items()
        if present(text)
    )
    result = {}
    for name, column in group_by(entries, itemgetter(0)).items():
        _, line_nos, texts = zip(*column)
        is_text = all_text or infer_type(texts) == "text"
        texts = [
            values.normalize_date(name, tidy(text) if is_text else text)
            for text in texts
        ]
        is_categorical = is_text and distinct(texts) < 20
        result |= {
            (line_no, name): text.lower() if is_categorical else text
            for line_no, text in zip(line_nos, texts)
        }
    return result


def expand_export_files(tables):
    for file in parse_export_files(tables):
        rows = file.expanded().values()
        hit_counts = [int(row.get("hits_count", 0)) for row in rows]
        row_counts = (
            sum(n <= 250 for n in hit_counts),
            sum(n > 250 for n in hit_counts),
            len(file.records) - len(rows),
        )
        yield file.id, file.encoding, *row_counts, len(file.nested), len(
            set().union(*rows)
        ), max(hit_counts, default=0)


def expand_then_clean(tables):
    for file in parse_export_files(tables):
        main_rows = {
            line_no: row
            for line_no, row in file.expanded().items()
            if int(row.get("hits_count", 0)) <= 250
        }
        yield from (
            (file.id, *key, text) for key, text in clean(main_rows).items() if text
        )


def load_export_records(tables):
    text_cols = (
        "visit_date",
        "channel",
        "traffic_src",
        "device",
        "geo",
        "totals",
        "custom_dims",
        "hits",
        "notes",
    )
    for file in parse_export_files(tables):
        for row_no, (line_no, row) in enumerate(file.kept.items(), 1):
            ids = integer(row.get("visit_id")), integer(row.get("visitor_id"))
            yield file.id, row_no, line_no, *ids, values.parse_date(
                row.get("start_time")
            )[0], *map(row.get, text_cols)


def detect_file_encoding(tables):
    for file in parse_export_files(tables):
        invalid_stats = len(file.invalid), min(file.invalid, default=None)
        n_bytes = sum(len(raw) + 1 for raw in file.raw.values())
        yield file.id, file.encoding, file.raw[file.start].startswith(
            BOM
        ), *invalid_stats, len(file.raw) - 1, n_bytes


def field_count_audit(tables):
    for file in parse_export_files(tables):
        for shape, records in group_by(file.records, attrgetter("shape")).items():
            field_counts = [
                len(record.fields) for record in records if record.fields
            ] or [None]
            n_lines = sum(record.line_count for record in records)
            yield file.id, shape, len(records), n_lines, records[0].line_no, min(
                field_counts
            ), max(field_counts)


def missing_marker_counts(tables):
    field_counts, file_counts = Counter(), Counter()
    for file in parse_export_files(tables):
        pairs = (
            pair
            for r in file.records
            if r.line_no in file.kept
            for pair in zip(file.columns, r.fields)
        )
        missing_pairs = [pair for pair in pairs if pair[1] in values.MISSING]
        field_counts.update(missing_pairs)
        file_counts.update(set(missing_pairs))
    return [(*key, n, file_counts[key]) for key, n in field_counts.items()]


def detect_json_columns(tables):
    for file in parse_export_files(tables):
        for name in file.columns:
            json_flags = [
                looks_like_json(text)
                for text in drop_nulls(row[name] for row in file.kept.values())
            ]
            yield file.id, name, name in file.nested, len(json_flags), sum(
                json_flags
            ), values.mean(json_flags)


def schema_difference(tables):
    for file in parse_export_files(tables):
        output_cols = (set(file.columns) - set(file.nested)).union(
            *file.expanded().values()
        )
        for name in output_cols.union(file.columns):
            yield file.id, name, (
                "removed"
                if name not in output_cols
                else "kept" if name in file.columns else "new"
            )


def hits_per_export_file(tables):
    for file in (file for file in parse_export_files(tables) if file.kept):
        rows = [
            {"hits": row["hits"] if "hits" in file.nested else None}
            for row in file.kept.values()
        ]
        yield from (
            (file.id, *stats)
            for stats in visits.hits_report(SimpleNamespace(visits=rows))
        )


def profile_wide_file_numbers(tables):
    for file in parse_wide_files(tables):
        for name in file.columns:
            nums = [
                values.number(text)
                for text in drop_nulls(row[name] for row in file.kept.values())
            ]
            if nums and None not in nums:
                yield file.id, name, len(nums), *flat.numeric_stats(
                    nums
                ), *flat.outlier_stats(nums)


def clean_with_fallback(tables):
    for file in parse_wide_files(tables):
        shape_counts = Counter(record.shape for record in file.records)
        method = (
            "line_by_line"
            if file.invalid or file.header_broken or shape_counts["broken"]
            else "standard"
        )
        yield file.id, method, len(file.kept), shape_counts["long"], shape_counts[
            "broken"
        ], len(file.columns)


def clean_expanded_files(tables):
    return [
        (file.id, *key, text)
        for file in parse_wide_files(tables)
        for key, text in clean(file.kept).items()
        if text
    ]


def rescue_expanded_lines(tables):
    statuses = {
        "full": "parsed",
        "short": "padded",
        "long": "skipped",
        "broken": "salvaged",
    }
    for file in parse_wide_files(tables):
        cleaned = clean(file.kept, all_text=True)
        for line_no, _, text, _, shape, _ in file.records:
            row = [cleaned.get((line_no, name)) for name in file.columns]
            yield file.id, line_no, statuses[shape], *(
                (row, None) if line_no in file.kept else (None, text.strip())
            )


def read_file_headers(tables):
    for file in parse_wide_files(tables):
        for ordinal, (raw_name, name) in enumerate(zip(file.header, file.columns), 1):
            yield file.id, ordinal, raw_name, name, values.is_date_name(name)


def infer_column_types(tables):
    for file in parse_wide_files(tables):
        for name in file.columns:
            texts = drop_nulls(row[name] for row in file.kept.values())
            nums = drop_nulls(map(values.number, texts))
            yield file.id, name, infer_type(texts), len(texts), len(file.kept) - len(
                texts
            ), len(nums)


def first_errors_digest(tables):
    for file in parse_wide_files(tables):
        errors = [
            record
            for record in file.records
            if record.line_no not in file.kept or not record.is_utf8
        ]
        for error_no, record in enumerate(errors[:10], 1):
            kind = "invalid_utf8" if record.line_no in file.kept else record.shape
            yield file.id, error_no, record.line_no, kind, values.truncate_text(
                record.text
            ), len(errors), len(errors[10:])


def unpivot_hit_columns(tables):
    def parse_hit_no(name):
        prefix, index, *rest = name.split("_") + [""]
        is_index = (
            index.isascii() and index.isdigit() and len(index) < 10 and index[0] != "0"
        )
        return int(index) if prefix == "hits" and is_index and len(rest) > 1 else None

    for file in parse_wide_files(tables):
        for line_no, row in file.kept.items():
            for hit, n_values in Counter(
                drop_nulls(parse_hit_no(col) for col in row if row[col] is not None)
            ).items():
                *texts, time = (
                    row.get(f"hits_{hit}_{key}")
                    for key in ("type", "page", "title", "time")
                )
                yield file.id, line_no, hit, integer(
                    row.get("visit_id")
                ), *texts, integer(time), n_values


def repair_invalid_bytes(tables):
    replacement = "\N{REPLACEMENT CHARACTER}"
    for file in parse_wide_files(tables):
        for line_no, text in file.lines.items():
            yield file.id, line_no, text, text.count(replacement) - file.raw[
                line_no
            ].count(replacement.encode())


def clean_written_csv(tables):
    text_cols = ("visit_date", "channel", "traffic_src")
    main_rows = visits.main_rows(tables)
    rows = {
        row["record_id"]: {name: row[name] for name in text_cols}
        | visits.flatten_row(row)
        for row in main_rows
    }
    return [(*key, text) for key, text in clean(rows).items() if text]


def reconcile_wide_files(tables):
    copies, id_ranges = {}, []
    for file in parse_appended_files(tables):
        ids = [record.fields and integer(record.fields[0]) for record in file.records]
        id_ranges += (
            [(min(drop_nulls(ids)), max(drop_nulls(ids)))] if drop_nulls(ids) else []
        )
        for record_id, record in zip(ids, file.records):
            copies.setdefault(record_id, []).append((file.columns, record.fields))
    source_rows = {row["record_id"]: row for row in tables.visits}
    for record_id in drop_nulls(source_rows.keys() | copies.keys()):
        if record_id not in source_rows:
            yield record_id, "unknown", len(copies[record_id]), None, None, None
        elif record_id in copies:
            (columns, fields), expected = copies[record_id][0], visits.source_values(
                source_rows[record_id]
            )
            matches = sum(
                expected.get(name) == tidy(text)
                for name, text in zip(columns, fields)
                if text
            )
            mismatches = sum(bool(text and tidy(text)) for text in fields) - matches
            missing = len(expected) - matches
            yield record_id, "different" if mismatches or missing else "equal", len(
                copies[record_id]
            ), matches, mismatches, missing
        elif visits.route(source_rows[record_id]) == "outlier":
            yield record_id, "outlier", 0, None, None, None
        else:
            is_lost = any(min_id <= record_id <= max_id for min_id, max_id in id_ranges)
            yield record_id, "lost" if is_lost else "unwritten", 0, None, None, None

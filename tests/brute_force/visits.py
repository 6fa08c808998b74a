"""Brute-force reference queries on raw visits. Each takes the tables as lists of dicts and yields result rows."""

import re
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise
from operator import itemgetter

from tests.brute_force import cells, values
from tests.brute_force.cells import UNPARSEABLE, field, enumerate_objects, read
from tests.brute_force.values import (
    distinct,
    group_by,
    drop_nulls,
    label,
    mean,
    quantile,
)

NESTED_COLUMNS = ("device", "geo", "totals", "custom_dims", "hits")


def nested(row):
    return {name: row[name] for name in NESTED_COLUMNS if name in row}


def flatten_row(row):
    return cells.flatten_cells(nested(row))


def output(row):
    return {
        name: value for name, value in row.items() if name not in NESTED_COLUMNS
    } | flatten_row(row)


def source_values(row):
    def to_text(value):
        return values.tidy(
            str(value.replace(microsecond=0) if isinstance(value, datetime) else value)
        )

    return {
        name: to_text(value)
        for name, value in output(row).items()
        if value is not None and to_text(value)
    }


def count(row):
    return cells.length(read(row["hits"]))


def counts(rows):
    return drop_nulls(map(count, rows))


def route(row):
    return "outlier" if (count(row) or 0) > 250 else "main"


def outliers(rows):
    return sum(route(row) == "outlier" for row in rows)


def main_rows(tables):
    return [row for row in tables.visits if route(row) == "main"]


def group_by_column(rows, name):
    return group_by(rows, itemgetter(name))


def unreadable(row):
    return sum(
        text is not None and read(text) is UNPARSEABLE for text in nested(row).values()
    )


def visitors(rows):
    return distinct(row["visitor_id"] for row in rows)


def sum_totals_field(rows, key):
    return sum(field(read(row["totals"]), key, int) or 0 for row in rows)


def number_rows(rows):
    return list(enumerate(sorted(rows, key=itemgetter("record_id")), 1))


def expand_visits(tables):
    return [
        (row["record_id"], *cell, route(row))
        for row in tables.visits
        for cell in flatten_row(row).items()
    ]


def expand_visits_strictly(tables):
    for row in tables.visits:
        flattened = cells.flatten_cells(nested(row), reader=cells.read_strictly)
        route_name = "outlier" if int(flattened.get("hits_count", 0)) > 250 else "main"
        yield from ((row["record_id"], route_name, *cell) for cell in flattened.items())


def expand_lists_zero_based(tables):
    for row in tables.visits:
        list_columns = {name: row[name] for name in ("custom_dims", "hits")}
        yield from (
            (row["record_id"], *cell)
            for cell in cells.flatten_cells(list_columns, base=0).items()
        )


def export_wide_csv(tables):
    for route_name, rows in group_by(tables.visits, route).items():
        n_columns = len({name for row in rows for name in output(row)})
        for row in rows:
            non_empty = [text for text in flatten_row(row).values() if text]
            yield row["record_id"], route_name, n_columns, len(non_empty), sum(
                map(len, non_empty)
            )


def append_exports_by_name(tables):
    scalar_columns = ("record_id", "visit_id", "channel", "campaign")
    flat_columns = (
        "device_browser",
        "device_language",
        "device_darkMode",
        "custom_dims_item1_value",
        "hits_1_page",
    )
    for table in ("visits", "visit_reexports"):
        for row in getattr(tables, table):
            yield table, *map(row.get, scalar_columns), count(row), *map(
                flatten_row(row).get, flat_columns
            )


def expand_with_restart(tables):
    for batch, rows in group_by_column(tables.visits, "batch_id").items():
        yield batch, len(rows) - outliers(rows), outliers(rows), sum(counts(rows)), sum(
            len(flatten_row(r)) for r in rows
        )


def upsert_reexported_visits(tables):
    for visit_id, rows in group_by_column(
        tables.visits + tables.visit_reexports, "visit_id"
    ).items():
        latest = max(
            rows,
            key=lambda row: (row["exported_at"], "campaign" in row, row["record_id"]),
        )
        outcome = (
            "inserted"
            if all("campaign" in row for row in rows)
            else "updated" if "campaign" in latest else "kept"
        )
        if visit_id is not None:
            yield visit_id, latest["record_id"], latest["exported_at"], latest[
                "visitor_id"
            ], count(latest), route(latest), outcome


def flatten_visit_attributes(tables):
    for row in tables.visits:
        device, geo, totals, dimensions = (
            read(row[name]) for name in NESTED_COLUMNS[:4]
        )
        first_dimension = dimensions[0] if cells.length(dimensions) else None
        yield (
            *itemgetter("record_id", "visit_id", "visitor_id", "start_time")(row),
            *(field(device, key) for key in ("browser", "os", "category", "language")),
            field(device, "isMobile", bool),
            *(field(geo, key) for key in ("region", "country", "city")),
            *(
                field(totals, key, int)
                for key in ("pageviews", "timeOnSite", "transactions", "revenue")
            ),
            field(totals, "newVisit", bool),
            cells.length(dimensions) or None,
            field(first_dimension, "index", int),
            field(first_dimension, "value"),
        )


def hits_table(tables):
    for row in tables.visits:
        for hit_index, hit in enumerate_objects(read(row["hits"])):
            offset_ms = field(hit, "time", int)
            try:
                hit_timestamp = row["start_time"] + timedelta(milliseconds=offset_ms)
            except (TypeError, OverflowError):
                hit_timestamp = None
            yield (
                *(
                    row["record_id"],
                    hit_index,
                    row["visit_id"],
                    row["visitor_id"],
                    offset_ms,
                    hit_timestamp,
                ),
                *(field(hit, key) for key in ("type", "page", "title", "action")),
                field(hit, "isInteraction", bool),
                *(field(hit.get("event"), key) for key in ("category", "name")),
                cells.length(hit.get("products")) or 0,
            )


def hit_products_table(tables):
    for row in tables.visits:
        for hit_index, hit in enumerate_objects(read(row["hits"])):
            for product_index, product in enumerate_objects(hit.get("products")):
                text_fields = (
                    field(product, key) for key in ("sku", "name", "category")
                )
                numeric_fields = (
                    field(product, key, int) for key in ("price", "quantity")
                )
                yield row["record_id"], hit_index, product_index, field(
                    hit, "action"
                ), *text_fields, *numeric_fields


def hits_report(tables):
    hit_counts = counts(tables.visits)
    q1, median, q3 = (quantile(hit_counts, p) for p in (0.25, 0.5, 0.75))
    low, high, stddev = (
        (min(hit_counts), max(hit_counts), statistics.pstdev(hit_counts))
        if hit_counts
        else (None,) * 3
    )
    yield len(tables.visits), len(hit_counts), low, q1, median, mean(
        hit_counts
    ), q3, high, stddev, outliers(tables.visits)


def hits_boxplot(tables):
    if not (hit_counts := counts(tables.visits)):
        return [(*[None] * 5, 0, 0, [])]
    q1, median, q3 = (quantile(hit_counts, p) for p in (0.25, 0.5, 0.75))
    lower, upper = values.iqr_bounds(hit_counts, 1.5)
    low_outliers = [n for n in hit_counts if n < lower]
    high_outliers = [n for n in hit_counts if n > upper]
    whiskers = min(q1, min(n for n in hit_counts if n >= lower)), max(
        q3, max(n for n in hit_counts if n <= upper)
    )
    return [
        (
            q1,
            median,
            q3,
            *map(float, whiskers),
            len(low_outliers),
            len(high_outliers),
            sorted(set(low_outliers + high_outliers)),
        )
    ]


def number_and_route_visits(tables):
    return [
        (row["record_id"], row_no, count(row), route(row))
        for row_no, row in number_rows(tables.visits)
    ]


def top_outlier_visits(tables):
    ranked = sorted(
        (pair for pair in number_rows(tables.visits) if route(pair[1]) != "main"),
        key=lambda p: -count(p[1]),
    )
    for rank, (row_no, row) in enumerate(ranked[:10], 1):
        yield rank, row["record_id"], row_no, row["visit_id"], count(row), len(
            ranked[10:]
        )


def max_hits_sample(tables):
    raw_sample = sorted(tables.visits, key=itemgetter("record_id"))[:5000]
    flat_sample = sorted(tables.flat_visits, key=itemgetter("row_id"))[:5000]
    yield "visits", len(raw_sample), False, max(counts(raw_sample), default=0)
    yield "flat_visits", len(flat_sample), True, max(
        drop_nulls(row["hits_count"] for row in flat_sample), default=0
    )


def json_parse_status(tables):
    def classify(text):
        if text is None or read(text) is UNPARSEABLE:
            return "null" if text is None else "unreadable", "none"
        status = "literal" if cells.parse_standard_json(text) is UNPARSEABLE else "json"
        return status, {dict: "object", list: "list"}.get(type(read(text)), "scalar")

    for name in NESTED_COLUMNS:
        for key, rows in group_by(
            tables.visits, lambda row: classify(row[name])
        ).items():
            yield name, *key, len(rows), min(row["record_id"] for row in rows)


def normalize_json_text(tables):
    for row in tables.visits:
        for name in NESTED_COLUMNS[:4]:
            if row[name] is not None:
                text = cells.normalized(row[name])
                yield row["record_id"], name, text, text != row[
                    name
                ], cells.parse_standard_json(text) is not UNPARSEABLE


def strict_hit_counts(tables):
    for row in tables.visits:
        strict_count = cells.length(cells.read_strictly("hits", row["hits"]))
        yield row["record_id"], count(row), strict_count, count(
            row
        ) is not None and strict_count is None


def json_path_census(tables):
    type_names = {
        dict: "object",
        list: "list",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def walk(path, value):
        yield path, type_names.get(type(value), "number")
        for key, child in value.items() if isinstance(value, dict) else ():
            yield from walk(f"{path}.{key}", child)
        for child in value if isinstance(value, list) else ():
            yield from walk(f"{path}[]", child)

    value_counts, record_counts = Counter(), Counter()
    for row in tables.visits:
        path_types = [
            key
            for name in NESTED_COLUMNS
            if read(row[name]) is not UNPARSEABLE
            for key in walk(name, read(row[name]))
        ]
        value_counts.update(path_types)
        record_counts.update(set(path_types))
    return [(*key, n, record_counts[key]) for key, n in value_counts.items()]


def column_census(tables):
    occurrences = (
        (name, value, row)
        for row in tables.visits
        for name, value in output(row).items()
    )
    for name, group in group_by(occurrences, itemgetter(0)).items():
        _, texts, rows = zip(*group)
        yield name, len(rows) - outliers(rows), outliers(rows), len(
            drop_nulls(texts)
        ), min(r["record_id"] for r in rows)


def column_name_collisions(tables):
    occurrences = [
        (path, row["record_id"])
        for row in tables.visits
        for name in NESTED_COLUMNS
        for path, _ in cells.sources(name, read(row[name]))
    ]
    for lowercase_name, group in group_by(
        occurrences, lambda pair: cells.wide_name(pair[0]).lower()
    ).items():
        paths, per_record = {path for path, _ in group}, Counter(
            record_id for _, record_id in group
        )
        if len(paths) > 1:
            n_collisions = sum(n > 1 for n in per_record.values())
            yield lowercase_name, len(paths), distinct(
                map(cells.wide_name, paths)
            ), len(per_record), n_collisions


def export_schema_drift(tables):
    before, after = Counter(), Counter()
    for non_null_counts, rows in (
        (before, tables.visits),
        (after, tables.visit_reexports),
    ):
        for row in rows:
            for name, value in output(row).items():
                non_null_counts[re.sub("^hits_[0-9]+_", "hits_n_", name)] += (
                    value is not None
                )
    for non_null_counts, table in ((before, "visits"), (after, "visit_reexports")):
        non_null_counts.update(
            {name: 0 for name in tables.columns[table] if name not in NESTED_COLUMNS}
        )
    for name in {*before, *after}:
        status = (
            "new" if name not in before else "removed" if name not in after else "kept"
        )
        yield name, status, before[name], after[name]


def running_load_totals(tables):
    loaded, columns = [], set()
    for batch, rows in sorted(group_by_column(tables.visits, "batch_id").items()):
        loaded += rows
        columns.update(*map(output, rows))
        pct_loaded = 100 * len(loaded) / len(tables.visits)
        yield batch, len(rows), len(loaded), pct_loaded, max(
            counts(loaded), default=0
        ), outliers(loaded), len(columns)


def hit_limit_tradeoff(tables):
    rows_by_hit_count = group_by(tables.visits, count)
    columns = {name for row in rows_by_hit_count.pop(None, []) for name in output(row)}
    for limit, rows in sorted(rows_by_hit_count.items()):
        columns.update(*map(output, rows))
        over_limit = [n for n in counts(tables.visits) if n > limit]
        yield limit, len(rows), len(over_limit), sum(over_limit), len(columns)


def parse_dates_custom_formats(tables):
    for row in tables.visits:
        default, _ = values.parse_date(row["visit_date"])
        custom, format_no = values.parse_date(
            row["visit_date"], values.MONTH_FIRST_FORMATS
        )
        yield row["record_id"], custom or default, format_no or (
            0 if default else None
        ), (custom or default) != default


def main_values_by_column(tables):
    cells_by_column = group_by(
        (cell for row in main_rows(tables) for cell in flatten_row(row).items()),
        itemgetter(0),
    )
    return {
        name: drop_nulls(text for _, text in pairs)
        for name, pairs in cells_by_column.items()
    }


def profile_expanded_columns(tables):
    n_rows = len(main_rows(tables))
    for name, texts in main_values_by_column(tables).items():
        texts = drop_nulls(map(values.present, texts))
        numbers = drop_nulls(map(values.number, texts))
        if not texts:
            yield name, "empty", n_rows, *[None] * 7
        elif len(numbers) == len(texts):
            stddev = statistics.stdev(numbers) if len(numbers) > 1 else None
            stats = (
                mean(numbers),
                quantile(numbers, 0.5),
                stddev,
                min(numbers),
                max(numbers),
            )
            yield name, "numeric", n_rows - len(texts), *stats, None, None
        else:
            yield name, "text", n_rows - len(texts), *[None] * 5, sum(
                map(len, texts)
            ) / n_rows, values.rank_by_frequency(texts)[0][0]


def daily_kpis(tables):
    for key, rows in group_by(
        tables.visits, lambda r: (r["start_time"] and r["start_time"].date(), route(r))
    ).items():
        hit_counts = counts(rows)
        sales = (
            sum_totals_field(rows, "transactions"),
            sum_totals_field(rows, "revenue"),
        )
        yield *key, len(rows), visitors(rows), sum(hit_counts), mean(
            hit_counts
        ), hit_counts.count(1), *sales


def labels(row, name, keys):
    return tuple(label(field(read(row[name]), key)) for key in keys)


def geo_rollup(tables):
    keys = ("region", "country", "city")
    for depth, level in enumerate(("all", *keys)):
        for location, rows in group_by(
            tables.visits, lambda row: labels(row, "geo", keys[:depth])
        ).items():
            yield level, *location, *[None] * (3 - depth), len(rows), visitors(
                rows
            ), sum_totals_field(rows, "revenue")


def device_summary(tables):
    for key, rows in group_by(
        tables.visits, lambda row: labels(row, "device", ("category", "browser", "os"))
    ).items():
        hit_counts = counts(rows)
        yield *key, len(rows), len(rows) / len(tables.visits), mean(
            [n == 1 for n in hit_counts]
        ), quantile(hit_counts, 0.5)


def viewed(row):
    pages = (
        field(hit, "page")
        for _, hit in enumerate_objects(read(row["hits"]))
        if hit.get("type") == "PAGE"
    )
    return [page.split("?")[0] for page in drop_nulls(pages)]


def page_summary(tables):
    page_visits = (
        (page, path, row)
        for row in tables.visits
        for path in [viewed(row)]
        for page in set(path)
    )
    for page, group in group_by(page_visits, itemgetter(0)).items():
        _, paths, rows = zip(*group)
        entry_exit_counts = (
            sum(path[index] == page for path in paths) for index in (0, -1)
        )
        yield page, sum(path.count(page) for path in paths), len(rows), visitors(
            rows
        ), *entry_exit_counts


def page_transitions(tables):
    transitions = [pair for row in tables.visits for pair in pairwise(viewed(row))]
    outgoing_counts = Counter(from_page for from_page, _ in transitions)
    return [
        (*pair, n, n / outgoing_counts[pair[0]])
        for pair, n in Counter(transitions).items()
    ]


def product_summary(tables):
    for sku, entries in group_by(hit_products_table(tables), itemgetter(4)).items():
        action_counts = Counter(entry[3] for entry in entries)
        purchases = [entry[-2:] for entry in entries if entry[3] == "purchase"]
        amounts = [
            price * quantity
            for price, quantity in purchases
            if None not in (price, quantity)
        ]
        sales = (
            len(purchases),
            sum(quantity or 0 for _, quantity in purchases),
            sum(amounts),
            len(purchases) - len(amounts),
        )
        if sku is not None:
            yield sku, len(entries), action_counts["view"], action_counts["add"], *sales


def purchase_funnel(tables):
    def reaches_stage(row, depth):
        actions = (hit.get("action") for _, hit in enumerate_objects(read(row["hits"])))
        return all(
            stage in actions
            for stage in ("view", "add", "checkout", "purchase")[:depth]
        )

    for channel, rows in group_by(
        tables.visits, lambda row: label(row["channel"])
    ).items():
        yield channel, *(
            sum(reaches_stage(row, depth) for row in rows) for depth in range(5)
        )


def batch_quality(tables):
    first_record_ids = {
        visit_id: min(row["record_id"] for row in rows)
        for visit_id, rows in group_by_column(tables.visits, "visit_id").items()
    }

    def get_quality_flags(row):
        date = values.parse_date(row["visit_date"])[0]
        start = row["start_time"]
        return (
            None in (row["visit_id"], row["visitor_id"]),
            unreadable(row) > 0,
            row["visit_date"] is not None and date is None,
            bool(date and start and date.date() != start.date()),
            row["visit_id"] is not None
            and first_record_ids[row["visit_id"]] < row["record_id"],
        )

    for batch, rows in group_by_column(tables.visits, "batch_id").items():
        delays = [
            (row["exported_at"] - row["start_time"]) // timedelta(hours=1)
            for row in rows
            if row["start_time"]
        ]
        yield batch, len(rows), *map(sum, zip(*map(get_quality_flags, rows))), max(
            delays, default=None
        )


def repeated_visits(tables):
    for visit_id, rows in group_by_column(
        tables.visits + tables.visit_reexports, "visit_id"
    ).items():
        if visit_id is not None and len(rows) > 1:
            export_times = [row["exported_at"] for row in rows]
            hit_counts = counts(rows) or [None]
            duplicate_stats = (
                len(rows),
                sum("campaign" in row for row in rows),
                len({row["hits"] for row in rows}),
            )
            yield visit_id, *duplicate_stats, min(export_times), max(export_times), min(
                hit_counts
            ), max(hit_counts)


def visitor_hit_summary(tables):
    for visitor_id, rows in group_by_column(tables.visits, "visitor_id").items():
        hit_counts, starts = counts(rows), sorted(
            set(drop_nulls(row["start_time"] for row in rows))
        ) or [None]
        max_gap = max(
            ((b - a) // timedelta(seconds=1) for a, b in pairwise(starts)), default=None
        )
        hit_stats = (
            outliers(rows),
            sum(hit_counts),
            max(hit_counts, default=None),
            quantile(hit_counts, 0.5),
        )
        if visitor_id is not None:
            yield visitor_id, len(rows), distinct(
                row["visit_id"] for row in rows
            ), *hit_stats, starts[0], starts[-1], max_gap


def stream_expand_visits(tables):
    return [
        (
            row["record_id"],
            route(row),
            count(row),
            len(flatten_row(row)),
            unreadable(row),
        )
        for row in tables.visits
    ]


def stream_hourly_hits(tables):
    timestamped = [row for row in tables.visits if row["start_time"]]
    for hour, rows in group_by(
        timestamped,
        lambda r: r["start_time"].replace(minute=0, second=0, microsecond=0),
    ).items():
        hit_counts = counts(rows)
        yield hour, len(rows), len(hit_counts), sum(hit_counts), max(
            hit_counts, default=None
        ), outliers(rows)


def stream_new_columns(tables):
    occurrences = (
        (name, row["exported_at"]) for row in tables.visits for name in flatten_row(row)
    )
    return [
        (*min(group), max(group)[1], len(group))
        for group in group_by(occurrences, itemgetter(0)).values()
    ]


def stream_latest_visits(tables):
    for visit_id, rows in group_by_column(tables.visit_reexports, "visit_id").items():
        latest = max(rows, key=itemgetter("exported_at", "record_id"))
        latest_fields = itemgetter(
            "record_id", "exported_at", "visitor_id", "campaign"
        )(latest)
        if visit_id is not None:
            yield visit_id, *latest_fields, count(latest), distinct(
                row["record_id"] for row in rows
            )


def publish_dashboard_model(tables):
    for row in tables.visits:
        day = row["start_time"] and row["start_time"].date()
        revenue = field(read(row["totals"]), "revenue", int)
        device = [
            field(read(row["device"]), key) for key in ("category", "browser", "os")
        ]
        location = [
            field(read(row["geo"]), key) for key in ("region", "country", "city")
        ]
        dimension_labels = map(
            label, [row["channel"], row["traffic_src"], *device, *location]
        )
        yield row["record_id"], row["visit_id"], row["visitor_id"], day, count(
            row
        ), revenue, *dimension_labels

"""Reference queries on the `flat_visits` table."""

import math
import statistics
from collections import Counter
from operator import itemgetter
from types import SimpleNamespace

import numpy as np

from tests.brute_force import values
from tests.brute_force.values import (
    distinct,
    iqr_bounds,
    finite,
    group_by,
    drop_nulls,
    label,
    mean,
    quantile,
    rank_by_frequency,
    tidy,
)


def names(tables, *dtypes):
    return [
        name
        for name, dtype in list(tables.columns["flat_visits"].items())[4:]
        if not dtypes or dtype in dtypes
    ]


def column(rows, name):
    return [row[name] for row in rows]


def numbers(rows, name):
    return [float(value) for value in drop_nulls(map(finite, column(rows, name)))]


def cleaned(tables, categorical_cols=None):
    rows = [dict(row) for row in tables.flat_visits]
    for name in names(tables, "string"):
        texts = [values.normalize_date(name, tidy(row[name])) for row in rows]
        is_categorical = (
            distinct(texts) < 20
            if categorical_cols is None
            else name in categorical_cols
        )
        for row, text in zip(rows, texts):
            row[name] = text.lower() if is_categorical and text else text
    return [
        row | {name: finite(row[name]) for name in names(tables, "double")}
        for row in rows
    ]


def clean_flat_visits(tables):
    return [tuple(row.values()) for row in cleaned(tables)]


def split_by_batch(tables):
    rows_by_batch = group_by(tables.flat_visits, itemgetter("batch_id"))
    return [
        SimpleNamespace(columns=tables.columns, flat_visits=rows)
        for rows in rows_by_batch.values()
    ]


def clean_flat_visits_per_batch(tables):
    return [row for batch in split_by_batch(tables) for row in clean_flat_visits(batch)]


def stream_clean_rows(tables):
    categorical_cols = (
        "channel",
        "member_tier",
        "device_category",
        "device_auto_update",
    )
    return [tuple(row.values()) for row in cleaned(tables, categorical_cols)]


def cleaning_report(tables):
    counts = Counter(
        ("white_space", change[1]) for change in white_space_changes(tables)
    )
    counts.update(
        (f"date_{cell[-1]}", cell[1])
        for cell in parse_date_columns(tables)
        if cell[-1] != "null"
    )
    for before, after in zip(cleaned(tables, ()), cleaned(tables)):
        counts.update(
            ("category_folded", name) for name in before if before[name] != after[name]
        )
    counts.update(
        {
            ("severe_outlier", row[0]): sum(row[-2:])
            for row in severe_outlier_counts(tables)
        }
    )
    return [
        ("rows_processed", "*", len(tables.flat_visits)),
        *((*key, n) for key, n in counts.items() if n),
    ]


def cleaning_report_digest(tables):
    rows = cleaned(tables)
    n_omitted_cols = len(names(tables)) - 20
    for ordinal, name in enumerate(names(tables)[:20], 1):
        null_count = column(rows, name).count(None)
        if name in names(tables, "string"):
            top_value, top_count = (
                rank_by_frequency(column(rows, name)) or [(None, None)]
            )[0]
            yield ordinal, name, "text", null_count, None, values.truncate_text(
                top_value
            ), top_count, n_omitted_cols
        else:
            yield ordinal, name, "numeric", null_count, mean(
                numbers(rows, name)
            ) or 0.0, None, None, n_omitted_cols


def white_space_changes(tables):
    cells = (
        (row["row_id"], name, row[name])
        for name in names(tables, "string")
        for row in tables.flat_visits
    )
    return [(*cell, tidy(cell[-1])) for cell in cells if tidy(cell[-1]) != cell[-1]]


def parse_date_columns(tables):
    for name in filter(values.is_date_name, names(tables)):
        for row in tables.flat_visits:
            timestamp, format_no = values.parse_date(row[name])
            status = (
                "null" if row[name] is None else "parsed" if timestamp else "unparsed"
            )
            yield row["row_id"], name, row[name], timestamp, format_no, status


def coerce_invalid_numbers(tables):
    for name in (f"hits_{i}_products_1_price" for i in (1, 2, 3)):
        for row in tables.flat_visits:
            if (text := row[name]) is not None:
                value = values.number(text)
                status = (
                    "missing"
                    if tidy(text) in values.MISSING
                    else "invalid" if value is None else "valid"
                )
                yield row["row_id"], name, text, value, status


def fold_categories(tables):
    for name in names(tables, "string"):
        texts = drop_nulls(map(tidy, column(tables.flat_visits, name)))
        for category, occurrences in (
            group_by(texts, str.lower).items() if distinct(texts) < 20 else ()
        ):
            yield name, category, len(occurrences), distinct(occurrences), distinct(
                texts
            )


def write_all_text_csv(tables):
    for name in names(tables):
        for row in tables.flat_visits:
            value = finite(row[name]) if isinstance(row[name], float) else row[name]
            if value is not None and value != "":
                yield row["row_id"], name, (
                    values.format_plain_decimal(value)
                    if isinstance(value, float)
                    else str(value)
                )


def category_columns_per_batch(tables):
    for batch_id, rows in group_by(cleaned(tables, ()), itemgetter("batch_id")).items():
        for name in names(tables, "string"):
            yield batch_id, name, distinct(column(rows, name)), distinct(
                column(rows, name)
            ) < 20


def numeric_stats(nums):
    stddev = statistics.stdev(nums) if len(nums) > 1 else None
    return (
        (mean(nums), quantile(nums, 0.5), stddev, min(nums), max(nums))
        if nums
        else (0.0,) * 5
    )


def outlier_stats(nums):
    lower, upper = iqr_bounds(nums)
    outlier_counts = sum(x < lower for x in nums), sum(x > upper for x in nums)
    return quantile(nums, 0.25), quantile(nums, 0.75), lower, upper, *outlier_counts


def profile_numeric_columns(tables):
    for name in names(tables, "int64", "double", "bool"):
        nums = numbers(tables.flat_visits, name)
        yield name, *numeric_stats(nums), len(tables.flat_visits) - len(
            nums
        ), nums.count(0)


def profile_text_columns(tables):
    for name in names(tables, "string"):
        texts = column(tables.flat_visits, name)
        yield name, texts.count(None), texts.count(""), distinct(texts), mean(
            [len(text or "") for text in texts]
        )


def top_values(tables):
    for name in names(tables, "string"):
        for rank, (text, n) in enumerate(
            rank_by_frequency(column(tables.flat_visits, name))[:5], 1
        ):
            yield name, rank, text, values.truncate_text(text), n


def severe_outlier_counts(tables):
    for name in names(tables, "int64", "double"):
        nums = numbers(tables.flat_visits, name)
        yield name, len(nums), *outlier_stats(nums)


def severe_outliers_per_batch(tables):
    for batch_id, rows in group_by(tables.flat_visits, itemgetter("batch_id")).items():
        for name in names(tables, "int64", "double"):
            lower, upper = iqr_bounds(numbers(rows, name))
            for row in rows:
                if (
                    finite(row[name]) is not None
                    and not lower <= float(row[name]) <= upper
                ):
                    yield row["row_id"], name, batch_id, float(row[name]), lower, upper


def trim_outliers_until_stable(tables):
    for name in names(tables, "int64", "double"):
        all_nums = remaining = numbers(tables.flat_visits, name)
        for iteration in range(len(all_nums) + 1):
            lower, upper = iqr_bounds(remaining)
            if (inliers := [x for x in remaining if lower <= x <= upper]) == remaining:
                yield name, iteration, len(remaining), len(all_nums) - len(
                    remaining
                ), lower, upper, mean(remaining)
                break
            remaining = inliers


def traffic_source_summary(tables):
    channel_counts = Counter(label(row["channel"]) for row in tables.flat_visits)
    for key, rows in group_by(
        tables.flat_visits, lambda r: (label(r["channel"]), label(r["traffic_src"]))
    ).items():
        revenues = numbers(rows, "totals_revenue")
        sales_stats = sum(x > 0 for x in revenues), math.fsum(revenues)
        yield *key, len(rows), distinct(column(rows, "visitor_id")), *sales_stats, len(
            rows
        ) / channel_counts[key[0]]


def engagement_features(tables):
    """Return log1p feature vectors keyed by row id, skipping rows with null, non-finite or negative metrics."""
    feature_cols = ("hits_count", "totals_pageviews", "totals_time_on_site")
    metrics = {
        row["row_id"]: [finite(row[name]) for name in feature_cols]
        for row in tables.flat_visits
    }
    return {
        row_id: np.log1p(np.array(xs, float))
        for row_id, xs in metrics.items()
        if None not in xs and min(xs) >= 0
    }


def learn_unusual_visits(tables):
    features = engagement_features(tables)
    yield from (
        (row["row_id"], None, False)
        for row in tables.flat_visits
        if row["row_id"] not in features
    )
    if features:
        deviations = np.array(list(features.values())) - np.mean(
            list(features.values()), axis=0
        )
        covariance = deviations.T @ deviations / len(deviations) + 0.001 * np.eye(3)
        for row_id, deviation in zip(features, deviations):
            score = float(deviation @ np.linalg.solve(covariance, deviation))
            yield row_id, score, score > 16.27

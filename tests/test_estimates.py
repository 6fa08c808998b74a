"""Tests that approximate queries stay within their documented error bounds."""

from collections import Counter
from operator import itemgetter

from tests.brute_force import flat, visits
from tests.brute_force.values import distinct, group_by, drop_nulls, tidy
from tests.support import load_tables, collect_rows
from visitloom.operators import sketches
from visitloom.queries import estimates


def is_within_rank_tolerance(estimate, values, p):
    min_rank = sum(x < estimate for x in values)
    max_rank = sum(x <= estimate for x in values)
    return (
        min_rank <= (p + 0.005) * len(values) + 1
        and max_rank >= (p - 0.005) * len(values) - 1
    )


def test_hit_quantiles(spark, data_dir):
    rows = load_tables(data_dir).visits
    hit_counts = {
        batch: visits.counts(group)
        for batch, group in (
            visits.group_by_column(rows, "batch_id") | {None: rows}
        ).items()
    }
    result = group_by(
        collect_rows(estimates.approx_hits_distribution(spark, data_dir)), itemgetter(0)
    )
    assert set(result) == {batch for batch, counts in hit_counts.items() if counts}
    for batch, batch_rows in result.items():
        _, percentiles, sizes, quantiles = zip(*sorted(batch_rows, key=itemgetter(1)))
        assert percentiles == (25, 50, 75, 95, 99) and set(sizes) == {
            len(hit_counts[batch])
        }
        assert list(quantiles) == sorted(quantiles) and set(quantiles) <= set(
            hit_counts[batch]
        )
        assert all(
            is_within_rank_tolerance(q, hit_counts[batch], p / 100)
            for p, q in zip(percentiles, quantiles)
        )


def test_outlier_fences(spark, data_dir):
    tables = load_tables(data_dir)
    result = collect_rows(estimates.approx_outlier_fences(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(
        flat.names(tables, "int64", "double")
    )
    for name, count, q1, q3, outlier_count in result:
        values = flat.numbers(tables.flat_visits, name)
        assert count == len(values)
        assert outlier_count == sum(
            x < q1 - 3 * (q3 - q1) or x > q3 + 3 * (q3 - q1) for x in values
        )
        if values:
            assert is_within_rank_tolerance(
                q1, values, 0.25
            ) and is_within_rank_tolerance(q3, values, 0.75)
        else:
            assert (q1, q3) == (None, None)


def test_category_columns(spark, data_dir):
    values = visits.main_values_by_column(load_tables(data_dir))
    result = collect_rows(estimates.approx_category_columns(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(values)
    for name, non_null_count, estimate, is_category in result:
        exact = distinct(map(tidy, values[name]))
        assert non_null_count == len(values[name]) and is_category == (estimate < 20)
        assert abs(estimate - exact) <= 0.05 * exact


def test_frequent_values(spark, data_dir):
    tables = load_tables(data_dir)
    result = group_by(
        collect_rows(estimates.approx_frequent_values(spark, data_dir)), itemgetter(0)
    )
    for name in flat.names(tables, "string"):
        counts = Counter(drop_nulls(flat.column(tables.flat_visits, name)))
        total = counts.total()
        assert {value for value, n in counts.items() if n > 0.01 * total} <= {
            row[1] for row in result[name]
        }
        for _, value, estimate, non_null_count in result[name]:
            assert non_null_count == total and counts[value] >= 0.005 * total >= abs(
                estimate - counts[value]
            )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 95 = 0, 'often', if(id % 250 = 1, 'seldom', string(id))) AS text"
    )
    ((_, value, estimate, non_null_count),) = collect_rows(
        sketches.find_frequent_values(df)
    )
    assert (
        value == "often"
        and abs(estimate - non_null_count / 95) <= 0.005 * non_null_count
    )


def test_unique_visitors(spark, data_dir):
    rows = [
        row
        for row in load_tables(data_dir).visits
        if row["start_time"] and row["visitor_id"] is not None
    ]
    rows_by_day = group_by(rows, lambda row: row["start_time"].date())
    result = collect_rows(estimates.approx_unique_visitors(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (day, len(day_rows)) for day, day_rows in rows_by_day.items()
    )
    for day, _, *window_estimates in result:
        for window_days, estimate in zip((1, 7, 30), window_estimates, strict=True):
            exact = visits.visitors(
                row
                for row in rows
                if 0 <= (day - row["start_time"].date()).days < window_days
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)

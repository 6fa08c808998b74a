"""Test that skewed keys are split, broadcasts respect the size threshold, and cells are parsed only once."""

import json
import re
import time

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import count_distinct

from tests.catalog import QUERIES
from tests.support import frame, create_lines_df, collect_rows, settings
from visitloom import storage
from visitloom.concurrency import ensure_parallelism
from visitloom.functions.csv_text import STANDARD
from visitloom.operators import distribution, ordering
from visitloom.operators.expansion import expand, filter_main_visits, to_long
from visitloom.operators.json_audit import profile_json_paths
from visitloom.operators.lookup import Lookup
from visitloom.session import RECORD_BYTES_SETTING
from visitloom.sources.csv_files import CsvFiles
from visitloom.sources.tables import read_table


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_skewed_group_quantiles_are_exact_and_distributed_across_slices(
    spark, large_scale
):
    rng = np.random.default_rng(3)
    groups = {
        "hot": 1e12 + rng.normal(size=6000).round(2),
        "tied": np.repeat([1.0, 2.0], [500, 3]),
        "one": [7.0],
    }
    df = frame(
        spark,
        [(name, float(x)) for name, xs in groups.items() for x in xs],
        "name string, value double",
    )
    ranked_df = distribution.rank(distribution.build_histogram(df, ["name"]), ["name"])
    quantile_exprs = [distribution.quantile(p) for p in (0, 0.25, 0.5, 0.999, 1)]
    stddev_expr = distribution.standard_deviation(sample=False)
    stats_df = ranked_df.groupBy("name").agg(
        count_distinct("slice"), stddev_expr, *quantile_exprs
    )
    for name, num_slices, stddev, *quantiles in collect_rows(stats_df):
        assert quantiles == pytest.approx(
            np.quantile(groups[name], (0, 0.25, 0.5, 0.999, 1)), rel=1e-15
        )
        assert stddev == pytest.approx(np.std(groups[name]), rel=1e-5)
        assert num_slices >= 6 or name != "hot"


def test_row_numbers_handle_sparse_and_extreme_keys(spark, large_scale):
    keys = sorted({-(2**63), -5, -4, -1, 0, 1, 2, 3, 4, 2**63 - 1, *range(100, 900, 7)})
    df = frame(spark, [(key,) for key in reversed(keys)], "id bigint")
    assert sorted(collect_rows(ordering.with_row_numbers(df, "id"))) == [
        (key, n) for n, key in enumerate(keys, 1)
    ]
    assert sorted(collect_rows(ordering.get_first_rows(df, "id", 6))) == [
        (key,) for key in keys[:6]
    ]
    assert collect_rows(
        ordering.with_subset_row_numbers(df.filter("id = 107"), df, "id")
    ) == [(107, keys.index(107) + 1)]


@pytest.mark.parametrize(
    ("threshold", "is_broadcast"), [("1m", True), ("1k", False), ("-1", False)]
)
def test_lookup_is_broadcast_only_within_threshold(
    spark, capsys, threshold, is_broadcast
):
    lookup_df = spark.range(3).selectExpr("id AS key", "repeat('x', 2000) AS fact")
    input_df = spark.range(90).selectExpr("least(id, 2) AS key", "id div 10 AS block")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = Lookup(lookup_df, ["key"]).join(input_df, salt="block")
        assert ("Broadcast" in get_query_plan(joined_df, capsys)) == is_broadcast
        assert joined_df.count() == 90


def test_unmatched_quote_does_not_aggregate_rest_of_file_into_one_row(
    spark, small_blocks
):
    csv = CsvFiles(
        create_lines_df(spark, b'a,b\n1,15" screen' + b"\n2,3" * 1000), STANDARD
    )
    (record,) = csv.records().collect()
    assert (record.shape, record.line_count, record.field_count) == ("long", 1001, 1002)
    line_counts = [
        row.raw_text.count("\n") + 1 for row in csv.quarantine(csv.records()).collect()
    ]
    assert sum(line_counts) == 1001 and max(line_counts) <= small_blocks


def test_oversized_header_or_record_error_reports_location(spark, small_blocks):
    with settings(spark, {RECORD_BYTES_SETTING: "500"}):
        with pytest.raises(PySparkException, match="header at line 1 of file 0"):
            CsvFiles(create_lines_df(spark, b'a,"b' + b"\n2,3" * 1000), STANDARD)
        csv = CsvFiles(
            create_lines_df(spark, b'a,b\n1,"long' + b"\nnote" * 1000 + b'"'), STANDARD
        )
        assert collect_rows(csv.shapes()) == [(0, 2, 1001, 2, "full")]
        with pytest.raises(PySparkException, match="record at line 2 of file 0"):
            csv.records()


def test_unpivot_plan_has_no_aggregate(spark, odd_dir, capsys):
    assert "Aggregate" not in get_query_plan(
        QUERIES["unpivot_hit_columns"](spark, odd_dir), capsys
    )


def test_expansion_avoids_shuffle_and_allows_predicate_pushdown(spark, odd_dir, capsys):
    expanded_df = filter_main_visits(
        expand(read_table(spark, odd_dir, "visits"))
    ).filter("batch_id = 2")
    plan = get_query_plan(to_long(expanded_df, "record_id"), capsys)
    assert "Exchange" not in plan and "Python" not in plan
    assert "EqualTo(batch_id,2)" in plan and "traffic_src" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "approx_category_columns",
        "approx_hits_distribution",
        "column_census",
        "device_summary",
        "hit_limit_tradeoff",
        "json_path_census",
        "page_summary",
        "product_summary",
        "unpivot_hit_columns",
        "visitor_hit_summary",
    ],
)
def test_plan_avoids_reparsing_in_filters_and_cartesian_joins(
    spark, odd_dir, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, odd_dir), capsys)
    assert not re.search(
        r"Filter .*(from_json|regexp_extract_all)|CartesianProduct|NestedLoop|Python",
        plan,
    )


def test_json_path_profiling_handles_long_and_deeply_nested_cells(spark):
    long_cell = json.dumps([{"products": [{"sku": "A"}]}] * 20_000)
    deep_cell = "[" * 300 + "]" * 300
    start_time = time.monotonic()
    actual = collect_rows(
        profile_json_paths(
            frame(spark, [(long_cell, deep_cell)], "hits string, geo string")
        )
    )
    assert {
        ("hits[].products[].sku", "string", 20_000, 1),
        ("geo" + "[]" * 299, "list", 1, 1),
    } <= set(actual)
    # An implementation that is quadratic in cell length takes minutes on this input.
    assert time.monotonic() - start_time < 60


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df) is df


def test_small_checkpoint_is_read_with_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    checkpointed_df = storage.checkpoint(
        spark.range(100, numPartitions=5 * parallelism)
    )
    assert checkpointed_df.rdd.getNumPartitions() == parallelism and sorted(
        collect_rows(checkpointed_df)
    ) == [(n,) for n in range(100)]


def test_cluster_requires_shared_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(storage, "CHECKPOINT_SETTING", "spark.unset.dir")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        storage.get_shared_folder(spark)

"""Test that loads and upserts shuffle few rows and handle nulls, duplicates and empty input."""

from datetime import datetime

import pytest

from tests.support import (
    assert_same_rows,
    frame,
    parts,
    collect_rows,
    settings,
    stages_run,
)
from visitloom.plans.visit_store import VisitStore
from visitloom.sinks.ranged_tables import RangePartitionedTables

# All visits in this file are synthetic test data.
RECORDS_SCHEMA = (
    "visit_id bigint, record_id bigint, exported_at timestamp_ntz, hits string"
)


def visits(spark, num_rows, visit_id_expr):
    hits_expr = (
        """concat('[', repeat('{"page": "/a"}, ', 19), '{"page": "/b"}]') hits"""
    )
    columns = (
        f"{visit_id_expr} visit_id",
        "id record_id",
        "timestamp_ntz'2024-01-01' exported_at",
        hits_expr,
    )
    return spark.range(num_rows, numPartitions=4).selectExpr(*columns)


def test_load_does_not_shuffle_expanded_hits(spark, tmp_path):
    store = VisitStore(spark, str(tmp_path), range_rows=100)
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), stages_run(spark) as stages:
        store.load(visits(spark, 400, "id"))
    assert max(stage.shuffleWriteRecords() for stage in stages) == 400
    assert store.hits().count() == 400 * 20
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = len(list(tmp_path.glob("hits/range_start=*")))
    assert num_ranges == 4 and len(parts(tmp_path / "hits")) < num_tasks + num_ranges


def test_skewed_visit_id_is_deduplicated_before_shuffle(spark, small_blocks, tmp_path):
    store = VisitStore(spark, str(tmp_path))
    with stages_run(spark) as stages:
        store.load(visits(spark, 2000, "least(id, 9)"))
    assert max(stage.shuffleWriteRecords() for stage in stages) < 20
    assert dict(collect_rows(store.visits().select("visit_id", "record_id"))) == {
        n: n for n in range(9)
    } | {9: 1999}


def test_upsert_does_not_shuffle_existing_detail_rows(spark, large_scale, tmp_path):
    parent_df = spark.range(40)
    details_df = spark.range(4000).selectExpr("id % 40 id", "id detail")
    tables = RangePartitionedTables(
        spark, str(tmp_path), ["heads", "details"], "id", range_rows=20
    )
    tables.start_anew(parent_df, details_df)
    num_files = len(parts(tmp_path / "details"))
    with stages_run(spark) as stages:
        tables.upsert(
            parent_df.filter("id in (3, 33)"), details_df.filter("detail = 3")
        )
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 40
    expected = [(n % 40, n) for n in range(4000) if n == 3 or n % 40 not in (3, 33)]
    assert_same_rows(collect_rows(tables.read("details")), expected)
    assert len(parts(tmp_path / "details")) == num_files
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_upsert_preserves_null_keys_and_duplicates_and_evolves_schema(spark, tmp_path):
    existing_df = frame(
        spark, [(None, "a"), (1, "b"), (2, None), (2, None)], "id bigint, label string"
    )
    updates_df = frame(spark, [(None, 7), (1, 8), (1, 8)], "id bigint, extra int")
    tables = RangePartitionedTables(spark, str(tmp_path), ["table"], "id")
    tables.start_anew(existing_df)
    tables.upsert(updates_df)
    tables.upsert(updates_df.limit(0))
    expected = [
        (None, "a", None),
        (None, None, 7),
        *[(1, None, 8), (2, None, None)] * 2,
    ]
    assert_same_rows(collect_rows(tables.read("table")), expected)


@pytest.mark.parametrize("copies", [0, 1, 5])
def test_load_and_merge_handle_nulls_duplicates_and_empty_input(
    spark, large_scale, tmp_path, copies
):
    exported_at = datetime(2024, 1, 1)
    initial_rows = [
        (None, 1, exported_at, "[]"),
        (1, 2, exported_at, '[{"page": "/a"}]'),
        (1, 3, None, None),
        (2, 4, exported_at, ""),
    ] * copies
    store = VisitStore(spark, str(tmp_path))
    store.load(frame(spark, initial_rows, RECORDS_SCHEMA))
    store.merge(frame(spark, [(1, 0, exported_at, None)] * 2, RECORDS_SCHEMA))
    expected = [(1, 0, "updated"), (2, 4, "kept")] if copies else [(1, 0, "inserted")]
    assert_same_rows(
        collect_rows(store.visits().select("visit_id", "record_id", "outcome")),
        expected,
    )
    assert store.hits().isEmpty()

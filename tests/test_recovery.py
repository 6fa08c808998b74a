"""Test that interrupted batch jobs can be rerun without data loss or duplicates."""

from contextlib import contextmanager

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tests.brute_force import visits as brute_force
from tests.support import assert_same_rows, frame, load_tables, parts, collect_rows
from visitloom.plans.dashboard_model import DIMENSIONS, DashboardModel
from visitloom.plans.deliveries import BatchExpansion
from visitloom.plans.visit_store import VisitStore
from visitloom.sinks.ranged_tables import RangePartitionedTables
from visitloom.sources.tables import read_table


@contextmanager
def stopped_before_writing(folder):
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer, path, **options):
        if path.endswith(f"/{folder}"):
            raise InterruptedError(path)
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        yield


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(
    spark, odd_dir, tmp_path
):
    def create_job():
        return BatchExpansion(read_table(spark, odd_dir, "visits"), str(tmp_path))

    create_job().run_next(1)
    first_batch_files = parts(tmp_path / "visits")
    with stopped_before_writing("finished"):
        create_job().run_next(1)
    assert len(parts(tmp_path / "visits")) > len(first_batch_files)
    assert [row[0] for row in collect_rows(create_job().totals())] == [1]

    create_job().run(deliveries_per_commit=1)
    all_files = parts(tmp_path)
    assert set(first_batch_files) <= set(all_files)
    assert all(
        len(parts(batch_dir)) == 1 for batch_dir in tmp_path.glob("visits/*/batch_id=*")
    )
    assert_same_rows(
        collect_rows(create_job().totals()),
        brute_force.expand_with_restart(load_tables(odd_dir)),
    )
    create_job().run()
    assert parts(tmp_path) == all_files


def test_interrupted_merge_leaves_store_unchanged_and_can_be_retried(
    spark, odd_dir, tmp_path
):
    tables = load_tables(odd_dir)
    reexports_df = read_table(spark, odd_dir, "visit_reexports")
    records = {
        (row["record_id"], "campaign" in row): row
        for row in tables.visits + tables.visit_reexports
    }

    def read_snapshot():
        columns = (
            "visit_id",
            "record_id",
            "exported_at",
            "visitor_id",
            "hits_count",
            "route",
            "outcome",
        )
        visits_df, hits_df = (
            spark.read.parquet(str(tmp_path / "store" / name))
            for name in ("visits", "hits")
        )
        return collect_rows(visits_df.select(*columns)) + collect_rows(
            hits_df.drop("range_start")
        )

    store = VisitStore(spark, str(tmp_path / "store"), range_rows=8)
    store.load(read_table(spark, odd_dir, "visits"))
    initial_snapshot = read_snapshot()
    with stopped_before_writing("_staging/visits"):
        store.merge(reexports_df)
    assert_same_rows(read_snapshot(), initial_snapshot)
    for table in ("store/visits", "store/hits", "store/quarantine"):
        with stopped_before_writing(table):
            store.merge(reexports_df)

    store.merge(reexports_df)
    expected_visits = list(brute_force.upsert_reexported_visits(tables))
    expected_hits = [
        (visit_id, name, value)
        for visit_id, record_id, *_, outcome in expected_visits
        for name, value in brute_force.flatten_row(
            records[record_id, outcome != "kept"]
        ).items()
        if name.startswith("hits_") and name != "hits_count"
    ]
    assert_same_rows(read_snapshot(), expected_visits + expected_hits)
    null_key_count = sum(
        row["visit_id"] is None for row in tables.visits + tables.visit_reexports
    )
    assert (
        spark.read.parquet(str(tmp_path / "store" / "quarantine")).count()
        == null_key_count
    )


def test_upsert_rewrites_splits_or_empties_only_affected_partitions(spark, tmp_path):
    def create_df(keys, label):
        return frame(spark, [(key, label) for key in keys], "id bigint, label string")

    def read_labels(name):
        return dict(
            collect_rows(spark.read.parquet(str(tmp_path / name)).drop("range_start"))
        )

    tables = RangePartitionedTables(
        spark, str(tmp_path), ["heads", "details"], "id", range_rows=10
    )
    tables.start_anew(create_df(range(40), "old"), create_df([0, 20], "old"))
    files_before = set(parts(tmp_path / "heads"))
    upsert_keys = [0, *range(100, 140)]
    tables.upsert(create_df(upsert_keys, "new"), create_df([139], "new"))

    assert read_labels("heads") == dict.fromkeys(range(40), "old") | dict.fromkeys(
        upsert_keys, "new"
    )
    assert read_labels("details") == {20: "old", 139: "new"}
    files_after = set(parts(tmp_path / "heads"))
    assert (len(files_before), len(files_before & files_after), len(files_after)) == (
        4,
        2,
        8,
    )


def test_dashboard_keys_are_stable_across_incremental_interrupted_and_retried_loads(
    spark, odd_dir, tmp_path
):
    visits_df = read_table(spark, odd_dir, "visits")
    model = DashboardModel(spark, str(tmp_path))

    def read_snapshot():
        return {
            name: collect_rows(spark.read.parquet(str(tmp_path / name)))
            for name in ("facts", *DIMENSIONS)
        }

    model.load(visits_df.filter("batch_id = 5"))
    initial = read_snapshot()
    with stopped_before_writing("source"):
        model.load(visits_df)
    model.load(visits_df)

    final = read_snapshot()
    assert (
        all(set(initial[name]) <= set(rows) for name, rows in final.items())
        and len(final["facts"]) == visits_df.count()
    )
    for rows in map(final.get, DIMENSIONS):
        assert (
            len(rows) == len({row[0] for row in rows}) == len({row[1:] for row in rows})
        )
    model.dimension("device").limit(1).write.parquet(
        str(tmp_path / "device"), mode="append"
    )
    with pytest.raises(ValueError, match="device dimension has 2 rows"):
        model.validate(model.facts())

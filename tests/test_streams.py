"""Test that streaming results match batch results regardless of input splits, ordering, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.readwriter import DataFrameWriter

from tests.catalog import BRUTE_FORCE, QUERIES
from tests.support import assert_same_rows, load_tables, collect_rows
from visitloom.sources.tables import VISITS_SCHEMA
from visitloom.streaming import jobs
from visitloom.streaming.arrivals import read_file_stream

INPUTS = {
    "stream_expand_visits": "visits",
    "stream_hourly_hits": "visits",
    "stream_new_columns": "visits",
    "stream_clean_rows": "flat_visits",
    "stream_latest_visits": "visit_reexports",
}


def write_stream_files(source_dir, table_name, target_dir, num_files):
    """Write the table's rows in random order to `num_files` files, yielding the directory after each write."""
    rows = pq.read_table(Path(source_dir, f"{table_name}.parquet"))
    shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
    stream_dir = Path(target_dir, f"{table_name}.parquet")
    stream_dir.mkdir(parents=True)
    for file_index in range(num_files):
        pq.write_table(
            rows.take(shuffled_indices[file_index::num_files]),
            stream_dir / f"delivery-{file_index}.parquet",
        )
        yield stream_dir


@pytest.mark.parametrize("name", INPUTS)
def test_restart_after_each_input_file(spark, odd_dir, tmp_path, name):
    query_args = (spark, str(tmp_path / "in"), str(tmp_path / "out"))
    for _ in write_stream_files(odd_dir, INPUTS[name], tmp_path / "in", 3):
        QUERIES[name](*query_args)
    result_df = QUERIES[name](*query_args)
    stored_df = spark.read.parquet(str(tmp_path / "out" / "table")).select(
        *result_df.columns
    )
    for df in (result_df, stored_df):
        assert_same_rows(collect_rows(df), BRUTE_FORCE[name](load_tables(odd_dir)))


def test_written_but_uncommitted_batch_is_counted_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    *_, stream_dir = write_stream_files(odd_dir, "visits", tmp_path / "in", 3)
    original_write = DataFrameWriter.parquet

    def write_and_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("stopped")

    def run_stream():
        return jobs.aggregate_hourly_hits(
            read_file_stream(spark, stream_dir, VISITS_SCHEMA, 1), str(tmp_path / "out")
        ).catch_up()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DataFrameWriter, "parquet", write_and_fail)
        run_stream()
    assert_same_rows(
        collect_rows(run_stream()),
        BRUTE_FORCE["stream_hourly_hits"](load_tables(odd_dir)),
    )


def test_reexports_with_null_visit_id_are_quarantined(spark, odd_dir, tmp_path):
    QUERIES["stream_latest_visits"](spark, odd_dir, str(tmp_path))
    expected = [
        tuple(row.values())
        for row in load_tables(odd_dir).visit_reexports
        if row["visit_id"] is None
    ]
    assert expected
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "quarantine" / "table"))),
        expected,
    )

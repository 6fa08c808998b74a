"""Tests that, with broadcast joins disabled, cleaning an expansion does not reshuffle rows after the header join."""

import pytest

from tests.support import assert_same_rows, frame, collect_rows, settings, stages_run
from visitloom.plans.end_to_end import clean_expansion, expand_and_clean
from visitloom.plans.expand_files import FILES_FOLDER, VISITS_FOLDER
from visitloom.sinks.tables import overwrite_table

VISITS_SCHEMA = "file_id bigint, line_no bigint, plain_count int, cells map<string,string>, route string"
LINES_SCHEMA = "file_id bigint, line_no bigint, line_bytes binary"
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_filled_values_does_not_shuffle_rows(spark, tmp_path):
    visits = [(1, n, 1, {"page": f" P{n} "}, "main") for n in range(1000)]
    overwrite_table(
        frame(spark, visits, VISITS_SCHEMA), str(tmp_path / VISITS_FOLDER), ["route"]
    )
    overwrite_table(
        frame(spark, [(1,)], "file_id bigint"), str(tmp_path / FILES_FOLDER)
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        cleaned = clean_expansion(spark, str(tmp_path), str(tmp_path / "cleaned"))
        with stages_run(spark) as stages:
            values = collect_rows(cleaned.filled_values())

    assert_same_rows(values, [(1, n, "page", f"P{n}") for n in range(1000)])
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100
    assert not spark.catalog.listTables(pattern="visitloom_*")


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_nulls_blanks_duplicates_and_header_only_files(spark, tmp_path, copies):
    # Synthetic lines, some deliberately malformed.
    records = [
        (1, 2, b" A ,7"),
        (1, 3, b","),
        (1, 4, None),
        (1, 5, b""),
        (1, None, b"B,8"),
        (None, 6, b"C,9"),
    ]
    lines_df = frame(
        spark, [(1, 1, b"kind,n"), (2, 1, b"kind"), *records * copies], LINES_SCHEMA
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        values = collect_rows(expand_and_clean(lines_df, str(tmp_path)).filled_values())

    assert_same_rows(values, [(1, 2, "kind", "a"), (1, 2, "n", "7")] * copies)

"""Tests that parsed CSV records do not depend on block boundaries."""

import random

import pytest

from tests import odd_rows
from tests.brute_force.files import ParsedCsvFile
from tests.brute_force.values import group_by
from tests.support import assert_same_rows, frame, collect_rows, settings
from visitloom.functions.csv_text import STANDARD
from visitloom.session import BLOCK_ROWS_SETTING
from visitloom.sources.csv_files import CsvFiles, is_loadable

# Synthetic files, including their headers, are random sequences of these fragments.
CSV_FRAGMENTS = [
    b"x",
    b"\xe9",
    b",",
    b",",
    b"\n",
    b"\n",
    b"\n",
    b"\r\n",
    b'"',
    b',"',
    b'",',
    b'""',
    odd_rows.BOM,
]


@pytest.mark.parametrize("block_rows", [1, 3, 1000])
def test_random_files_match_reference_parser(spark, block_rows):
    rng = random.Random(block_rows)
    contents = [
        b"".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(60))) for _ in range(1500)
    ]
    lines_df = frame(
        spark, odd_rows.to_shuffled_lines(rng, contents), odd_rows.LINES_SCHEMA
    )
    files = [
        ParsedCsvFile(*item, tolerant=False)
        for item in group_by(lines_df.collect(), lambda row: row.file_id).items()
    ]

    with settings(spark, {BLOCK_ROWS_SETTING: str(block_rows)}):
        csv_files = CsvFiles(lines_df, STANDARD)
        headers = collect_rows(csv_files.files.select("file_id", "encoding", "columns"))
        shapes = collect_rows(
            csv_files.records().select(
                "file_id", "line_no", "line_count", "shape", "field_count"
            )
        )
        fields = collect_rows(
            csv_files.records()
            .filter(is_loadable())
            .select("file_id", "line_no", "fields")
        )

    records = [(file, record) for file in files for record in file.records]
    assert_same_rows(
        headers, [(file.id, file.encoding, file.columns) for file in files]
    )
    assert_same_rows(
        shapes,
        [
            (f.id, r.line_no, r.line_count, r.shape, r.fields and len(r.fields))
            for f, r in records
        ],
    )
    assert_same_rows(
        fields, [(f.id, r.line_no, r.fields) for f, r in records if r.line_no in f.kept]
    )

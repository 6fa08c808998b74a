"""Verify job output files using Python's built-in CSV and JSON readers."""

import json
import statistics
from collections import Counter

import pytest

from tests.brute_force import files, flat, values, visits
from tests.catalog import QUERIES
from tests.support import (
    assert_same_rows,
    load_tables,
    read_csv_parts,
    read_text_parts,
    collect_rows,
)
from visitloom.plans.end_to_end import clean_expansion
from visitloom.sources.tables import read_table


@pytest.fixture
def tables(odd_dir):
    return load_tables(odd_dir)


@pytest.fixture
def run(spark, odd_dir, tmp_path, small_blocks):
    return lambda name, data_dir=odd_dir: QUERIES[name](spark, data_dir, str(tmp_path))


def documents(path):
    return [json.loads(line) for line in read_text_parts(path).split("\n") if line]


def filled(record):
    return {name: value for name, value in record.items() if value}


def cleaned_records(rows, all_text=False):
    cleaned = files.clean(rows, all_text)
    return [
        filled({name: cleaned.get((line_no, name)) for name in row})
        for line_no, row in rows.items()
    ]


def rejected_records(parsed_files):
    return [
        (f.id, r.line_no, r.shape, r.text)
        for f in parsed_files
        for r in f.records
        if r.line_no not in f.kept
    ]


def read_quarantined_records(spark, path):
    fragments = values.group_by(
        collect_rows(spark.read.parquet(str(path)).orderBy("text_from")),
        lambda row: row[:3],
    )
    return [
        (*key, "\n".join(row[3] for row in rows)) for key, rows in fragments.items()
    ]


def test_expand_preserves_file_encoding(spark, run, tables, tmp_path):
    sizes = dict(
        collect_rows(run("expand_export_files").select("file_id", "output_bytes"))
    )
    hit_counts = []
    for file in files.parse_export_files(tables):
        rows = file.expanded()
        hit_counts += [
            (file.id, n, i, int(rows[n].get("hits_count", 0)))
            for i, n in enumerate(rows, 1)
        ]
        routes = values.group_by(
            rows.values(),
            lambda row: "outlier" if int(row.get("hits_count", 0)) > 250 else "main",
        )
        for route, expected in routes.items():
            header, records = read_csv_parts(
                tmp_path / "csv" / f"route={route}" / f"file_id={file.id}",
                file.encoding,
            )
            assert sorted(header) == sorted(set().union(*expected))
            emoji = (
                "\\ud83d\\ude00" if file.encoding == "latin-1" else "\N{GRINNING FACE}"
            )
            expected = [
                {
                    k: v.replace("\N{GRINNING FACE}", emoji)
                    for k, v in filled(row).items()
                }
                for row in expected
            ]
            assert list(map(filled, records)) == expected
        assert sizes[file.id] == sum(
            p.stat().st_size
            for p in tmp_path.glob(f"csv/*/file_id={file.id}/part-*.csv")
        )

    assert_same_rows(
        read_quarantined_records(spark, tmp_path / "quarantine"),
        rejected_records(files.parse_export_files(tables)),
    )
    latin1_files = [
        file for file in files.parse_export_files(tables) if file.encoding == "latin-1"
    ]
    cells = [
        (f.id, n, *cell)
        for f in latin1_files
        for n, row in f.expanded().items()
        for cell in filled(row).items()
    ]
    escaped = [cell for cell in cells if max(cell[-1]) > "\xff"]
    assert escaped
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "escaped_cells"))), escaped
    )
    _, outliers = read_csv_parts(tmp_path / "hit_report" / "outliers")
    expected = sorted(
        (row for row in hit_counts if row[3] > 250), key=lambda row: (-row[3], row)
    )
    assert [tuple(map(int, record.values())) for record in outliers] == expected


def test_full_pipeline_and_reclean_write_same_records(spark, run, tables, tmp_path):
    run("expand_then_clean")
    clean_expansion(spark, str(tmp_path / "expanded"), str(tmp_path / "again"))
    for file in (file for file in files.parse_export_files(tables) if file.kept):
        main_rows = {
            n: row
            for n, row in file.expanded().items()
            if int(row.get("hits_count", 0)) <= 250
        }
        for folder in ("cleaned", "again"):
            _, records = read_csv_parts(
                tmp_path / folder / "csv" / f"file_id={file.id}"
            )
            assert list(map(filled, records)) == cleaned_records(main_rows)
    assert len(documents(tmp_path / "cleaned" / "report" / "json")) == len(
        files.parse_export_files(tables)
    )
    assert documents(tmp_path / "expanded" / "hit_report" / "figures")


def test_clean_applies_selected_method_per_file(spark, run, tables, tmp_path):
    methods = dict(collect_rows(run("clean_with_fallback").select("file_id", "method")))
    reports = {
        report["file_id"]: report for report in documents(tmp_path / "report" / "json")
    }
    for file in files.parse_wide_files(tables):
        report = reports[file.id]
        assert (report["summary"]["method"], report["summary"]["rows_processed"]) == (
            methods[file.id],
            len(file.kept),
        )
        assert report["columns"] == {
            "original": file.columns,
            "final": file.columns,
            "new": [],
            "removed": [],
        }
        assert [
            column["column_name"] for column in report["column_statistics"]
        ] == file.columns
        assert report["errors"]["count"] == sum(
            r.line_no not in file.kept or not r.is_utf8 for r in file.records
        )
        if file.columns:
            header, records = read_csv_parts(tmp_path / "csv" / f"file_id={file.id}")
            assert header == file.columns
            assert list(map(filled, records)) == cleaned_records(
                file.kept, methods[file.id] == "line_by_line"
            )
    assert_same_rows(
        read_quarantined_records(spark, tmp_path / "quarantine"),
        rejected_records(files.parse_wide_files(tables)),
    )
    assert len(documents(tmp_path / "errors")) == sum(
        report["errors"]["count"] for report in reports.values()
    )
    assert "more errors" in read_text_parts(tmp_path / "report" / "text")


def test_hit_report(run, tables, tmp_path, empty_dir):
    metrics = run("hits_report").first().asDict()
    assert documents(tmp_path / "figures") == [
        pytest.approx({name: round(x, 2) for name, x in metrics.items()})
    ]
    _, records = read_csv_parts(tmp_path / "outliers")
    outliers = [
        row[:3] for row in visits.number_and_route_visits(tables) if row[3] == "outlier"
    ]
    assert [tuple(map(int, record.values())) for record in records] == sorted(
        outliers, key=lambda row: -row[2]
    )
    assert "<svg" in (tmp_path / "report.html").read_text()

    run("hits_report", empty_dir)
    assert documents(tmp_path / "figures") == []
    assert "No visit has a hit count" in (tmp_path / "report.html").read_text()


def test_cleaned_table_and_daily_feed_are_written_as_csv(run, tables, tmp_path):
    run("clean_flat_visits")
    header, records = read_csv_parts(tmp_path / "csv")
    string_columns = flat.names(tables, "string")
    assert header == list(tables.columns["flat_visits"])
    assert_same_rows(
        [
            (int(record["row_id"]), *map(record.get, string_columns))
            for record in records
        ],
        [
            (row["row_id"], *(row[name] or "" for name in string_columns))
            for row in flat.cleaned(tables)
        ],
    )

    kpis_df = run("daily_kpis")
    header, records = read_csv_parts(tmp_path / "csv")
    assert header == kpis_df.columns and sum(
        int(record["record_count"]) for record in records
    ) == len(tables.visits)


def test_writes_table_report_and_text_summary(run, tables, tmp_path):
    run("cleaning_report_digest")
    (report,) = documents(tmp_path / "report" / "json")
    assert report["summary"]["input"].endswith("flat_visits.parquet")
    assert report["columns"]["final"] == list(tables.columns["flat_visits"])
    assert [
        column["column_name"] for column in report["column_statistics"]
    ] == flat.names(tables)
    fields = "column_name mean_value median_value std_value min_value max_value null_count zero_count".split()
    numeric_stats = [
        tuple(map(column.get, fields))
        for column in report["column_statistics"]
        if column["kind"] == "numeric"
    ]
    assert_same_rows(numeric_stats, flat.profile_numeric_columns(tables))
    text = read_text_parts(tmp_path / "report" / "text")
    assert (
        "hits_1_time (numeric)" in text
        and "hits_2_time (numeric)" not in text
        and "and 9 more columns" in text
    )


def test_repair_preserves_line_order(run, tables, tmp_path):
    run("repair_invalid_bytes")
    for file in files.parse_wide_files(tables):
        assert (
            read_text_parts(tmp_path / "text" / f"file_id={file.id}")
            == "\n".join(file.lines.values()) + "\n"
        )


def test_writes_quarantine_and_error_reports(spark, run, tables, tmp_path):
    run("json_parse_status")
    cells = [
        (row["record_id"], *cell)
        for row in tables.visits
        for cell in visits.nested(row).items()
    ]
    unparseable = [cell for cell in cells if visits.unreadable({cell[1]: cell[2]})]
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "quarantine"))), unparseable
    )

    error_counts = dict(
        collect_rows(run("first_errors_digest").select("file_id", "total_errors"))
    )
    assert (
        Counter(
            row[0] for row in collect_rows(spark.read.parquet(str(tmp_path / "errors")))
        )
        == error_counts
    )

    invalid_counts = Counter(
        row[1]
        for row in collect_rows(run("coerce_invalid_numbers"))
        if row[-1] == "invalid"
    )
    assert {
        doc["column_name"]: doc["invalid_count"]
        for doc in documents(tmp_path / "report")
    } == invalid_counts


def test_independently_cleaned_batches_share_output_and_report(run, tables, tmp_path):
    run("clean_flat_visits_per_batch")
    _, records = read_csv_parts(tmp_path / "csv")
    assert len(records) == len(tables.flat_visits)
    assert {record["hits_1_title"][:5] for record in records} == {"Title", "title"}

    expected = Counter()
    for batch in flat.split_by_batch(tables):
        expected.update(
            {(kind, name): count for kind, name, count in flat.cleaning_report(batch)}
        )
    (report,) = documents(tmp_path / "report" / "json")
    assert report["summary"]["input"].endswith("flat_visits.parquet")
    assert report["summary"]["rows_processed"] == expected.pop(("rows_processed", "*"))
    assert {
        (row["change_type"], row["column_name"]): row["cell_count"]
        for row in report["changes"]
    } == expected


def test_reconciliation_writes_differences_rejects_and_summary(
    spark, run, tables, tmp_path
):
    result = run("reconcile_wide_files").collect()
    summary = {
        doc["status"]: (doc["records"], doc["surplus_copies"])
        for doc in documents(tmp_path / "summary")
    }
    by_status = values.group_by(result, lambda row: row.status)
    assert summary == {
        key: (len(rows), sum(max(row.copies - 1, 0) for row in rows))
        for key, rows in by_status.items()
    }
    assert len(summary) == 6

    differences = spark.read.parquet(str(tmp_path / "differences")).collect()
    for value_col, count_col in (
        ("found_value", "wrong_values"),
        ("expected_value", "absent_values"),
    ):
        diff_counts = Counter(
            row.record_id for row in differences if row[value_col] is not None
        )
        assert diff_counts == {
            row.record_id: row[count_col] for row in result if row[count_col]
        }
    rejects = collect_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("raw_text", "reason")
    )
    assert sorted(rejects) == [
        (",5", "no_record_id"),
        ('7,"cut', "broken"),
        ("none,1", "no_record_id"),
    ]


def test_load_quarantines_rejected_records(spark, run, tables, tmp_path):
    run("load_export_records")
    assert_same_rows(
        read_quarantined_records(spark, tmp_path / "quarantine"),
        rejected_records(files.parse_export_files(tables)),
    )

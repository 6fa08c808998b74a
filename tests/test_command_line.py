"""End-to-end tests of the CLI against files on disk."""

import gzip

import pytest

from tests.support import parts, read_csv_parts, collect_rows
from visitloom.cli import main
from visitloom.storage import claim_output_folder

# Synthetic export file.
EXPORT = """visit_id,visit_date,channel,device,hits\r
1,1/2/2024,Caf\xe9  Ads,"{'os': 'A', 'isMobile': True}","[{""page"": ""/a\\\\b""}]"\r
2,NA,"two\r
lines",broken,"[{'page': '/a'}, {'page': '/b'}]"\r
""".encode("latin-1")


@pytest.fixture
def export(tmp_path):
    (tmp_path / "january.csv").write_bytes(EXPORT)
    return str(tmp_path / "january.csv")


def test_expand_then_clean_matches_run(spark, tmp_path, large_scale):
    # Synthetic export with 25 distinct cities. Any small subset of rows has few enough to look categorical.
    records = [
        f'{n},Cit\xe9{n % 25},"a\\b\n\nc","{{""two\\nlines"": {n}}}"' for n in range(40)
    ]
    (tmp_path / "export.csv").write_bytes(
        "\n".join(["visit_id,city,notes,device", *records]).encode("latin-1")
    )
    assert main(["run", str(tmp_path / "export.csv"), str(tmp_path / "both")]) == 0
    assert main(["expand", str(tmp_path / "export.csv"), str(tmp_path / "one")]) == 0
    assert (
        main(
            [
                "clean",
                str(tmp_path / "one" / "csv" / "route=main"),
                str(tmp_path / "two"),
            ]
        )
        == 0
    )

    part_files = parts(tmp_path / "one" / "csv")
    assert len(part_files) > 3 and all(
        part.match("file_id=export.csv/*.csv") for part in part_files
    )
    header, cleaned = read_csv_parts(tmp_path / "two" / "csv" / "file_id=export.csv")
    assert (header, cleaned) == read_csv_parts(tmp_path / "both" / "cleaned" / "csv")
    assert list(cleaned[5].values()) == ["5", "Cit\xe95", "a\\b c", "5"]


def test_expand_with_custom_hit_limit_and_index_base_then_reclean(
    spark, export, tmp_path, capsys
):
    assert (
        main(
            [
                "expand",
                export,
                str(tmp_path / "one"),
                "--hit-limit",
                "1",
                "--index-base",
                "0",
            ]
        )
        == 0
    )
    assert "latin-1" in capsys.readouterr().out
    _, (outlier,) = read_csv_parts(
        tmp_path / "one" / "csv" / "route=outlier" / "file_id=january.csv", "latin-1"
    )
    assert (outlier["channel"], outlier["hits_0_page"], outlier["hits_1_page"]) == (
        "two\nlines",
        "/a",
        "/b",
    )

    assert (
        main(
            [
                "reclean",
                str(tmp_path / "one"),
                str(tmp_path / "two"),
                "--date-format",
                "%m/%d/%Y",
            ]
        )
        == 0
    )
    _, (cleaned,) = read_csv_parts(tmp_path / "two" / "csv")
    assert list(cleaned.values()) == [
        "1",
        "2024-01-02 00:00:00",
        "caf\xe9 ads",
        "true",
        "a",
        "1",
        "/a\\b",
    ]


def test_run_and_clean(spark, export, tmp_path):
    assert main(["run", export, str(tmp_path / "both"), "--category-limit", "0"]) == 0
    header, records = read_csv_parts(tmp_path / "both" / "cleaned" / "csv")
    assert [record["channel"] for record in records] == ["Caf\xe9 Ads", "two lines"]

    clean_args = [
        "clean",
        str(tmp_path / "both" / "cleaned" / "csv"),
        str(tmp_path / "again"),
    ]
    assert (
        main(
            [
                *clean_args,
                "--dialect",
                "own",
                "--category-limit",
                "0",
                "--method",
                "standard",
            ]
        )
        == 0
    )
    assert read_csv_parts(tmp_path / "again" / "csv") == (header, records)


def test_load_with_custom_schema(spark, export, tmp_path):
    assert (
        main(
            [
                "load",
                export,
                str(tmp_path / "out"),
                "--schema",
                "visit_id double, absent boolean",
            ]
        )
        == 0
    )
    loaded = collect_rows(
        spark.read.parquet(str(tmp_path / "out" / "records")).orderBy("row_no")
    )
    assert loaded == [
        ("january.csv", 1, 2, 1.0, None),
        ("january.csv", 2, 3, 2.0, None),
    ]


def test_files_stored_as_lines_can_be_queried(spark, export, tmp_path, capsys):
    assert main(["lines", "export_lines", export, str(tmp_path / "data")]) == 0
    assert (
        main(
            [
                "query",
                "detect_file_encoding",
                str(tmp_path / "data"),
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert "latin-1" in capsys.readouterr().out


def test_query(spark, odd_dir, tmp_path):
    assert main(["query", "daily_kpis", odd_dir, str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        read_csv_parts(tmp_path / "csv")[1]
    )


@pytest.mark.parametrize("command", ["expand", "clean", "run", "reclean"])
def test_missing_input_reports_error_and_writes_nothing(
    spark, tmp_path, capsys, command
):
    assert main([command, str(tmp_path / "absent.csv"), str(tmp_path / "out")]) == 1
    assert (
        "Input does not exist" in capsys.readouterr().err
        and not (tmp_path / "out").exists()
    )


def test_rejects_input_inside_output_folder(spark, export, tmp_path, capsys):
    assert main(["expand", export, str(tmp_path)]) == 1
    assert "inside" in capsys.readouterr().err


def test_claimed_output_folder_and_subfolders_can_be_reused(spark, tmp_path):
    claim_output_folder(spark, str(tmp_path))
    (tmp_path / "cleaned" / "csv").mkdir(parents=True)
    claim_output_folder(spark, str(tmp_path))
    claim_output_folder(spark, str(tmp_path / "cleaned"))


def test_rejects_output_folder_with_unrelated_files(spark, export, tmp_path, capsys):
    existing_file = tmp_path / "out" / "csv" / "mine.csv"
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text("a\n")
    assert main(["expand", export, str(tmp_path / "out")]) == 1
    assert "no earlier run wrote" in capsys.readouterr().err and existing_file.exists()

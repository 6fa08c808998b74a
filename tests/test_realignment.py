"""Test that realignment maps shifted values to their original columns and leaves other rows unchanged."""

import csv
import io
import re
from collections import Counter

from tests.brute_force.files import parse_appended_files, parse_wide_files
from tests.brute_force.values import group_by, mean, tidy
from tests.brute_force.visits import source_values
from tests.support import create_lines_df, load_tables, read_csv_parts, collect_rows
from visitloom.functions.csv_text import TOLERANT
from visitloom.operators.realignment import realign
from visitloom.plans.repair_files import repair_alignment
from visitloom.queries.wide_files import realign_appended_chunks, realign_shifted_rows
from visitloom.sources.csv_files import CsvFiles


def to_csv_bytes(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [(value or "").replace("\\", "\\\\") for value in row] for row in rows
    )
    return buffer.getvalue().encode()


def test_recovers_column_names_for_held_out_rows(spark, shop_dir, tmp_path):
    contents, shifted, aligned = [], {}, {}
    for file_id, file in enumerate(parse_wide_files(load_tables(shop_dir))):
        rows = [file.columns]
        for line_no, row in enumerate(file.kept.values(), 2):
            non_null = {name: value for name, value in row.items() if value is not None}
            is_well_formed = row.get("hits_1_type") in ("PAGE", "EVENT") and row.get(
                "hits_1_isInteraction"
            )
            if is_well_formed and line_no % 8 == 0:
                shifted[file_id, line_no] = list(non_null)
            elif is_well_formed:
                aligned[file_id, line_no] = non_null
            rows.append((non_null if (file_id, line_no) in shifted else row).values())
        contents.append(to_csv_bytes(rows))

    result_pdf = repair_alignment(
        create_lines_df(spark, *contents), str(tmp_path)
    ).toPandas()
    cells_by_line = dict(list(result_pdf.groupby(["file_id", "line_no"])))
    assert {status for key in aligned for status in cells_by_line[key].status} == {
        "aligned"
    }
    outcomes = [
        (cell.column_name == name, cell.found_under == name, cell.certain)
        for key, names in shifted.items()
        for cell, name in zip(cells_by_line[key].itertuples(), names)
    ]
    assert mean([correct_before for _, correct_before, _ in outcomes]) < 0.6
    assert mean([correct_after for correct_after, _, _ in outcomes]) > 0.88
    assert (
        mean([correct_after for correct_after, _, certain in outcomes if certain])
        > 0.97
    )


def test_maps_appended_chunks_to_source_columns(spark, shop_dir, tmp_path):
    source_rows = {str(row["record_id"]): row for row in load_tables(shop_dir).visits}
    cells_by_line = group_by(
        realign_appended_chunks(spark, shop_dir, str(tmp_path)).collect(),
        lambda row: row[:2],
    )
    outcomes = []
    for file in parse_appended_files(load_tables(shop_dir)):
        for record in (
            record for record in file.records if record.shape in ("short", "long")
        ):
            expected = source_values(source_rows[record.fields[0]]).items()
            cells = [
                cell
                for cell in cells_by_line[file.id, record.line_no]
                if cell.cell_value
            ]
            outcomes += [
                ((cell.column_name, tidy(cell.cell_value)) in expected, cell.certain)
                for cell in cells
            ]
            outcomes += [(False, False)] * (0 if cells else len(expected))
    assert mean([is_correct for is_correct, _ in outcomes]) >= 0.95
    assert mean([is_correct for is_correct, certain in outcomes if certain]) >= 0.99


def test_realigns_very_wide_rows(spark, tmp_path):
    header = [f"device_key{n}" for n in range(600)]
    aligned = [[f"value {n} {'ab'[i % 2]}" for n in range(600)] for i in range(6)]
    shifted = [row[:0:-1] for row in aligned[:3]]
    repair_alignment(
        create_lines_df(spark, to_csv_bytes([header, *aligned, *shifted])),
        str(tmp_path),
    )
    _, records = read_csv_parts(tmp_path / "csv" / "file_id=0")
    assert [list(record.values()) for record in records] == aligned + [
        ["", *row[1:]] for row in aligned[:3]
    ]


def test_extends_header_with_missing_columns(spark, tmp_path):
    header = [
        "visit_id",
        "channel",
        "hits_count",
        "hits_1_type",
        "hits_1_page",
        "hits_2_type",
        "hits_2_page",
    ]
    aligned = [
        [str(10**10 + i), "Direct", "2", "PAGE", f"/p{i}", "EVENT", "/"]
        for i in range(40)
    ]
    shifted = [str(10**10 + 99), "3", "PAGE", "/a", "PAGE", "/b", "EVENT", "/c"]
    repair_alignment(
        create_lines_df(spark, to_csv_bytes([header, *aligned, shifted])), str(tmp_path)
    )
    columns, records = read_csv_parts(tmp_path / "csv" / "file_id=0")
    assert columns == [*header, "hits_3_type", "hits_3_page"]
    assert [list(record.values()) for record in records] == [
        *(row + ["", ""] for row in aligned),
        [shifted[0], "", *shifted[1:]],
    ]


def test_every_record_is_written_or_quarantined_without_data_loss(
    spark, data_dir, tmp_path
):
    result = collect_rows(realign_shifted_rows(spark, data_dir, str(tmp_path)))
    files = parse_wide_files(load_tables(data_dir))
    assert {row[:2] for row in result} == {
        (file.id, record.line_no) for file in files for record in file.records
    }
    quarantined = {
        row[:2]
        for row in collect_rows(spark.read.parquet(str(tmp_path / "quarantine")))
    }
    assert quarantined == {row[:2] for row in result if not row[2].endswith("aligned")}
    uncertain_rows = collect_rows(spark.read.parquet(str(tmp_path / "uncertain")))
    assert Counter(uncertain_rows) == Counter(
        row for row in result if row[2] == "realigned" and row[-1] is False
    )
    for file in (file for file in files if file.columns):
        _, records = read_csv_parts(tmp_path / "csv" / f"file_id={file.id}")
        assert len(records) == sum(
            (file.id, record.line_no) not in quarantined for record in file.records
        )
        written_cells = [
            cell for record in records for cell in record.items() if cell[1]
        ]
        uncertain_cells = [row[3:5] for row in uncertain_rows if row[0] == file.id]
        returned_cells = [
            row[3:5] for row in result if row[0] == file.id and row[4] is not None
        ]
        assert Counter(written_cells + uncertain_cells) == Counter(returned_cells)


def test_row_shuffles_exclude_header_and_layout_columns(spark, large_scale, capsys):
    realign(CsvFiles(create_lines_df(spark, b"a,b\n1,x\n2,y\nz"), TOLERANT)).explain(
        "formatted"
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    inputs_with_cells = [columns for columns in exchange_inputs if "cells#" in columns]
    assert inputs_with_cells and not any(
        re.search(r"\b(header|layout)#", columns) for columns in inputs_with_cells
    )

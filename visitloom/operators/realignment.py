"""Realign shifted values in wide rows with their correct column names.

A tool that appends each batch with its own schema, but writes only the first header, leaves values in the wrong
columns. The later headers are lost, so they are inferred: consecutive records with the same field count form a run,
Spark aggregates statistics for each column of the run, and one call to `layout_naming` infers all its column names.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_list,
    count,
    exists,
    explode,
    get,
    getbit,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    map_from_entries,
    map_keys,
    max_by,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitloom.concurrency import run_concurrently
from visitloom.functions.arrays import collect_sorted
from visitloom.functions.csv_text import non_missing_cells
from visitloom.functions.numbers import to_integer
from visitloom.functions.wide_names import field_name
from visitloom.learning import field_model, first_seen, layout_naming
from visitloom.learning.field_model import FieldModel
from visitloom.operators.cell_cleaning import header_columns
from visitloom.operators.lookup import Lookup
from visitloom.operators.ordering import with_row_numbers
from visitloom.sources.csv_files import CsvFiles, is_loadable
from visitloom.storage import checkpoint

# Serialize these modules with the task so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(first_seen)
cloudpickle.register_pickle_by_value(layout_naming)

ALIGNED = "aligned"
REALIGNED = "realigned"
UNRESOLVED = "unresolved"

_RUN_KEYS = ["file_id", "field_count", "run"]
_LAYOUT_SCHEMA = "layout array<struct<name:string,certain:boolean,odd_shapes:int>>"
_SKETCH_SIZE = 24

# Approximate number of distinct values per task when aggregating bonuses.
_VALUES_PER_TASK = 25_000


def realign(csv: CsvFiles) -> DataFrame:
    """Return one row per record with its `status` and either its `cells` or, if it cannot be loaded, its `text`.

    A record is examined if its field count differs from the header's or any value has an unexpected shape for its
    column. 'aligned' rows are unchanged. In 'realigned' rows, each cell has its inferred `column_name` and its original
    name in `found_under`. A cell is not `certain` if its shape is unexpected or another column fits about as well,
    e.g. when a product could belong to any of several hits. 'unresolved' rows match no layout. The remaining rows are
    'long' or 'broken'.
    """
    cells_with_features = field_model.add_cell_features(
        non_missing_cells(col("runs"))
    ).alias("cells")
    records = checkpoint(
        csv.records().select(
            "file_id",
            "block",
            "line_no",
            "shape",
            "field_count",
            "text",
            cells_with_features,
        )
    )
    model, runs = run_concurrently(
        records.sparkSession,
        lambda: field_model.fit_field_model(
            csv.with_file_facts(records.filter(col("shape") == "full"))
        ),
        lambda: checkpoint(_assign_run_ids(records)),
    )

    columns_df = header_columns(csv.files).withColumn(
        "field", field_name(col("column_name"))
    )
    header_entry = struct(
        col("column_name").alias("name"), lit(True).alias("certain"), "odd_shapes"
    )
    headers = columns_df.join(model.fields, "field", "left").groupBy("file_id")
    headers = Lookup(
        headers.agg(collect_sorted(header_entry, "ordinal").alias("header")),
        ["file_id"],
    )
    records = headers.join(
        records.join(runs, ["file_id", "line_no"], "left"), salt="block", how="left"
    )
    # Headers and layouts are far larger than a sparse row, so keep only the entries for the row's own cells.
    cells_with_header = transform(
        "cells",
        lambda cell: cell.withField("in_header", get("header", cell["ordinal"] - 1)),
    )
    records = records.withColumn("cells", cells_with_header).drop("header")
    is_suspect = (col("shape") != "full") | exists(
        "cells", lambda cell: _has_unexpected_shape(cell, cell["in_header"])
    )
    records = checkpoint(records.withColumn("run", when(is_suspect, col("run"))))

    layouts = Lookup(
        _infer_run_layouts(
            _summarize_runs(records.filter(isnotnull("run")), model), columns_df, model
        ),
        _RUN_KEYS,
    )
    return _apply_layouts(layouts.join(records, salt="block", how="left"))


def _assign_run_ids(records: DataFrame) -> DataFrame:
    """Assign run IDs using gaps and islands: the row number per file minus the row number per file and field count."""
    keys = records.filter(isnotnull("field_count")).select(
        "file_id", "field_count", "line_no"
    )
    file_positions = with_row_numbers(keys, "line_no", ["file_id"]).withColumnRenamed(
        "row_no", "place"
    )
    numbered_df = with_row_numbers(
        file_positions, "line_no", ["file_id", "field_count"], keys
    )
    return numbered_df.select(
        "file_id", "line_no", (col("place") - col("row_no")).alias("run")
    )


def _summarize_runs(suspect_records: DataFrame, model: FieldModel) -> DataFrame:
    """Build the input for `Layout`: one row per run and populated column, with a size independent of run length."""
    column_keys = [*_RUN_KEYS, "ordinal"]
    n = col("n")
    minhashes = [F.min(F.hash("line_no", lit(i))) for i in range(_SKETCH_SIZE)]
    value_stats = checkpoint(
        suspect_records.select(*_RUN_KEYS, "line_no", inline("cells"))
        .groupBy(*column_keys, "shape", "word")
        .agg(
            count("*").alias("n"),
            F.min("line_no").alias("first_line"),
            F.max(to_integer(regexp_replace("value", r"\.0\z", ""))).alias("number"),
            array(*minhashes).alias("sketch"),
        )
        .withColumn("weight", 1 + log(n))
    )
    column_stats = value_stats.groupBy(*column_keys).agg(
        F.min("first_line").alias("first_line"),
        F.max("number").alias("greatest"),
        max_by("number", struct(n, -col("first_line"))).alias("commonest"),
        field_model.sum_by_shape(col("weight")).alias("by_shape"),
    )
    # The join partitions by word. Aggregating before repartitioning would hold nearly all rows in memory and merge few.
    num_partitions = value_stats.count() // _VALUES_PER_TASK + 1
    bonuses = (
        value_stats.join(model.words, "word")
        .repartition(num_partitions, *column_keys)
        .groupBy(*column_keys, "field")
        .agg(F.sum(col("weight") * col("bonus")).alias("bonus"))
        .groupBy(*column_keys)
        .agg(map_from_entries(collect_list(struct("field", "bonus"))).alias("bonuses"))
    )
    cues = array_distinct(
        array(lit(None), when(col("word").isin(model.cues), col("word")))
    )
    merged_sketch = array(*[F.min(col("sketch")[i]) for i in range(_SKETCH_SIZE)])
    row_sketches = (
        value_stats.withColumn("cue", explode(cues))
        .groupBy(*column_keys, "cue")
        .agg(F.sum(n).alias("n"), merged_sketch.alias("sketch"))
        .groupBy(*column_keys)
        .agg(collect_list(struct("cue", "n", "sketch")).alias("rows"))
    )
    return checkpoint(
        column_stats.join(row_sketches, column_keys).join(bonuses, column_keys, "left")
    )


def _infer_run_layouts(
    run_stats: DataFrame, columns_df: DataFrame, model: FieldModel
) -> DataFrame:
    """Infer the `layout` of each run whose header is wrong: one entry per ordinal, or empty if no layout fits.

    Each run receives only the part of the model it needs: its header fields and the candidates suggested by its words.
    """
    header_fields = run_stats.select(*_RUN_KEYS).distinct().join(columns_df, "file_id")
    candidate_fields = run_stats.select(
        *_RUN_KEYS, explode(map_keys("bonuses")).alias("field")
    )
    header_entries = collect_list(
        when(isnotnull("ordinal"), struct("ordinal", "column_name"))
    ).alias("in_header")
    run_fields = (
        header_fields.unionByName(candidate_fields, allowMissingColumns=True)
        .groupBy(*_RUN_KEYS, "field")
        .agg(header_entries)
    )
    run_fields = checkpoint(run_fields.join(model.fields, "field", "left"))
    schema = StructType(
        [*run_stats.select(*_RUN_KEYS).schema, *StructType.fromDDL(_LAYOUT_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    run_keys = list(_RUN_KEYS)

    def infer_layout(stats_table: pa.Table, fields_table: pa.Table) -> pa.Table:
        column_stats = stats_table.sort_by("ordinal").to_pylist()
        fields = fields_table.sort_by("field").to_pylist()
        for column in column_stats:
            column["rows"] = {
                row_set["cue"]: (row_set["n"], row_set["sketch"])
                for row_set in column["rows"]
            }
        header = [
            name
            for _, name in sorted(
                tuple(entry.values())
                for field in fields
                for entry in field["in_header"]
            )
        ]
        known_fields = [field for field in fields if field["uses"]]
        inferred_names = layout_naming.infer_column_names(
            first_seen.Layout(column_stats, known_fields),
            header,
            column_stats[0]["field_count"],
        )
        if inferred_names is None:
            return arrow_schema.empty_table()
        unexpected_shapes = {
            field["field"]: field["odd_shapes"] for field in known_fields
        }
        layout = [None] * (column_stats[-1]["ordinal"] if inferred_names else 0)
        for column, (column_name, is_certain) in zip(column_stats, inferred_names):
            layout[column["ordinal"] - 1] = (
                column_name,
                is_certain,
                unexpected_shapes.get(layout_naming.to_field_name(column_name)),
            )
        return pa.Table.from_pylist(
            [{key: column_stats[0][key] for key in run_keys} | {"layout": layout}],
            arrow_schema,
        )

    # Both sides share lineage, so re-alias one side's columns to avoid ambiguous references.
    return (
        run_stats.groupBy(*_RUN_KEYS)
        .cogroup(run_fields.toDF(*run_fields.columns).groupBy(*_RUN_KEYS))
        .applyInArrow(infer_layout, schema)
    )


def _apply_layouts(records: DataFrame) -> DataFrame:
    """Apply inferred layouts. Rows with too many mismatches are unresolved: their field count matched by chance."""

    def get_layout_entry(cell: Column) -> Column:
        return when(isnull("layout"), cell["in_header"]).otherwise(
            get("layout", cell["ordinal"] - 1)
        )

    def realign_cell(cell: Column) -> Column:
        entry = get_layout_entry(cell)
        return struct(
            cell["ordinal"].alias("ordinal"),
            entry["name"].alias("column_name"),
            cell["value"].alias("value"),
            cell["in_header"]["name"].alias("found_under"),
            (entry["certain"] & ~_has_unexpected_shape(cell, entry)).alias("certain"),
        )

    mismatch_count = array_size(
        F.filter(
            "cells", lambda cell: _has_unexpected_shape(cell, get_layout_entry(cell))
        )
    )
    mismatch_threshold = greatest(
        lit(layout_naming.DAMAGED_THRESHOLD), array_size("cells") / 5
    )
    status = (
        when(
            (array_size("layout") == 0) | (mismatch_count >= mismatch_threshold),
            UNRESOLVED,
        )
        .when(isnotnull("layout"), REALIGNED)
        .when(is_loadable(), ALIGNED)
        .otherwise(col("shape"))
    )
    is_resolved = col("status").isin(ALIGNED, REALIGNED)
    return records.withColumn("status", status).select(
        "file_id",
        "block",
        "line_no",
        "status",
        when(is_resolved, transform("cells", realign_cell)).alias("cells"),
        when(~is_resolved, col("text")).alias("text"),
    )


def _has_unexpected_shape(cell: Column, entry: Column) -> Column:
    return getbit(entry["odd_shapes"], cell["shape"]).eqNullSafe(1)

"""Read many CSV files, each with its own header and encoding, in a single Spark plan.

The unit of work is a block of consecutive lines rather than a file, so one huge file parallelizes just as well as
a million small ones.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from visitloom.concurrency import ensure_parallelism
from visitloom.functions.binding import evaluate_once
from visitloom.functions.csv_text import (
    Dialect,
    all_fields,
    count_fields,
    split_records,
)
from visitloom.functions.encoding import LATIN_1, content, decode, is_utf8
from visitloom.operators.lookup import Lookup
from visitloom.operators.ordering import with_block
from visitloom.session import max_record_bytes
from visitloom.sources import multi_line
from visitloom.sources.csv_layout import (
    describe_blocks,
    describe_files,
    is_blank,
    raise_too_large_error,
)
from visitloom.sources.multi_line import RECORD_KEY
from visitloom.storage import checkpoint

_FILE_METADATA_COLUMNS = ["encoding", "columns", "width"]
_RECORD_COLUMNS = [
    "file_id",
    "block",
    "line_no",
    "line_count",
    "text",
    "decodes",
    *_FILE_METADATA_COLUMNS,
]


class CsvFiles:
    """Parses CSV headers and data records from a DataFrame of lines.

    `files` has one row per file: `encoding`, `all_utf8`, `header_names`, `columns`, `width` and `header_broken`.
    """

    def __init__(self, lines: DataFrame, dialect: Dialect) -> None:
        self._dialect = dialect
        self._lines = with_block(
            lines.select("file_id", "line_no", "line_bytes"), "line_no"
        )
        self._blocks = checkpoint(describe_blocks(self._lines, dialect))
        self._files = Lookup(
            describe_files(self._lines, self._blocks, dialect), ["file_id"]
        )
        self.files = self._files.frame

    def records(self) -> DataFrame:
        """Return one row per data record, with its file's `encoding`, `columns` and `width`.

        `line_no` and `block` locate the record's first line and `line_count` is its number of lines. `text` is the
        decoded record and `decodes` is true if its bytes are valid in the encoding. `shape` is 'short', 'full' or
        'long' depending on how `field_count` compares to the header, or 'broken' if the record is malformed.
        Well-formed records have their unquoted values in `fields`, and in `runs` as returned by `split_record`.

        A rejected record that spans more than two blocks is never reassembled: `text` holds only the lines in its
        first block, and `quarantine` returns all of them. A loadable one is reassembled, and raises an error if it
        exceeds `max_record_bytes`.
        """
        return self._records(self._rejected_runaways)

    def shapes(self) -> DataFrame:
        """Return each record's location, counts and `shape`, without reassembling runaway records."""
        return self._records(self._runaways).select(
            "file_id", "line_no", "line_count", "field_count", "shape"
        )

    def _records(self, runaway_lookup: Lookup | None) -> DataFrame:
        lines = self._data_lines
        single_line = lines.filter(
            isnull("record_start") & ~is_blank(col("line_bytes"))
        ).select(*_RECORD_COLUMNS)
        if not self._dialect.multi_line:
            return _with_shape(self._split(single_line))

        fragments = self._pieces
        to_assemble = (
            fragments
            if runaway_lookup is None
            else runaway_lookup.join(fragments, salt="block", how="anti")
        )
        assembled = with_block(
            multi_line.concat_lines(to_assemble, RECORD_KEY, _FILE_METADATA_COLUMNS),
            "line_no",
        )
        records = self._split(
            single_line.unionByName(assembled.select(*_RECORD_COLUMNS))
        )
        if runaway_lookup is not None:
            first_fragments = fragments.filter(
                col("line_no") == col("record_start")
            ).drop("line_count")
            first_fragments = runaway_lookup.join(first_fragments, salt=None).select(
                *_RECORD_COLUMNS, "field_count"
            )
            records = records.unionByName(first_fragments, allowMissingColumns=True)
        return _with_shape(records)

    def with_file_facts(self, df: DataFrame) -> DataFrame:
        """Join the file metadata in `files` to `df`, which must have `file_id` and `block`."""
        return self._files.join(df, salt="block")

    def quarantine(self, records: DataFrame) -> DataFrame:
        """Return the 'broken' and 'long' records as `file_id`, `line_no`, `reason`, `raw_text` and `text_from`.

        `text_from` is the line at which `raw_text` starts. It differs from `line_no` only for a record that spans
        more than two blocks, which has one row per block.
        """
        rejected = records.filter(~is_loadable()).select(
            "file_id",
            "line_no",
            col("shape").alias("reason"),
            col("text").alias("raw_text"),
            col("line_no").alias("text_from"),
        )
        if self._rejected_runaways is None:
            return rejected
        later_fragments = self._pieces.filter(col("line_no") > col("record_start"))
        rejected_fragments = self._rejected_runaways.join(later_fragments, salt="block")
        return rejected.union(
            _with_shape(rejected_fragments).select(
                *RECORD_KEY, "shape", "text", "line_no"
            )
        )

    @cached_property
    def _data_lines(self) -> DataFrame:
        if self._dialect.multi_line:
            lines = multi_line.with_record_start(self._lines, self._blocks)
        else:
            lines = self._lines.withColumn("record_start", lit(None).cast("bigint"))
        line = col("line_bytes")
        text = decode(
            content(line, lit(False), self._dialect.allows_crlf), col("encoding")
        )
        is_decodable = (col("encoding") == LATIN_1) | is_utf8(line)
        return (
            self.with_file_facts(lines)
            .filter(col("line_no") > col("header_end"))
            .withColumns(
                {
                    "text": text,
                    "decodes": is_decodable,
                    "line_count": lit(1).cast("bigint"),
                }
            )
        )

    @cached_property
    def _pieces(self) -> DataFrame:
        """Text fragments of multi-line records, one per record and block."""
        record_lines = self._data_lines.filter(isnotnull("record_start"))
        return multi_line.concat_lines(
            record_lines, [*RECORD_KEY, "block"], _FILE_METADATA_COLUMNS
        )

    @cached_property
    def _runaways(self) -> Lookup | None:
        """Field, line and byte counts of records that span more than two blocks, or None if there are none."""
        starts = multi_line.find_runaway_record_starts(self._blocks)
        if not self._dialect.multi_line or starts.isEmpty():
            return None
        fragments = Lookup(starts.distinct(), RECORD_KEY).join(
            self._pieces, salt="block"
        )
        return Lookup(multi_line.count_fields_in_pieces(fragments), RECORD_KEY)

    @cached_property
    def _rejected_runaways(self) -> Lookup | None:
        """The subset of `_runaways` whose shape is 'long' or 'broken'."""
        if self._runaways is None:
            return None
        counts = self._runaways.frame
        classified = _with_shape(
            counts.join(self.files.select("file_id", "width"), "file_id")
        )
        within_limit = col("bytes") <= max_record_bytes(counts.sparkSession)
        is_rejected = (
            when(~is_loadable(), True)
            .when(within_limit, False)
            .otherwise(raise_too_large_error("record", "record_start"))
        )
        return Lookup(
            classified.filter(is_rejected).select(*counts.columns), RECORD_KEY
        )

    def _split(self, records: DataFrame) -> DataFrame:
        parsed = records.withColumn(
            "runs", evaluate_once(split_records(col("text"), self._dialect))
        )
        runs = col("runs")
        return parsed.withColumns(
            {
                "fields": all_fields(runs),
                "field_count": count_fields(runs).cast("bigint"),
            }
        )


def is_loadable() -> Column:
    """Return whether a record can be loaded. 'short' records are padded; 'long' and 'broken' ones are rejected."""
    return col("shape").isin("short", "full")


def stage_records(records: DataFrame) -> DataFrame:
    """Checkpoint records for reuse, keeping `fields` only for loadable records and `text` only for rejected ones."""
    pruned_columns = {
        "fields": when(is_loadable(), col("fields")),
        "text": when(~is_loadable(), col("text")),
    }
    return ensure_parallelism(
        checkpoint(records.withColumns(pruned_columns).drop("runs"))
    )


def _with_shape(records: DataFrame) -> DataFrame:
    count = col("field_count")
    width = col("width")
    shape = (
        when(count < width, "short")
        .when(count == width, "full")
        .when(count > width, "long")
    )
    return records.withColumn("shape", shape.otherwise("broken"))

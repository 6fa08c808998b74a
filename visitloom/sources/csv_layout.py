"""First pass over CSV lines: collect the file and block metadata needed to parse each block independently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_remove,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    format_string,
    isnull,
    least,
    length,
    lit,
    raise_error,
    sort_array,
    split,
    when,
)

from visitloom.functions.arrays import collect_sorted
from visitloom.functions.binding import let
from visitloom.functions.csv_text import (
    Dialect,
    all_fields,
    distinct_names,
    split_record,
)
from visitloom.functions.encoding import (
    BYTE_ORDER_MARK,
    LATIN_1,
    UTF_8,
    content,
    decode,
    is_utf8,
    count_occurrences,
)
from visitloom.session import RECORD_BYTES_SETTING, max_record_bytes


def is_blank(line: Column) -> Column:
    """Return whether the line is empty apart from its line ending."""
    return line.isin(b"", b"\r")


def has_odd_quotes(line: Column) -> Column:
    """Return whether the line has an odd number of quotes, and so opens or closes a multi-line record."""
    # Checking for a quote first is much cheaper than counting quotes on every line.
    return line.cast("string").contains('"') & (count_occurrences(line, '"') % 2 == 1)


def raise_too_large_error(kind: str, line_no_col: str) -> Column:
    """Return an expression that fails the job, reporting the file and start line of an oversized header or record."""
    message = f"The {kind} at line %s of file %s exceeds {RECORD_BYTES_SETTING}. Is a quote left open there?"
    return raise_error(format_string(message, line_no_col, "file_id"))


def describe_blocks(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Return one row per block of lines, with the following file and block metadata.

    `all_utf8`, `encoding`: whether all lines of the file are valid UTF-8, and the encoding used to decode them.
    `file_start`, `header_start`, `header_end`: the file's first line and the line range of its header.
    `block_start`, `previous_block_start`: the first line of this block and of the previous one.
    `open_since`: the first line of a record that is still open when the block starts, otherwise null.
    `odd`: the lines of this block that open or close a multi-line record.

    The job fails if the blocks fully contained in a header total more than `max_record_bytes`.
    """
    by_file = Window.partitionBy("file_id")
    max_bytes = max_record_bytes(lines.sparkSession)
    preceding = by_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def min_excluding(array_col: str, excluded_col: str) -> Column:
        return array_min(array_remove(array_col, col(excluded_col)))

    # A line containing only a byte-order mark (BOM) counts as blank at the start of a file and as text elsewhere.
    first_record = F.min(
        least("first_filled", min_excluding("first_marks", "file_start"))
    ).over(by_file)
    closing_line = F.min(min_excluding("first_odd", "header_start")).over(by_file)
    is_multi_line_header = F.min(array_min("first_odd")).over(by_file) == col(
        "header_start"
    )
    is_latin_1 = lit(dialect.detects_encoding) & ~col("all_utf8")
    header_end = when(
        is_multi_line_header, coalesce(closing_line, F.max("block_end").over(by_file))
    )
    is_in_header = (col("block_start") >= col("header_start")) & (
        col("block_end") <= col("header_end")
    )
    header_fits = (
        F.sum(when(is_in_header, col("bytes")).otherwise(0)).over(by_file) <= max_bytes
    )
    return (
        _scan_blocks(lines, dialect)
        .withColumns(
            {
                "file_start": F.min("block_start").over(by_file),
                "all_utf8": bool_and("all_utf8").over(by_file),
                "previous_block_start": F.max("block_start").over(preceding),
                "open_since": when(
                    F.sum("odd_lines").over(preceding) % 2 == 1,
                    F.max("last_odd").over(preceding),
                ),
            }
        )
        .withColumn("header_start", coalesce(first_record, "file_start"))
        .withColumn("header_end", header_end.otherwise(col("header_start")))
        .select(
            "file_id",
            "block",
            "block_start",
            "block_end",
            "previous_block_start",
            "open_since",
            "odd",
            "all_utf8",
            when(is_latin_1, LATIN_1).otherwise(UTF_8).alias("encoding"),
            "file_start",
            "header_start",
            when(header_fits, col("header_end"))
            .otherwise(raise_too_large_error("header", "header_start"))
            .alias("header_end"),
        )
    )


def describe_files(lines: DataFrame, blocks: DataFrame, dialect: Dialect) -> DataFrame:
    """Return one row per file with its raw `header_names`, unique `columns`, `width` and `header_broken`.

    A malformed header is split on every comma. A file with only blank lines has no columns.
    """
    line_no, text = col("line_no"), col("text")
    last_header_line = blocks.agg(F.max("header_end")).scalar()
    line = content(col("line_bytes"), line_no == col("file_start"), dialect.allows_crlf)
    line_text = decode(line, col("encoding"))
    header_names = when(text == "", array()).otherwise(
        coalesce("fields", split(text, ","))
    )
    return (
        lines.filter(line_no <= last_header_line)
        .join(
            blocks.filter(col("block_start") <= col("header_end")), ["file_id", "block"]
        )
        .filter(line_no.between(col("header_start"), col("header_end")))
        .groupBy("file_id", "encoding", "all_utf8", "header_end")
        .agg(array_join(collect_sorted(line_text, "line_no"), "\n").alias("text"))
        .withColumn("fields", let(split_record(text, dialect), all_fields))
        .withColumns({"header_names": header_names, "header_broken": isnull("fields")})
        .withColumns(
            {
                "columns": distinct_names(col("header_names")),
                "width": array_size("header_names"),
            }
        )
        .drop("text", "fields")
    )


def _scan_blocks(lines: DataFrame, dialect: Dialect) -> DataFrame:
    line = col("line_bytes")
    line_no = col("line_no")
    is_bom_only = line.isin(BYTE_ORDER_MARK, BYTE_ORDER_MARK + b"\r")
    line_stats = lines.select(
        "file_id",
        "block",
        "line_no",
        length(line).alias("bytes"),
        is_utf8(line).alias("is_utf8"),
        when(~is_blank(line) & ~is_bom_only, line_no).alias("filled"),
        when(is_bom_only, line_no).alias("mark"),
        when(lit(dialect.multi_line) & has_odd_quotes(line), line_no).alias("odd"),
    )

    def collect_two_smallest(col_name: str) -> Column:
        return F.slice(sort_array(collect_list(col_name)), 1, 2)

    return line_stats.groupBy("file_id", "block").agg(
        F.min("line_no").alias("block_start"),
        F.max("line_no").alias("block_end"),
        F.sum("bytes").alias("bytes"),
        bool_and("is_utf8").alias("all_utf8"),
        F.min("filled").alias("first_filled"),
        collect_two_smallest("mark").alias("first_marks"),
        collect_two_smallest("odd").alias("first_odd"),
        sort_array(collect_list("odd")).alias("odd"),
        F.max("odd").alias("last_odd"),
        count("odd").alias("odd_lines"),
    )

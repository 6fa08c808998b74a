"""Vectorized serialization and parsing of standard CSV using Arrow batches.

Spark interprets a lambda once per array element, which for wide records costs far more than the data transfer.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NEEDS_QUOTES = r'[",\r\n]|\A(?: |\xef\xbb\xbf)'
_VALID_QUOTED_FIELD = r'\A"(?:[^"]|"")*"\z'

# Limit the number of records processed at once to keep temporary arrays small.
_SLICE_ROWS = 512


def render_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace `cells` with CSV `text` up to the last populated cell and a count of trailing `empty_fields`.

    `cells` holds sparse cells or a map keyed by column name. The most recent non-null `names` defines the header.
    """
    names = None
    for batch in batches:
        header_indices = pc.indices_nonzero(batch["names"].is_valid()).to_pylist()
        for start, end in pairwise(
            sorted({*header_indices, *range(0, len(batch), _SLICE_ROWS), len(batch)})
        ):
            rows = batch[start:end]
            if rows["names"][0].is_valid:
                names = rows["names"][0].values
            text, field_counts = _render_leading_fields(rows["cells"], names)
            rendered = rows.drop_columns(["names", "cells"]).append_column("text", text)
            yield rendered.append_column(
                "empty_fields", pa.array(len(names) - field_counts, pa.int32())
            )


def split_well_quoted(texts: pa.Array) -> pa.Array:
    """Vectorized `csv_text.split_record`. Return null for records with a quote outside a properly quoted field."""
    starts = range(0, max(len(texts), 1), _SLICE_ROWS)
    return pa.concat_arrays(
        [_split_into_runs(texts[start : start + _SLICE_ROWS]) for start in starts]
    )


def _render_leading_fields(
    cells: pa.ListArray, names: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return each row's CSV text up to its last populated cell, and the number of fields in that text."""
    offsets = cells.offsets.to_numpy()
    keys, values = cells.values[offsets[0] : offsets[-1]].flatten()
    positions = (
        pc.add(pc.index_in(keys, names), 1) if pa.types.is_map(cells.type) else keys
    )
    row_ids = np.repeat(np.arange(len(cells)), np.diff(offsets))
    ordinals = positions.fill_null(0).to_numpy()
    order = pc.indices_nonzero(
        pc.and_(positions.is_valid(), values.is_valid())
    ).to_numpy()
    order = order[
        np.argsort(row_ids[order] * len(names) + ordinals[order], kind="stable")
    ]
    row_ids = row_ids[order]
    ordinals = ordinals[order]
    values = values.cast(pa.binary()).take(order)

    comma_counts = ordinals - np.where(
        np.diff(row_ids, prepend=-1) > 0, 1, np.roll(ordinals, 1)
    )
    quote = pc.if_else(pc.match_substring_regex(values, _NEEDS_QUOTES), b'"', b"")
    escaped = pc.replace_substring(values, '"', '""')
    fields = pc.binary_join_element_wise(
        pc.binary_repeat(b",", comma_counts), quote, escaped, quote, b""
    )
    fields_by_row = pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(len(cells) + 1)), fields
    )
    return (
        pc.binary_join(fields_by_row, b""),
        np.bincount(row_ids, comma_counts, len(cells)).astype(int) + 1,
    )


def _split_into_runs(texts: pa.Array) -> pa.Array:
    padded = pc.binary_join_element_wise(
        b"", texts.cast(pa.binary()).fill_null(b""), b"", b","
    )
    _, offset_buffer, data_buffer = padded.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])

    # A field boundary is a comma/non-comma transition preceded by an even number of quotes in the same record.
    boundaries = np.flatnonzero(np.diff(data == ord(","))) + 1
    quotes = np.flatnonzero(data == ord('"'))
    row_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries, offsets))
    )
    quotes_before = np.searchsorted(quotes, offsets)
    null_mask = (np.diff(quotes_before) % 2 == 1) | texts.is_null().to_numpy(
        zero_copy_only=False
    )
    boundaries = boundaries[
        ((np.searchsorted(quotes, boundaries) - quotes_before[row_ids]) % 2 == 0)
        & ~null_mask[row_ids]
    ]

    # Add an empty sentinel field at the end of each record. Segments then alternate between comma runs and fields.
    boundaries = np.sort(
        np.r_[0, boundaries, np.repeat(offsets[1:], 2)], kind="stable"
    ).astype(np.int32)
    segments = pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, [None, pa.py_buffer(boundaries), data_buffer]
    )
    starts = boundaries[1::2]
    fields = segments.take(np.arange(1, len(segments), 2))

    has_quote = pc.match_substring(fields, '"')
    quoted = fields.filter(has_quote)
    invalid_starts = (
        pa.array(starts)
        .filter(has_quote)
        .filter(pc.invert(pc.match_substring_regex(quoted, _VALID_QUOTED_FIELD)))
    )
    null_mask[np.searchsorted(offsets, invalid_starts.to_numpy()) - 1] = True
    fields = pc.replace_with_mask(
        fields,
        has_quote,
        pc.replace_substring(pc.binary_slice(quoted, 1, -1), '""', '"'),
    )
    runs = pa.StructArray.from_arrays(
        [starts - boundaries[:-1:2] - 1, fields.view(pa.string())], ["empty", "field"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets, "right"), runs, mask=pa.array(null_mask)
    )

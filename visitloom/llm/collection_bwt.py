"""Sort all suffixes of a collection of short strings column by column (Bauer, Cox, Rosone and Sciortino, 2012).

Each iteration inserts one more suffix of every string, from right to left. It streams the partial Burrows-Wheeler
transform (BWT) and longest common prefix (LCP) array into a new file, one block at a time. The same pass computes the
insert positions of the next suffixes and the LCP values that they change.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow import fs

from visitloom.llm.arrays import lengths_to_offsets

# Sentinel byte that precedes each string and never occurs in UTF-8. As an LCP value, it means "not yet bounded".
_START = _UNLIMITED = 255
MAX_STRING_LENGTH = 254


@contextmanager
def scratch_files(shared_uri: str) -> Iterator[fs.FileSystem]:
    """Create a scratch directory under `shared_uri` that is private to this task attempt, and delete it on exit.

    Tasks access it through Arrow, which supports mounted directories, HDFS and the common object stores.
    """
    filesystem, root = fs.FileSystem.from_uri(shared_uri.replace("s3a://", "s3://", 1))
    scratch_dir = f"{root.rstrip('/')}/transform-{uuid.uuid4().hex}"
    filesystem.create_dir(scratch_dir)
    try:
        yield fs.SubTreeFileSystem(scratch_dir, filesystem)
    finally:
        filesystem.delete_dir(scratch_dir)


def sort_suffixes(
    data: np.ndarray,
    lengths: np.ndarray,
    filesystem: fs.FileSystem,
    block_size: int = 1 << 17,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array (offsets into `data`) and the LCP array (bytes shared with the previous suffix).

    `data` holds the concatenated strings, each 1 to `MAX_STRING_LENGTH` bytes long. Equal suffixes keep the order
    of their strings.
    """
    ends = np.cumsum(lengths)
    num_strings = len(lengths)
    entries = _build_bwt(data, lengths, filesystem, block_size)
    lf_mapping = np.empty(len(entries), np.int64)
    lf_mapping[np.argsort(entries.astype(np.uint8), kind="stable")] = (
        num_strings + np.arange(len(entries))
    )

    starts = np.empty(len(entries), np.int64)
    string_ids = np.arange(num_strings)
    positions = np.arange(num_strings)
    for length in range(1, lengths.max() + 1):
        is_active = lengths[string_ids] >= length
        string_ids = string_ids[is_active]
        positions = lf_mapping[positions[is_active]]
        starts[positions] = ends[string_ids] - length
    return starts[num_strings:], entries[num_strings:] >> 8


def _build_bwt(
    data: np.ndarray, lengths: np.ndarray, filesystem: fs.FileSystem, block_size: int
) -> np.ndarray:
    """Return one entry per suffix in sorted order, empty suffixes first, encoded as preceding byte + 256 * LCP."""
    ends = np.cumsum(lengths)
    num_strings = len(lengths)
    string_ids = insert_positions = lcp_positions = np.arange(num_strings)
    lcps = np.zeros(num_strings, np.uint8)
    symbol_counts = np.zeros(256, np.int64)
    num_entries = 0
    filesystem.open_output_stream("0").close()

    for column in range(1, lengths.max() + 2):
        symbols = np.where(
            lengths[string_ids] >= column,
            data[ends[string_ids] - column],
            np.uint8(_START),
        )
        symbol_counts += np.bincount(symbols, minlength=256)
        num_entries += len(string_ids)
        scanner = _BwtScanner(num_strings + lengths_to_offsets(symbol_counts)[:-1])
        with filesystem.open_input_stream(
            str(column - 1)
        ) as src, filesystem.open_output_stream(str(column)) as dst:
            for start in range(0, num_entries, block_size):
                inserted = slice(
                    *np.searchsorted(insert_positions, [start, start + block_size])
                )
                updated = slice(
                    *np.searchsorted(lcp_positions, [start, start + block_size])
                )
                is_old = np.ones(min(block_size, num_entries - start), bool)
                is_old[insert_positions[inserted] - start] = False
                entries = np.empty(len(is_old), "<u2")
                entries[is_old] = np.frombuffer(
                    src.read(2 * (len(is_old) - len(symbols[inserted]))), "<u2"
                )
                entries[insert_positions[inserted] - start] = symbols[inserted]
                entries.view(np.uint8)[1::2][lcp_positions[updated] - start] = lcps[
                    updated
                ]
                dst.write(entries)
                scanner.feed(
                    entries.astype(np.uint8), (entries >> 8).astype(np.uint8), ~is_old
                )
        filesystem.delete_file(str(column - 1))
        insert_positions, lcp_positions, lcps = scanner.results()
        string_ids = string_ids[
            np.argsort(symbols, kind="stable")[: len(insert_positions)]
        ]

    with filesystem.open_input_stream(str(lengths.max() + 1)) as final_stream:
        return np.frombuffer(final_stream.read(), "<u2")


class _BwtScanner:
    """Scans the BWT sequentially and maps newly inserted suffixes to the positions of their one-byte extensions.

    By LF mapping, the n-th occurrence of a byte extends to the n-th suffix that starts with it. The LCP of two such
    adjacent suffixes is one plus the minimum LCP between the two occurrences.
    """

    def __init__(self, symbol_offsets: np.ndarray) -> None:
        self.next_place = symbol_offsets
        self.least_since = np.full(256, -1, np.int16)
        self.last_was_new = np.zeros(256, bool)
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def feed(self, symbols: np.ndarray, lcps: np.ndarray, is_new: np.ndarray) -> None:
        order = np.argsort(symbols, kind="stable")
        bounds = np.searchsorted(symbols, np.arange(256, dtype=np.uint8), sorter=order)
        present = np.flatnonzero(np.diff(bounds))
        first_idx = bounds[present]
        last_idx = bounds[present + 1] - 1
        order = order[: bounds[_START]]
        is_new = is_new[order]
        follows_new = np.roll(is_new, 1)
        follows_new[first_idx] = self.last_was_new[present]

        update_idx = np.flatnonzero(is_new | follows_new)
        positions = order[update_idx]
        update_symbols = symbols[positions].astype(np.int64)
        ranks = update_idx - bounds[update_symbols]
        first_in_block = np.flatnonzero(ranks == 0)
        range_starts = order[update_idx - 1] + 1
        range_starts[first_in_block] = 0
        range_min = _RangeMinTable(lcps)
        min_lcp = range_min.between(range_starts, positions).astype(np.int16)
        min_lcp[first_in_block] = np.minimum(
            min_lcp[first_in_block], self.least_since[update_symbols[first_in_block]]
        )
        self.found.append(
            (self.next_place[update_symbols] + ranks, min_lcp + 1, is_new[update_idx])
        )

        self.next_place[present] += last_idx - first_idx + 1
        self.last_was_new[present] = is_new[last_idx]
        np.minimum(self.least_since, lcps.min(), out=self.least_since)
        self.least_since[present] = range_min.between(order[last_idx] + 1, len(lcps))

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the insert positions of the next suffixes, and the positions and values of the LCP updates."""
        positions, lcps, is_new = (
            np.concatenate(column) for column in zip(*self.found)
        )
        order = np.argsort(positions, kind="stable")
        return positions[order[is_new[order]]], positions[order], lcps[order]


class _RangeMinTable:
    """Sparse table for range minimum queries. Row j holds the minimum of the 2**j values starting at each position."""

    def __init__(self, values: np.ndarray) -> None:
        self.table = np.empty(
            ((len(values) + 1).bit_length(), len(values) + 1), np.uint8
        )
        self.table[0, :-1], self.table[0, -1] = values, _UNLIMITED
        for level in range(1, len(self.table)):
            half = 1 << level - 1
            prev_row = self.table[level - 1]
            np.minimum(prev_row[:-half], prev_row[half:], out=self.table[level, :-half])

    def between(self, first: np.ndarray, last: np.ndarray | int) -> np.ndarray:
        level = np.frexp(last - first + 1)[1].astype(np.int64) - 1
        row_offset = level * self.table.shape[1]
        flat_table = self.table.ravel()
        return np.minimum(
            flat_table[row_offset + first],
            flat_table[row_offset + last + 1 - (1 << level)],
        )

"""External-memory suffix array construction for a collection of short strings, one column at a time.

Round ``r`` inserts the length-``r`` suffix of every string, which adds one symbol per string to the collection's
Burrows-Wheeler transform (BWT), and updates the longest common prefix (LCP) of adjacent suffixes. Each round reads the
previous round's file sequentially and writes a new one, keeping only one chunk of rows and a few integers per string
in memory.

The algorithm is from Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation sequencing
datasets" (2012).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem

# BWT sentinel for a suffix with no preceding symbol. This byte never occurs in valid UTF-8.
START_SYMBOL = 0xFF
ALPHABET_SIZE = 256
CHUNK_ROWS = 1 << 17


class _SuffixColumn(NamedTuple):
    """The suffixes inserted in one round, in sorted order."""

    rows: np.ndarray
    strings: np.ndarray
    shared_with_previous: np.ndarray
    shared_with_next: np.ndarray


@contextmanager
def round_files(folder: str) -> Iterator[FileSystem]:
    """Yield a file system rooted at a temporary subdirectory of ``folder`` for one task attempt, deleted on exit."""
    fs, root = FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    temp_dir = f"{root}/{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        yield SubTreeFileSystem(temp_dir, fs)
    finally:
        fs.delete_dir(temp_dir)


def build_suffix_array(
    data: np.ndarray, bounds: np.ndarray, fs: FileSystem, chunk_rows: int = CHUNK_ROWS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of the strings ``data[bounds[i]:bounds[i + 1]]``.

    Suffixes are offsets into ``data``, and each LCP is the number of leading bytes shared with the previous suffix.
    Equal suffixes are ordered by string index.
    """
    ends = bounds[1:]
    lengths = np.diff(bounds)
    string_ids = np.arange(len(bounds) - 1)
    # Each row packs its LCP into the high bits and its symbol into the low byte.
    row_dtype = np.min_scalar_type(max(int(lengths.max()), 1) << 8)
    column = _SuffixColumn(
        string_ids, string_ids, *np.zeros((2, len(string_ids)), row_dtype)
    )
    prefix, n_rows = uuid.uuid4().hex, 0
    fs.open_output_stream(f"{prefix}-0").close()
    for depth in range(lengths.max() + 1):
        preceding = data.take(ends[column.strings] - depth - 1, mode="clip")
        symbols = np.where(lengths[column.strings] > depth, preceding, START_SYMBOL)
        scanner = _BwtScanner(symbols, row_dtype)
        n_rows = n_rows + len(symbols)
        with fs.open_input_stream(f"{prefix}-{depth}") as reader, fs.open_output_stream(
            f"{prefix}-{depth + 1}"
        ) as writer:
            for chunk, inserted_rows in _merge_column(
                reader, column, symbols, range(0, n_rows, chunk_rows)
            ):
                writer.write(chunk)
                scanner.feed(chunk, inserted_rows)
        fs.delete_file(f"{prefix}-{depth}")
        column = scanner.next_column(column.strings, len(string_ids))
    with fs.open_input_stream(f"{prefix}-{depth + 1}") as final_reader:
        rows = np.frombuffer(final_reader.read(), row_dtype)
    fs.delete_file(f"{prefix}-{depth + 1}")
    return (
        _recover_suffix_offsets(rows.astype(np.uint8), ends),
        rows[len(string_ids) :] >> 8,
    )


def _merge_column(
    reader: pa.NativeFile,
    column: _SuffixColumn,
    symbols: np.ndarray,
    chunk_starts: range,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge ``column`` into the previous round's rows, yielding each chunk and the indices of its inserted rows."""
    new_rows = column.shared_with_previous << 8 | symbols
    for start in chunk_starts:
        end = min(start + chunk_starts.step, chunk_starts.stop)
        chunk = np.empty(end - start, new_rows.dtype)
        is_existing = np.ones(end - start, bool)
        in_chunk = slice(*np.searchsorted(column.rows, (start, end)))
        inserted_rows = column.rows[in_chunk] - start
        chunk[inserted_rows], is_existing[inserted_rows] = new_rows[in_chunk], False
        chunk[is_existing] = np.frombuffer(
            reader.read((len(chunk) - len(inserted_rows)) * chunk.itemsize), chunk.dtype
        )
        successor_in_chunk = slice(*np.searchsorted(column.rows, (start - 1, end - 1)))
        successors = column.rows[successor_in_chunk] + 1 - start
        chunk[successors] = (
            column.shared_with_next[successor_in_chunk] << 8 | chunk[successors] & 0xFF
        )
        yield chunk, inserted_rows


class _BwtScanner:
    """Computes the insert position and LCPs of each string's next suffix in one streaming pass over the BWT.

    The next suffix is the string's symbol followed by its current suffix. Its rank is the number of earlier rows with
    the same symbol, and its LCP with each neighbor is one plus the minimum LCP over the range to the nearest row with
    that symbol. Only the last row of each symbol is carried over between chunks.
    """

    def __init__(self, symbols: np.ndarray, row_dtype: np.dtype):
        self._symbols, self._n_fed = symbols, 0
        self._ranks = np.zeros(len(symbols), np.intp)
        self._seen = np.zeros(ALPHABET_SIZE, np.intp)
        self._previous, self._next = np.zeros((2, len(symbols)), row_dtype)
        self._carried = np.zeros(0, row_dtype)
        self._waiting_rows = self._waiting = np.zeros(0, np.intp)

    def feed(self, chunk: np.ndarray, inserted_rows: np.ndarray) -> None:
        # Pad with one row so that exclusive range ends stay in bounds.
        buffer = np.concatenate((self._carried, chunk, chunk[:1]))
        symbols = buffer[:-1].astype(np.uint8)
        lcp = buffer >> 8
        rows = np.concatenate((self._waiting_rows, inserted_rows + len(self._carried)))
        entries = np.concatenate(
            (self._waiting, self._n_fed + np.arange(len(inserted_rows)))
        )
        order = np.argsort(symbols, kind="stable")
        bucket_starts = np.append(
            np.searchsorted(
                symbols, np.arange(ALPHABET_SIZE, dtype=np.uint8), sorter=order
            ),
            len(order),
        )
        positions = _positions_in_permutation(order, rows)
        row_symbols = symbols[rows].astype(np.intp)

        new_slice = slice(len(self._waiting), None)
        self._ranks[entries[new_slice]] = (
            positions
            + (np.maximum(self._seen - 1, 0) - bucket_starts[:-1])[row_symbols]
        )[new_slice]
        has_prev = positions > bucket_starts[row_symbols]
        self._previous[entries[has_prev]] = 1 + _range_min_lcp(
            lcp, order[positions[has_prev] - 1], rows[has_prev]
        )
        has_next = positions + 1 < bucket_starts[row_symbols + 1]
        self._next[entries[has_next]] = 1 + _range_min_lcp(
            lcp, rows[has_next], order[positions[has_next] + 1]
        )

        counts = np.diff(bucket_starts)
        last_rows = np.sort(order[bucket_starts[1:][counts > 0] - 1])
        self._carried = (
            np.minimum.reduceat(lcp[:-1], np.append(0, last_rows[:-1] + 1)) << 8
            | symbols[last_rows]
        )
        self._waiting_rows, self._waiting = (
            np.searchsorted(last_rows, rows[~has_next]),
            entries[~has_next],
        )
        self._seen += counts - (self._seen > 0)
        self._n_fed += len(inserted_rows)

    def next_column(self, string_ids: np.ndarray, n_strings: int) -> _SuffixColumn:
        active = np.argsort(self._symbols, kind="stable")[
            : np.count_nonzero(self._symbols != START_SYMBOL)
        ]
        rows = (
            n_strings
            + (np.cumsum(self._seen) - self._seen)[self._symbols]
            + self._ranks
        )
        return _SuffixColumn(
            rows[active], string_ids[active], self._previous[active], self._next[active]
        )


def _positions_in_permutation(order: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the position in the permutation ``order`` of each of a small set of ``rows``."""
    is_requested = np.zeros(len(order), bool)
    inverse = np.empty_like(order)
    is_requested[rows] = True
    positions = np.flatnonzero(is_requested.take(order))
    inverse[order[positions]] = positions
    return inverse[rows]


def _range_min_lcp(
    lcp: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP of the suffixes at each start and end row. Reversing the pairs skips the gaps between them."""
    boundaries = np.column_stack((start_rows, end_rows))[::-1].ravel() + 1
    return np.minimum.reduceat(lcp, boundaries)[::2][::-1]


def _recover_suffix_offsets(bwt: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Recover each row's suffix offset by following the final BWT's LF mapping backward from the end of each string."""
    lf_mapping, offsets = np.empty((2, len(bwt)), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(
        len(ends), len(ends) + len(bwt), dtype=np.int32
    )
    rows, positions = np.arange(len(ends)), ends
    while len(rows):
        is_active = bwt[rows] != START_SYMBOL
        rows = lf_mapping[rows[is_active]]
        positions = positions[is_active] - 1
        offsets[rows] = positions
    return offsets[len(ends) :]

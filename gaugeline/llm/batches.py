"""Helpers for tasks that process Arrow record batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of the first row in each group. The batch must be sorted by the numeric ``keys``."""
    is_start = np.zeros(len(batch), bool)
    is_start[:1] = True
    for key in keys:
        values = batch[key].to_numpy()
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that each batch ends at the first group boundary at or after ``min_rows`` rows."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        boundaries = np.flatnonzero(group_start_mask(buffer, keys))
        offset = 0
        while (index := np.searchsorted(boundaries, offset + min_rows)) < len(
            boundaries
        ):
            yield buffer[offset : boundaries[index]]
            offset = boundaries[index]
        buffer = buffer[offset:]
    if buffer is not None and len(buffer):
        yield buffer


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values in ``mask``."""
    padded = np.concatenate(([False], mask, [False]))
    boundaries = np.flatnonzero(padded[1:] != padded[:-1])
    return boundaries[::2], boundaries[1::2]

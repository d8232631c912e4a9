"""Exact substring deduplication over a corpus, using suffix arrays.

A suffix array over the whole corpus does not fit in one task, and building it column by column would take as many
rounds as the longest text has bytes. Texts are therefore split into short segments that can be indexed per shard:

1. A window's *anchor* (minimizer) is its substring with the smallest hash. Equal windows have equal anchors.
   Consecutive windows with the same anchor form a *segment* (or *piece*), which is less than two windows long.
2. Anchors are counted over the corpus. A segment with a unique anchor has no duplicates, so its bytes are not shuffled.
3. The other segments are grouped by anchor and deduplicated before the shuffle, keeping the earliest. Windows that
   have the anchor at nearly the same offset share a longer *core*, which is used to split skewed groups.
4. In each shard, the segments that share a core are indexed by ``collection_bwt``. Adjacent suffixes that share a
   whole window are occurrences of that window, and the earliest in the corpus is its *first occurrence*.

Every other occurrence is a duplicate. Hashes only partition the segments; windows are compared by their bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    first,
    flatten,
    lit,
    make_valid_utf8,
    struct,
)

from gaugeline.llm.batches import concat_ranges, runs, rebatch_by_group
from gaugeline.llm.collection_bwt import round_files, build_suffix_array
from gaugeline.llm.frames import (
    join_document_results,
    select_keyed_texts,
    stored,
    temp_column_name,
)
from gaugeline.llm.joins import skew_safe_join
from gaugeline.llm.text import text_or_empty
from gaugeline.session import checkpointed, ship_package_to_workers, create_run_path
from gaugeline.sources.files import Folder

HASH_WIDTH = 8
POSITION_BITS = 18
SEGMENTS_PER_SHARD = 1 << 15
SPLIT_FACTOR = 4

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RESULT_SCHEMA = "struct<n_bytes: long, n_removed: long, removed_spans: array<struct<start: long, end: long>>, kept: binary>"


class _Segments(NamedTuple):
    """Segments of a batch's bytes. ``lead`` is the anchor's offset in the first window; ``owner`` is the row index."""

    key: np.ndarray
    start: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    owner: np.ndarray

    def where(self, mask: np.ndarray) -> _Segments:
        return _Segments(*(field[mask] for field in self))


_Splitter = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Iterator[_Segments]]


def remove_repeats(
    docs: DataFrame, window: int = 100, max_group: int = 256
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``removed_spans`` (in bytes, end exclusive), ``kept`` and ``kept_text``.

    A byte is removed if it lies in a substring of ``window`` UTF-8 bytes that also starts earlier: in a document with
    a smaller id, or at a smaller offset in the same document. ``kept`` holds the remaining bytes, and ``kept_text``
    decodes them with a replacement character wherever a removal split a character. An anchor with more than
    ``max_group`` distinct segments is split further, which does not affect the result.

    Nothing is removed from null, empty or short texts. Null ids sort first, and a hash of the text breaks ties between
    equal ids. Duplicate rows count as one document, so they are not deduplicated against each other. Empty input gives
    empty output, and input columns with the same names as the added ones are overwritten.
    """
    if not HASH_WIDTH <= window <= 1 << (POSITION_BITS - 1):
        raise ValueError(
            f"A window has from {HASH_WIDTH} to {1 << (POSITION_BITS - 1)} bytes."
        )
    ship_package_to_workers(docs.sparkSession)
    span = 1 << (min(2 * window // 3, window - HASH_WIDTH + 1).bit_length() - 1)
    data = make_valid_utf8(text_or_empty()).cast("binary")
    temp_col = temp_column_name()
    texts = select_keyed_texts(docs).select(
        "document", lit(0).alias("start"), data.alias("data")
    )
    anchor_splitter = partial(_split_at_anchors, window=window, span=span)
    singletons = stored(
        _find_singleton_runs(_split_into_segments(texts, anchor_splitter)),
        "lone-pieces",
    )
    texts_with_skips = texts.join(
        singletons.select("document", col("runs.start").alias("skip")),
        "document",
        "left",
    )
    segments = _split_skewed_groups(
        _split_into_segments(texts_with_skips, anchor_splitter, window),
        window,
        span,
        max_group,
    )
    first_occurrences = singletons.unionByName(
        stored(_find_first_occurrence_runs(segments, window, span), "fresh-windows")
    )
    document_runs = first_occurrences.groupBy("document").agg(
        flatten(collect_list("runs")).alias(temp_col)
    )

    @arrow_udf(_RESULT_SCHEMA)
    def deduplicate(texts: pa.Array, first_occurrence_runs: pa.Array) -> pa.Array:
        return _remove_duplicate_windows(texts, first_occurrence_runs, window)

    cleaned = join_document_results(docs, document_runs).withColumn(
        temp_col, deduplicate(data, coalesce(temp_col, array()))
    )
    results = {
        field: col(temp_col)[field]
        for field in ("n_bytes", "n_removed", "removed_spans", "kept")
    }
    return cleaned.withColumns(
        {**results, "kept_text": make_valid_utf8(results["kept"].cast("string"))}
    ).drop(temp_col)


def _split_into_segments(
    df: DataFrame, cutter: _Splitter, window: int | None = None
) -> DataFrame:
    """Return each segment's ``key`` and the ``start`` and ``count`` of its windows, plus its bytes if ``window`` is set."""
    schema = f"document {df.schema['document'].dataType.simpleString()}, start int, count int, key long"
    split_fn = partial(_split_batches, cutter=cutter, window=window)
    return df.mapInArrow(
        split_fn, f"{schema}, lead int, data binary" if window else schema
    )


def _collect_runs_by_document(window_runs: DataFrame) -> DataFrame:
    runs_agg = collect_list(struct("start", "count")).alias("runs")
    return (
        window_runs.select("document", "start", "count")
        .repartition("document")
        .groupBy("document")
        .agg(runs_agg)
    )


def _find_singleton_runs(pieces: DataFrame) -> DataFrame:
    first_aggs = (
        first(field).alias(field) for field in ("doc_id", "digest", "start", "count")
    )
    anchors = (
        pieces.select("*", "document.*")
        .groupBy("key")
        .agg(F.count("*").alias("n_pieces"), *first_aggs)
    )
    return _collect_runs_by_document(
        anchors.where(col("n_pieces") == 1).withColumn(
            "document", struct("doc_id", "digest")
        )
    )


def _split_skewed_groups(
    pieces: DataFrame, window: int, span: int, max_group: int
) -> DataFrame:
    """Deduplicate segments, keeping the earliest, and split them until no key has more than ``max_group`` segments.

    Splitting also stops at a span of 1, where a core is a whole window.
    """
    earliest = F.min(struct("document", "start")).alias("earliest")
    unskewed_dfs = []
    group_size = col("crowd")
    while True:
        distinct = (
            pieces.groupBy("key", "count", "lead", "data")
            .agg(earliest)
            .select("*", "earliest.*")
        )
        distinct = stored(distinct.drop("earliest"), "distinct-pieces")
        skewed_keys = checkpointed(
            distinct.groupBy("key")
            .agg(F.count("*").alias("crowd"))
            .where(group_size > max_group)
        )
        if span == 1 or skewed_keys.isEmpty():
            return reduce(DataFrame.unionByName, unskewed_dfs, distinct)
        flagged = skew_safe_join(distinct, skewed_keys, ["key"], "left")
        unskewed_dfs.append(flagged.where(group_size.isNull()).drop("crowd"))
        span = max(span // SPLIT_FACTOR, 1)
        core_splitter = partial(_split_at_cores, window=window, span=span)
        pieces = _split_into_segments(
            flagged.where(group_size.isNotNull()).drop("crowd"), core_splitter, window
        )


def _find_first_occurrence_runs(pieces: DataFrame, window: int, span: int) -> DataFrame:
    shards = pieces.repartition("key").sortWithinPartitions("key", "document", "start")
    folder = Folder(
        pieces.sparkSession, create_run_path(pieces.sparkSession, "transform-rounds")
    ).uri()
    search_fn = partial(
        _search_shards, window=window, span=max(span // SPLIT_FACTOR, 1), folder=folder
    )
    return _collect_runs_by_document(
        shards.mapInArrow(search_fn, pieces.select("document", "start", "count").schema)
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, span: int, folder: str
) -> Iterator[pa.RecordBatch]:
    with round_files(folder) as filesystem:
        for segments in rebatch_by_group(batches, ["key"], SEGMENTS_PER_SHARD):
            (cores,) = _split_at_cores(
                segments, *_flatten_binary_array(segments["data"]), window, span
            )
            _, inverse, key_counts = np.unique(
                cores.key, return_inverse=True, return_counts=True
            )
            shares_core = (
                np.bincount(
                    cores.owner[key_counts[inverse] > 1], minlength=len(segments)
                )
                > 0
            )
            # The windows of one segment have their anchor at different offsets, so they never duplicate each other.
            yield segments.filter(~shares_core).select(["document", "start", "count"])
            if shares_core.any():
                yield _find_first_occurrences(
                    segments.filter(shares_core), window, filesystem
                )


def _find_first_occurrences(
    pieces: pa.RecordBatch, window: int, filesystem: FileSystem
) -> pa.RecordBatch:
    data, bounds = _flatten_binary_array(pieces["data"])
    suffix_array, lcp = build_suffix_array(data, bounds, filesystem)
    # Segments with the same key are in corpus order, so the smallest offset is the first occurrence.
    is_first = np.zeros(len(data), bool)
    is_first[np.minimum.reduceat(suffix_array, np.flatnonzero(lcp < window))] = True
    is_first[(bounds[1:, None] - np.arange(1, window)).ravel()] = False
    starts, ends = runs(is_first)
    row_indices = np.searchsorted(bounds, starts, side="right") - 1
    return pa.record_batch(
        _to_document_offsets(pieces, bounds, row_indices, starts, ends - starts)
    )


def _to_document_offsets(
    batch: pa.RecordBatch,
    bounds: np.ndarray,
    row_indices: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> dict:
    """Convert runs of windows from offsets in a batch's bytes to offsets in their documents."""
    return {
        "document": batch["document"].take(row_indices),
        "start": (
            batch["start"].to_numpy()[row_indices] + starts - bounds[row_indices]
        ).astype(np.int32),
        "count": counts.astype(np.int32),
    }


def _split_batches(
    batches: Iterator[pa.RecordBatch], cutter: _Splitter, window: int | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = _flatten_binary_array(batch["data"])
        for segments in cutter(batch, data, bounds):
            columns = {
                **_to_document_offsets(
                    batch, bounds, segments.owner, segments.start, segments.count
                ),
                "key": segments.key,
            }
            if window:
                sizes = segments.count + window - 1
                columns["lead"] = segments.lead.astype(np.int32)
                columns["data"] = _to_binary_array(
                    data[concat_ranges(segments.start, sizes)], sizes
                )
            yield pa.record_batch(columns)


def _split_at_anchors(
    texts: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray, window: int, span: int
) -> Iterator[_Segments]:
    """Split texts, chunk by chunk, into segments of up to ``span`` windows, omitting those whose start is in ``skip``.

    Each chunk begins at the previous chunk's last segment, so a retried task yields the same segments in any row order.
    """
    skip_mask = np.zeros(len(data), bool)
    chunk_start = 0
    n_windows = len(data) - window + 1
    if "skip" in texts.column_names:
        skip_mask[
            bounds[texts["skip"].value_parent_indices()]
            + texts["skip"].flatten().to_numpy()
        ] = True
    while chunk_start < n_windows:
        chunk = data[chunk_start : chunk_start + (1 << POSITION_BITS)]
        width = window - span + 1
        hashes = _substring_hashes(chunk, slice(len(chunk) - width + 1), width)
        anchors = _sliding_argmin(hashes, span)
        is_start = np.append(True, anchors[1:] != anchors[:-1])
        is_start[
            bounds[
                slice(
                    *np.searchsorted(bounds, (chunk_start, chunk_start + len(is_start)))
                )
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_start) + chunk_start
        anchors = anchors[is_start]
        row_indices = np.searchsorted(bounds, starts, side="right") - 1
        counts = (
            np.minimum(
                np.append(starts[1:], chunk_start + len(is_start)),
                bounds[row_indices + 1] - window + 1,
            )
            - starts
        )
        segments = _Segments(
            hashes[anchors].view(np.int64),
            starts,
            counts,
            anchors + chunk_start - starts,
            row_indices,
        )
        chunk_start = (
            starts[-1] if chunk_start + len(is_start) < n_windows else n_windows
        )
        yield segments.where((counts > 0) & (starts < chunk_start) & ~skip_mask[starts])


def _split_at_cores(
    pieces: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray, window: int, span: int
) -> Iterator[_Segments]:
    """Split segments where the anchor's offset crosses a multiple of ``span``, and key each part by its core."""
    max_leads = pieces["lead"].to_numpy()
    min_leads = max_leads - pieces["count"].to_numpy() + 1
    n_parts = max_leads // span - min_leads // span + 1
    row_indices = np.repeat(np.arange(len(pieces)), n_parts)
    lead_floors = concat_ranges(min_leads // span, n_parts) * span
    anchors = (bounds[:-1] + max_leads)[row_indices]
    leads = np.minimum(max_leads[row_indices], lead_floors + span - 1)
    keys = (
        _substring_hashes(data, anchors - lead_floors, window - span + 1).view(np.int64)
        ^ lead_floors
    )
    yield _Segments(
        keys,
        anchors - leads,
        leads - np.maximum(min_leads[row_indices], lead_floors) + 1,
        leads,
        row_indices,
    )


def _substring_hashes(
    data: np.ndarray, starts: np.ndarray | slice, width: int
) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - HASH_WIDTH + 1, "<u8", data, strides=1)
    hashes = np.zeros(len(uint64_view[starts]), np.uint64)
    for offset in (*range(0, width - HASH_WIDTH, HASH_WIDTH), width - HASH_WIDTH):
        hashes ^= uint64_view[offset:][starts]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes


def _sliding_argmin(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the argmin of every ``span`` consecutive hashes, comparing their upper bits and using range doubling."""
    packed = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while width < span:
        step = min(width, span - width)
        packed = np.minimum(packed[:-step], packed[step:])
        width = width + step
    return packed.astype(np.int32) & (1 << POSITION_BITS) - 1


def _remove_duplicate_windows(
    texts: pa.Array, first_occurrence_runs: pa.ListArray, window: int
) -> pa.StructArray:
    """Remove from each text the windows between its runs of first occurrences."""
    data, bounds = _flatten_binary_array(texts)
    flat_runs = first_occurrence_runs.flatten()
    starts = (
        bounds[first_occurrence_runs.value_parent_indices()]
        + flat_runs.field("start").to_numpy()
    )
    # No window starts in the trailing bytes of a text, so they act as a sentinel run that closes its last gap.
    ends = np.sort(
        np.concatenate((starts + flat_runs.field("count").to_numpy(), bounds))
    )
    starts = np.sort(
        np.concatenate((starts, np.maximum(bounds[1:] - window + 1, bounds[:-1])))
    )
    gaps = np.flatnonzero(ends[:-1] < starts)
    dup_starts = ends[gaps]
    dup_ends = starts[gaps] + window - 1
    row_indices = np.searchsorted(bounds, dup_starts, side="right") - 1
    merge_indices = np.flatnonzero(
        (dup_starts[1:] <= dup_ends[:-1]) & (row_indices[1:] == row_indices[:-1])
    )
    dup_starts = np.delete(dup_starts, merge_indices + 1)
    dup_ends = np.delete(dup_ends, merge_indices)
    row_indices = np.delete(row_indices, merge_indices)

    edges = np.concatenate(
        ([0], np.column_stack((dup_starts, dup_ends)).ravel(), [len(data)])
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    n_bytes = np.diff(bounds)
    n_removed = np.bincount(row_indices, dup_ends - dup_starts, len(texts)).astype(
        np.int64
    )
    spans = pa.StructArray.from_arrays(
        [dup_starts - bounds[row_indices], dup_ends - bounds[row_indices]],
        ["start", "end"],
    )
    results = {
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "removed_spans": pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(len(bounds))), spans
        ),
        "kept": _to_binary_array(data[keep_mask], n_bytes - n_removed),
    }
    return pa.record_batch(results).to_struct_array()


def _flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(values)], values), pa.scalar(b"", values.type)
    )[0]
    return np.frombuffer(concatenated.as_buffer(), np.uint8), np.append(
        0, np.cumsum(pc.binary_length(values))
    )


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )

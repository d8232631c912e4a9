"""Near-duplicate clustering using 64-bit SimHash fingerprints and a byte-position inverted index.

Fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their eight bytes. The index maps each
(position, byte) to a posting list of fingerprints. Pairs that co-occur in enough posting lists become candidates
and are verified by exact Hamming distance.

A single index over a large corpus would have unbounded posting lists, so it is sharded on a few fingerprint bytes.
The byte positions are chosen so that every near-duplicate pair shares at least one shard. Fingerprints already in
the same component are not compared again, so dense clusters cost far less than an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from gaugeline.llm.batches import group_start_mask, concat_ranges, rebatch_by_group
from gaugeline.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    union_roots,
    to_star_edges,
)
from gaugeline.llm.frames import (
    join_document_results,
    document_key,
    select_evaluated_once,
    select_keyed_texts,
    temp_column_name,
)
from gaugeline.llm.joins import skew_safe_join
from gaugeline.llm.text import lower_ascii, shingle_at, extract_words
from gaugeline.session import checkpointed, ship_package_to_workers

BITS, BYTES = 64, 8
MEAN_SHARD_SIZE = 64
TILE_SIZE = 2048
FINGERPRINTS_PER_BATCH = 4096
CANDIDATES_PER_PASS = 1 << 18


class _InvertedIndex(NamedTuple):
    """Postings as parallel arrays of posting list ids (encoding cell, position and byte) and row indices."""

    lists: np.ndarray
    rows: np.ndarray


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add ``fingerprint`` (a signed long) and ``component_id``, the smallest id in the document's connected component.

    Text shorter than a shingle is treated as one shingle. Null text or text with no words has fingerprint zero and
    is clustered like any other. Tied bit votes resolve to 0. Duplicate rows get the same result. Null ids sort last,
    so ``component_id`` is null only if every id in the cluster is null. Empty input returns an empty DataFrame, and
    existing columns with the output names are overwritten.

    Shards with more than ``tile_size`` fingerprints are split across tasks, which does not affect the result.
    """
    clusters_df = _cluster_documents(docs, shingle_words, max_distance, tile_size)
    return join_document_results(
        docs,
        clusters_df.select(
            "document", "fingerprint", col("leader.doc_id").alias("component_id")
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_near_duplicates`` cluster, dropping its exact duplicates too."""
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    canonical_df = _cluster_documents(
        docs, shingle_words, max_distance, tile_size
    ).where(col("document") == col("leader"))
    matched_df = docs.withColumn(key_col, document_key()).join(
        canonical_df.select(col("document").alias(key_col)), key_col, "left_semi"
    )
    ranked_df = matched_df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return ranked_df.where(col(row_number_col) == 1).drop(key_col, row_number_col)


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int = 4, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that give the same components as all near-duplicate pairs."""
    if not 0 <= max_distance < BYTES:
        raise ValueError(
            f"Close fingerprints must share a byte, so max_distance lies from 0 to {BYTES - 1}."
        )
    ship_package_to_workers(fingerprints_df.sparkSession)
    min_shared_bytes = BYTES - max_distance
    n_fingerprints = fingerprints_df.count()
    key_width = next(
        (
            n
            for n in range(min_shared_bytes)
            if n_fingerprints <= MEAN_SHARD_SIZE * 256**n
        ),
        min_shared_bytes - 1,
    )
    masks = [
        lit(_byte_mask(positions)).cast("long")
        for positions in shard_positions(min_shared_bytes, key_width)
    ]
    entries_df = fingerprints_df.select(
        "fingerprint", explode(array(*masks)).alias("mask")
    )
    entries_df = entries_df.withColumn(
        "shard", col("fingerprint").bitwiseAND(col("mask"))
    )
    cell = ["mask", "shard", "low_tile", "high_tile"]
    partitioned_df = (
        _tile_skewed_shards(entries_df, tile_size)
        .repartition(*cell)
        .sortWithinPartitions(*cell)
    )
    return partitioned_df.mapInArrow(
        partial(_search_cells, cell=cell, max_distance=max_distance), EDGE_SCHEMA
    )


def shard_positions(min_shared_bytes: int, key_width: int) -> list[tuple[int, ...]]:
    """Greedily choose sets of ``key_width`` byte positions so that any ``min_shared_bytes`` positions contain one."""
    uncovered, selected = [
        set(positions) for positions in combinations(range(BYTES), min_shared_bytes)
    ], []
    while uncovered:
        candidates = combinations(range(BYTES), key_width)
        selected.append(
            max(
                candidates,
                key=lambda candidate: sum(
                    shared.issuperset(candidate) for shared in uncovered
                ),
            )
        )
        uncovered = [
            shared for shared in uncovered if not shared.issuperset(selected[-1])
        ]
    return selected


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each ``document`` with its ``fingerprint`` and cluster ``leader``. Only distinct fingerprints are searched."""
    fingerprints_df = checkpointed(
        _compute_fingerprints(select_keyed_texts(docs), shingle_words)
    )
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        _min_document_key("document").alias("first"), count("*").alias("n_documents")
    )
    distinct_df = checkpointed(distinct_df)
    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance, tile_size)
    ).toDF("fingerprint", "root")
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    clusters_df = components_df.groupBy("root").agg(
        _min_document_key("first").alias("leader"), F.sum("n_documents").alias("size")
    )
    canonical_df = checkpointed(clusters_df.where(col("size") > 1))
    assignments_df = checkpointed(
        skew_safe_join(
            components_df.select("fingerprint", "root"), canonical_df, ["root"]
        ).drop("root", "size")
    )
    return skew_safe_join(
        fingerprints_df, assignments_df, ["fingerprint"], "left"
    ).withColumn("leader", coalesce("leader", "document"))


def _min_document_key(document: str) -> Column:
    return min_by(document, struct(isnull(f"{document}.doc_id"), document))


def _compute_fingerprints(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    words = col("words")
    words_df = select_evaluated_once(
        texts_df, "document", extract_words(lower_ascii(col("text"))).alias("words")
    )
    shingle_starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
    shingle_hash = when(
        size(words) > 0, xxhash64(shingle_at(words, col("start"), shingle_words))
    ).otherwise(0)
    hashes_df = words_df.select("*", explode(shingle_starts).alias("start")).select(
        "document", shingle_hash.alias("hash")
    )
    votes = (
        F.sum(shiftright("hash", bit).bitwiseAND(1)).alias(f"votes_{bit}")
        for bit in range(BITS)
    )
    votes_df = hashes_df.groupBy("document").agg(count("*").alias("n_shingles"), *votes)
    bits = (
        shiftleft((2 * col(f"votes_{bit}") > col("n_shingles")).cast("long"), bit)
        for bit in range(BITS)
    )
    return votes_df.select(
        "document", reduce(Column.bitwiseOR, bits).alias("fingerprint")
    )


def _byte_mask(positions: tuple[int, ...]) -> int:
    return int.from_bytes(
        bytes(0xFF * (position in positions) for position in range(BYTES)),
        "little",
        signed=True,
    )


def _tile_skewed_shards(entries_df: DataFrame, tile_size: int) -> DataFrame:
    """Split skewed shards into tiles and replicate each fingerprint to every tile pair that includes its own tile."""
    tile_counts_df = entries_df.groupBy("mask", "shard").agg(
        ceil(count("*") / tile_size).alias("n_tiles")
    )
    skewed_shards_df = checkpointed(tile_counts_df.where(col("n_tiles") > 1))
    n_tiles = coalesce("n_tiles", lit(1))
    own_tile = pmod(xxhash64("fingerprint"), n_tiles)
    other_tile = explode(sequence(lit(0), n_tiles - 1))
    replicated_df = skew_safe_join(
        entries_df, skewed_shards_df, ["mask", "shard"], "left"
    ).withColumn("other", other_tile)
    tile_cols = least(own_tile, "other").alias("low_tile"), greatest(
        own_tile, "other"
    ).alias("high_tile")
    return replicated_df.select(*entries_df.columns, *tile_cols)


def _search_cells(
    batches: Iterator[pa.RecordBatch], cell: list[str], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, cell, FINGERPRINTS_PER_BATCH):
        fingerprints = batch["fingerprint"].to_numpy()
        in_shard_key = _to_byte_matrix(batch["mask"].to_numpy()) > 0
        rows, positions = np.nonzero(~in_shard_key)
        cell_ids = np.cumsum(group_start_mask(batch, cell))
        index = _InvertedIndex(
            (cell_ids[rows] * BYTES + positions) * 256
            + _to_byte_matrix(fingerprints)[rows, positions],
            rows,
        )
        roots = np.arange(len(fingerprints))
        while len(index.rows):
            pairs, shared_counts, index = _count_shared_bytes(index, roots)
            pairs = pairs[
                :,
                shared_counts + in_shard_key.sum(axis=1)[pairs[0]]
                >= BYTES - max_distance,
            ]
            distances = np.bitwise_count(
                (fingerprints[pairs[0]] ^ fingerprints[pairs[1]]).view(np.uint64)
            )
            roots = union_roots(roots, pairs[:, distances <= max_distance])
        yield to_star_edges(fingerprints, fingerprints[roots])


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, BYTES)


def _count_shared_bytes(
    index: _InvertedIndex, roots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, _InvertedIndex]:
    """Generate candidate pairs across different components for as many rows as fit in one pass.

    Return the pairs, the number of posting lists each pair shares, and the postings that still have candidates.
    """
    keys = index.lists * len(roots) + roots[index.rows]
    order = np.argsort(keys)
    keys, list_ids, rows = keys[order], index.lists[order], index.rows[order]
    list_start, list_end, component_start, component_end = (
        np.searchsorted(x, x, side)
        for x in (list_ids, keys)
        for side in ("left", "right")
    )
    n_candidates = (component_start - list_start) + (list_end - component_end)
    in_pass = rows <= np.searchsorted(
        np.cumsum(np.bincount(rows, n_candidates)), CANDIDATES_PER_PASS
    )
    pair_keys = [
        np.repeat(rows, lengths) * len(roots) + rows[concat_ranges(starts, lengths)]
        for starts, lengths in (
            (list_start, (component_start - list_start) * in_pass),
            (component_end, (list_end - component_end) * in_pass),
        )
    ]
    pairs, shared_counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    remaining = ~in_pass & (n_candidates > 0)
    return (
        np.array(np.divmod(pairs, len(roots))),
        shared_counts,
        _InvertedIndex(list_ids[remaining], rows[remaining]),
    )

"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from gaugeline.llm.batches import rebatch_by_group
from gaugeline.llm.joins import skew_safe_join
from gaugeline.session import checkpointed, ship_package_to_workers

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_BATCH = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``parent``.

    Component roots have no output row. Each iteration redirects every edge to its parent's smallest parent, then
    merges connected edges locally within each task. The edge count never grows, and path lengths shrink geometrically.
    """
    ship_package_to_workers(edges.sparkSession)
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        edges = checkpointed(partitioned.mapInArrow(_merge_edges, EDGE_SCHEMA))
        min_parents = (
            edges.groupBy("node")
            .agg(F.min("parent"), count("*"))
            .toDF("parent", "grandparent", "n_parents")
        )
        min_parents = checkpointed(min_parents)
        with_grandparent = skew_safe_join(edges, min_parents, ["parent"], "left")
        multi_parent_nodes = min_parents.where(col("n_parents") > 1).select("parent")
        non_root_parents = with_grandparent.where(
            col("grandparent").isNotNull()
        ).select("parent")
        if multi_parent_nodes.union(non_root_parents).isEmpty():
            return edges
        edges = with_grandparent.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def union_roots(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return the union-find ``roots`` (smallest index per component) after merging the 2 x N array of ``pairs``."""
    roots = roots.copy()
    while (pairs := roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the pairs to a minimal edge set that links each node to the smallest node in its component."""
    nodes, pairs = np.unique(np.concatenate((left, right)), return_inverse=True)
    parents = nodes[union_roots(np.arange(len(nodes)), pairs.reshape(2, -1))]
    return pa.record_batch({"node": nodes, "parent": parents}).filter(parents != nodes)


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_group(batches, ["node"], EDGES_PER_BATCH):
        yield to_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())

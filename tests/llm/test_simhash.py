import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from gaugeline.llm import queries, simhash
from gaugeline.llm.components import EDGE_SCHEMA, connected_components
from tests.llm.corpora import (
    documents,
    lower_ascii,
    make_unique_text,
    split_words,
    load_sample_rows,
)
from tests.support import get_data_dir, make_df, records, values


def fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, max_distance=4):
    """Label each fingerprint with the smallest index in its component, linking pairs by Hamming distance."""
    array = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(array[:, None] ^ array) <= max_distance
    labels = np.arange(len(array))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(array)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def test_sample_document_groups_match_brute_force(spark):
    expected = [fingerprint(row["text"]) for row in load_sample_rows()]
    rows = records(
        queries.near_duplicate_groups(spark, get_data_dir("sf0.001")), "doc_id"
    )
    assert [row["fingerprint"] for row in rows] == [
        f"{value:016x}" for value in expected
    ]
    assert [row["component_id"] for row in rows] == find_connected_components(expected)


def test_fingerprint_handles_short_texts_empty_texts_and_ties(spark):
    texts = [
        None,
        "",
        "\n",
        "One",
        "one",
        "ÉCOLE b",
        "a b c d",
        "a  b\tc\nd",
        "a b c d e",
        "x y x y x y x y",
    ]
    rows = records(simhash.group_near_duplicates(documents(spark, texts)), "doc_id")
    assert [row["fingerprint"] % 2**64 for row in rows] == [
        fingerprint(text) for text in texts
    ]
    assert [row["component_id"] for row in rows] == [0, 0, 0, 3, 3, 5, 6, 6, 8, 9]


@pytest.mark.parametrize(
    "max_distance, shard_size, tile_size",
    [(4, 64, 256), (4, 1e-9, 8), (3, 0.1, 256), (7, 64, 100)],
)
def test_components_match_brute_force_regardless_of_sharding(
    spark, monkeypatch, max_distance, shard_size, tile_size
):
    monkeypatch.setattr(simhash, "MEAN_SHARD_SIZE", shard_size)
    rng = random.Random(max_distance)
    fingerprints = set()
    for _ in range(40):
        cluster = [rng.getrandbits(64)]
        for _ in range(rng.choice((1, 5, 60))):
            flipped_bits = rng.sample(
                range(64), rng.randint(max_distance - 1, max_distance + 1)
            )
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        fingerprints.update(value - 2**63 for value in cluster)
    nodes = sorted(fingerprints)
    fingerprints_df = make_df(
        spark, "fingerprint bigint", ({"fingerprint": value} for value in nodes)
    )
    components_df = connected_components(
        simhash.find_near_duplicate_edges(fingerprints_df, max_distance, tile_size)
    )
    expected = zip(
        nodes,
        (nodes[index] for index in find_connected_components(nodes, max_distance)),
    )
    assert sorted(map(tuple, components_df.collect())) == [
        (node, root) for node, root in expected if node != root
    ]


@pytest.mark.parametrize("min_shared", range(1, 9))
def test_every_shared_byte_combination_contains_a_shard_key(min_shared):
    for width in range(min_shared):
        keys = simhash.shard_positions(min_shared, width)
        assert all(
            any(set(key) <= set(shared) for key in keys)
            for shared in combinations(range(8), min_shared)
        )


def test_long_chain_across_partitions_forms_one_component(spark, many_partitions):
    chain = random.Random(1).sample(range(600), 600)
    edges_df = make_df(
        spark,
        EDGE_SCHEMA,
        ({"node": max(pair), "parent": min(pair)} for pair in pairwise(chain)),
    )
    assert sorted(map(tuple, connected_components(edges_df).collect())) == [
        (node, 0) for node in range(1, 600)
    ]


def test_non_null_doc_id_is_preferred_as_group_representative(spark):
    original = make_unique_text(2000, 1)
    null_id_rows = (
        {"doc_id": None, "text": text}
        for text in (original, f"{original} more", make_unique_text(50, 2))
    )
    docs = documents(spark, [{"doc_id": 5, "text": original}, *null_id_rows])
    assert Counter(
        row["component_id"] for row in records(simhash.group_near_duplicates(docs))
    ) == {5: 3, None: 1}
    assert Counter(
        row["doc_id"] for row in records(simhash.drop_near_duplicates(docs))
    ) == {5: 1, None: 1}


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    original = make_unique_text(2000, 1)
    rows = [
        make_unique_text(50, 2),
        original,
        f"{original} more",
        original.replace("a", "A"),
        {"doc_id": 1, "text": original},
    ]
    assert values(simhash.drop_near_duplicates(documents(spark, rows)), "doc_id") == [
        0,
        1,
    ]

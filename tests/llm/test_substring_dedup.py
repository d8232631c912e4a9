import hashlib
import random
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm import queries, substring_dedup
from gaugeline.llm.collection_bwt import round_files, build_suffix_array
from gaugeline.llm.substring_dedup import remove_repeats
from tests.llm.corpora import documents, make_unique_text, load_sample_rows
from tests.support import get_data_dir, records, values


def dedup_brute_force(texts, window):
    seen = set()
    for data in ((text or "").encode() for text in texts):
        removed = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        yield {
            "n_bytes": len(data),
            "n_removed": sum(removed),
            "removed_spans": [
                {"start": match.start(), "end": match.end()}
                for match in re.finditer(b"\1+", removed)
            ],
            "kept": bytes(
                byte for byte, is_removed in zip(data, removed) if not is_removed
            ),
        }


def assert_matches_brute_force(spark, texts, window, **options):
    rows = records(remove_repeats(documents(spark, texts), window, **options), "doc_id")
    for row, expected in zip(rows, dedup_brute_force(texts, window), strict=True):
        assert {name: row[name] for name in expected} == expected


@pytest.mark.parametrize(
    "alphabet, longest, chunk_rows",
    [(b"ab", 12, 5), (b"a", 300, 999), (b"\0a\xfe zq", 40, 64)],
)
def test_build_suffix_array_sorts_all_suffixes(tmp_path, alphabet, longest, chunk_rows):
    rng = random.Random(longest)
    strings = [
        bytes(rng.choices(alphabet, k=size))
        for size in (0, longest, *rng.choices(range(longest), k=20))
    ]
    bounds = np.cumsum([0, *map(len, strings)])
    with round_files(str(tmp_path)) as files:
        offsets, lcp = build_suffix_array(
            np.frombuffer(b"".join(strings), np.uint8), bounds, files, chunk_rows
        )
    expected = sorted(
        (text[pos:], start + pos)
        for text, start in zip(strings, bounds)
        for pos in range(len(text))
    )
    assert offsets.tolist() == [offset for _, offset in expected]
    assert lcp.tolist() == [
        0,
        *(len(commonprefix([prev[0], curr[0]])) for prev, curr in pairwise(expected)),
    ]
    assert not list(tmp_path.iterdir())


def test_dedup_matches_brute_force_on_sample_documents(spark):
    rows = records(queries.repeat_removal(spark, get_data_dir("sf0.001")), "doc_id")
    for row, expected in zip(
        rows,
        dedup_brute_force((row["text"] for row in load_sample_rows()), 100),
        strict=True,
    ):
        digest = hashlib.sha256(expected["kept"]).hexdigest()
        assert list(row.values())[1:] == [
            expected["n_bytes"],
            expected["n_removed"],
            len(expected["removed_spans"]),
            digest,
        ]


@pytest.mark.parametrize("window, max_group", [(8, 256), (24, 256), (40, 1)])
def test_dedup_matches_brute_force_on_partial_duplicates(
    spark, many_partitions, window, max_group
):
    rng = random.Random(window)
    parts = [
        "a" * 30,
        "ab" * 9,
        "é😀\0",
        *(make_unique_text(2, seed) for seed in range(6)),
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(150)),
    ]
    assert_matches_brute_force(spark, texts, window, max_group=max_group)


def test_dedup_matches_brute_force_on_boundaries_overlaps_and_long_texts(spark):
    ascii_text = make_unique_text(60, 1).replace("é", "e")
    long_text = make_unique_text(45_000, 2)
    texts = [
        ascii_text[:60],
        ascii_text[60:120],
        ascii_text[:120],
        ascii_text[:99],
        ascii_text[:100],
        "z" * 100,
        "z" * 101,
        "y" * 5000,
    ]
    assert_matches_brute_force(
        spark,
        [
            *texts,
            long_text + ascii_text + long_text[1000:],
            ascii_text[:100] + ascii_text[200:300],
        ],
        100,
    )


def test_duplicate_row_keeps_text_and_null_id_sorts_first(spark):
    rows = [
        {"doc_id": doc_id, "text": make_unique_text(30, seed)}
        for doc_id, seed in ((5, 1), (5, 1), (-9, 2), (None, 2))
    ]
    modified_df = remove_repeats(documents(spark, rows)).where("kept_text != text")
    assert values(modified_df, "doc_id") == [-9] and values(
        modified_df, "kept_text"
    ) == [""]


def test_anchor_splits_are_independent_of_offset_in_batch():
    def get_split_offsets(prefix):
        data = np.frombuffer(prefix + make_unique_text(80_000, 1).encode(), np.uint8)
        bounds = np.array([0, len(prefix), len(data)])
        batch = pa.record_batch({"start": [0, 0]})
        chunks = substring_dedup._split_at_anchors(
            batch, data, bounds, window=100, span=64
        )
        return [
            start - len(prefix)
            for segments in chunks
            for start in segments.start[segments.owner == 1]
        ]

    assert get_split_offsets(b"") == get_split_offsets(b"x" * 12_345)

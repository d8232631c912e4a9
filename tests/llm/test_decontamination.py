import random

import pytest

from gaugeline.llm.decontamination import (
    BLOOM_FILTER_SLOTS,
    OverlapConfig,
    find_contamination,
)
from tests.llm.corpora import documents, lower_ascii, make_unique_text, split_words
from tests.support import make_df, records, values

LOWER_CASE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return make_df(
        spark,
        "item_id bigint, text string",
        ({"item_id": item_id, "text": text} for item_id, text in items),
    )


def brute_force_overlap(text, items, config):
    def make_shingles(words):
        return [
            words[i : i + config.shingle_words]
            for i in range(max(len(words) - config.shingle_words, 0) + 1)
        ]

    words = split_words(lower_ascii(text), LOWER_CASE_WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(lower_ascii(item_text), LOWER_CASE_WORD_PATTERN)
        size = min(len(item_words), config.window_words)
        for item_start in range(len(item_words) - size + 1 if size else 0):
            item_shingles = make_shingles(item_words[item_start : item_start + size])
            for start in range(len(words) - size + 1):
                n_matches = sum(
                    a == b
                    for a, b in zip(
                        item_shingles, make_shingles(words[start : start + size])
                    )
                )
                if 100 * n_matches >= config.min_containment_pct * len(item_shingles):
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    "overlap, filter_slots",
    [
        (OverlapConfig(), BLOOM_FILTER_SLOTS),
        (OverlapConfig(6, 2), BLOOM_FILTER_SLOTS),
        (OverlapConfig(8, 2, min_containment_pct=70), BLOOM_FILTER_SLOTS),
        (OverlapConfig(), 1),
    ],
)
def test_hits_match_brute_force(spark, many_partitions, overlap, filter_slots):
    rng = random.Random(overlap.window_words)

    def make_random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [
        *enumerate(
            [None, "", "?!", "É", *map(make_random_text, (3, 4, 5, 7, 12, 13, 14, 30))]
        ),
        (None, make_random_text(6)),
    ]
    texts = [
        None,
        "",
        "é É",
        *(make_random_text(rng.randrange(50)) for _ in range(60)),
        *(text for _, text in items),
    ]
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, items * 2), overlap, filter_slots
    )
    for text, row in zip(texts, records(result_df, "doc_id"), strict=True):
        hit_positions = [
            pos
            for span in row["hit_spans"]
            for pos in range(span["start"], span["end"])
        ]
        assert (row["n_words"], hit_positions, row["item_ids"]) == brute_force_overlap(
            text, items, overlap
        )
        assert row["n_hit"] == len(hit_positions)


def test_contamination_requires_five_percent_overlap_and_thirteen_word_match(spark):
    item_words = make_unique_text(20, "item").split()
    texts = [
        " ".join([*item_words[2:15], make_unique_text(n_words - 13, 1)])
        for n_words in (260, 261)
    ]
    texts += [" ".join(item_words[:12]), " ".join(reversed(item_words))]
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, [(1, " ".join(item_words))])
    )
    assert values(result_df, "n_hit", "doc_id") == [13, 13, 0, 0]
    assert values(result_df, "contaminated", "doc_id") == [True, False, False, False]


def test_empty_benchmark_flags_no_documents(spark):
    (row,) = records(
        find_contamination(documents(spark, ["two words"]), benchmark(spark, []))
    )
    assert (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]) == (
        2,
        0,
        [],
        False,
    )

import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from gaugeline.llm import queries, tokenizing
from gaugeline.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from gaugeline.llm.token_files import read_tokens, write_tokens
from tests.llm.corpora import documents, make_unique_text, load_sample_rows
from tests.support import get_data_dir, records


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts, name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("vocabulary", [1, 2, 49_408, MAX_VOCABULARY])
@pytest.mark.parametrize("size", [0, 1, 513, 70_001])
def test_block_encoding_round_trips(vocabulary, size):
    rng = np.random.default_rng(size)
    for ids in (
        rng.integers(vocabulary, size=size),
        (vocabulary - rng.zipf(1.3, size)) % vocabulary,
    ):
        assert np.array_equal(decode_block(encode_block(ids, vocabulary)), ids)


def test_each_context_order_improves_compression():
    def bits_per_id(ids):
        return 8 * len(encode_block(np.array(ids), 64)) / len(ids)

    rng = np.random.default_rng(1)
    first, second = rng.integers(32, size=(2, 100_000))
    assert bits_per_id(first % 4) < 2.3
    # Every second ID is determined by the previous one, saving half of the six bits, apart from per-lane overhead.
    assert bits_per_id(np.column_stack((first, 32 + first)).ravel()) < 3.2
    # Every third ID is determined by the previous two together, but not by either alone.
    assert (
        bits_per_id(
            np.column_stack(
                (first % 16, 16 + second % 16, 32 + (first + second) % 16)
            ).ravel()
        )
        < 4.3
    )


def test_decode_block_detects_corruption():
    block = encode_block(np.arange(300), 300)
    # Synthetic blocks, deliberately corrupted for this test.
    flipped = (
        block[:pos] + bytes([block[pos] ^ 4]) + block[pos + 1 :]
        for pos in range(len(block))
    )
    for corrupt_block in (b"", block[:-1], *flipped):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_encode_block_rejects_out_of_vocabulary_id():
    with pytest.raises(ValueError, match="within the vocabulary"):
        encode_block(np.array([3]), 3)


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 20_000)
    parts = [
        *"aB.,'s1 \t\n\r\x0b\x0c\x1c\x85\xa0\0!<|>;",
        "\u0301",
        "\u0338",
        "\u2003",
        "Σ",
        "İ",
        "😀",
    ]
    parts += ["'ll", "<|endoftext|>", "word"]
    with open(get_tokenizer_path(), encoding="utf-8") as file:
        encoder = tokenizing.TextEncoder(file.read(), by_word=True)
        rng = random.Random(1)
    for extra in ["", "", "", f"a {tokenizing.RARE_WORD_PLACEHOLDER} b", "", ""]:
        texts = [
            extra,
            *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)),
        ]
        ids, ends = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            text_ids.tolist() for text_ids in np.split(ids, ends[:-1])
        ] == encode_texts(texts)


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_order_across_blocks(
    spark, many_partitions, tmp_path, name, by_word
):
    texts = [
        None,
        "",
        " ",
        make_unique_text(30_000, 0),
        *(make_unique_text(40, seed) for seed in range(60)),
    ]
    rows = [
        {"doc_id": None, "text": "first"},
        *({"doc_id": 3 * n - 9, "text": text} for n, text in enumerate(texts)),
    ]
    rows.append(rows[-1])
    docs_df = documents(spark, random.Random(1).sample(rows, len(rows))).withColumn(
        "digest", lit("mine")
    )
    write_tokens(
        docs_df,
        str(tmp_path / "ids"),
        get_tokenizer_path(name),
        1,
        block_ids=500,
        by_word=by_word,
    )
    actual = records(read_tokens(spark, str(tmp_path / "ids")), "start")
    expected = encode_texts([row["text"] for row in rows], name)
    assert [row["doc_id"] for row in actual] == [row["doc_id"] for row in rows]
    assert [row["ids"] for row in actual] == [[*ids, 1] for ids in expected]
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(len(ids) + 1 for ids in expected[:-1]),
    ]
    parts = pq.read_table(tmp_path / "ids")["part"].to_pylist()
    assert len(parts) > len(set(parts)) > 1


def test_sample_documents_round_trip_with_matching_checksums(spark):
    expected_ids = [
        np.array([*ids, 1], "<u4")
        for ids in encode_texts(row["text"] for row in load_sample_rows())
    ]
    rows = records(queries.token_round_trip(spark, get_data_dir("sf0.001")), "doc_id")
    starts = accumulate(map(len, expected_ids), initial=0)
    expected_rows = [
        (start, len(ids), zlib.crc32(ids)) for start, ids in zip(starts, expected_ids)
    ]
    assert [tuple(row.values())[1:] for row in rows] == expected_rows


def test_empty_input_returns_no_rows(spark):
    assert queries.tokenized(documents(spark, [])).count() == 0


def test_read_tokens_fails_on_corrupt_file(spark, tmp_path):
    write_tokens(
        documents(spark, ["some words"]),
        str(tmp_path / "good"),
        get_tokenizer_path(),
        1,
    )
    # Deliberately truncated for this test.
    corrupt_df = spark.read.parquet(str(tmp_path / "good")).withColumn(
        "coded", col("coded").substr(1, 30)
    )
    corrupt_df.write.parquet(str(tmp_path / "bad"))
    with pytest.raises(PythonException, match="checksum"):
        read_tokens(spark, str(tmp_path / "bad")).collect()

"""Write a corpus as range-coded token ids, and read it back.

A token directory holds Parquet files, which Spark commits safely on any file system, with one row per block of whole
documents. ``part`` is the index of the ``doc_id`` range partition and ``offset`` is the number of token ids before the
block in that partition. ``doc_ids`` and ``lengths`` list the block's documents, and ``coded`` holds its ``n_ids`` token
ids in the format of ``range_coder``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from gaugeline.llm.frames import select_keyed_texts
from gaugeline.llm.joins import skew_safe_join
from gaugeline.llm.range_coder import (
    CorruptBlockError,
    checksum,
    decode_block,
    encode_block,
)
from gaugeline.llm.tokenizing import TextEncoder, worker_encoder
from gaugeline.session import checkpointed, ship_package_to_workers

BLOCK_SCHEMA = "part int, offset long, n_ids long, doc_ids array<long>, lengths array<long>, coded binary"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
TEXT_BYTES_PER_BATCH = 4 << 20

# Blocks are large and already compressed, so row groups are kept small and their size is checked after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = 1 << 21,
    by_word: bool = False,
) -> None:
    """Tokenize every text, append ``end_id`` and write the token ids to the new directory ``path`` in ``doc_id`` order.

    A block ends with the document that brings it to at least ``block_ids`` tokens, so a very long text is never split
    across blocks. See ``TextEncoder`` for ``by_word``. ``tokenizer_file`` is read once and broadcast to the executors.

    A null or empty text produces only ``end_id``. Null document ids sort first, and a hash of the text breaks ties
    between equal ids. Duplicate rows are preserved. Empty input produces a directory with no blocks. Other columns are
    ignored.
    """
    ship_package_to_workers(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    doc_id = col("document.doc_id").cast("long").alias("doc_id")
    texts = select_keyed_texts(docs).select(
        doc_id, "document.digest", make_valid_utf8("text").alias("text")
    )
    sorted_texts = texts.repartitionByRange("doc_id", "digest").sortWithinPartitions(
        "doc_id", "digest"
    )
    encode_fn = partial(
        _encode_partition,
        definition=definition,
        by_word=by_word,
        end_id=end_id,
        block_ids=block_ids,
    )
    sorted_texts.mapInArrow(encode_fn, BLOCK_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode a token directory into ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, optionally, ``ids``.

    ``start`` is the number of tokens in all preceding documents. A checksum mismatch in any block fails the job.
    """
    ship_package_to_workers(spark)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    part_sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    part_start = F.sum("n_ids").over(Window.orderBy("part")) - col("n_ids")
    blocks_with_start = skew_safe_join(
        blocks,
        checkpointed(part_sizes.select("part", part_start.alias("part_start"))),
        ["part"],
    )
    schema = f"{DOCUMENT_SCHEMA}, ids array<int>" if with_ids else DOCUMENT_SCHEMA
    return blocks_with_start.mapInArrow(
        partial(_decode_blocks, with_ids=with_ids), schema
    )


def _encode_partition(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    by_word: bool,
    end_id: int,
    block_ids: int,
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer threading by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = worker_encoder(definition.value, by_word)
    offset = 0
    for documents in _pack_blocks(
        _tokenize_batches(batches, encoder, end_id), block_ids
    ):
        ids = documents["ids"].flatten().to_numpy()
        bounds = [0, len(documents)]
        lengths = documents["ids"].value_lengths().cast(pa.int64())
        block = {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "offset": [offset],
            "n_ids": [len(ids)],
            "doc_ids": pa.ListArray.from_arrays(bounds, documents["doc_id"]),
            "lengths": pa.ListArray.from_arrays(bounds, lengths),
            "coded": [encode_block(ids, max(encoder.vocabulary, end_id + 1))],
        }
        yield pa.record_batch(block)
        offset += len(ids)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        while len(batch):
            n_rows = (
                np.searchsorted(
                    np.cumsum(pc.binary_length(batch["text"])), TEXT_BYTES_PER_BATCH
                )
                + 1
            )
            chunk, batch = batch[:n_rows], batch[n_rows:]
            ids, ends = encoder.encode(chunk["text"])
            bounds = np.concatenate(([0], ends)) + np.arange(len(chunk) + 1)
            id_lists = pa.ListArray.from_arrays(bounds, np.insert(ids, ends, end_id))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": id_lists})


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while (
            n_rows := np.searchsorted(
                np.cumsum(buffer["ids"].value_lengths()), block_ids
            )
            + 1
        ) <= len(buffer):
            yield buffer[:n_rows]
            buffer = buffer[n_rows:]
    if buffer is not None and len(buffer):
        yield buffer


def _decode_blocks(
    batches: Iterator[pa.RecordBatch], with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for block in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        ids, bounds = decode_block(block["coded"]), np.cumsum([0, *block["lengths"]])
        if not len(ids) == bounds[-1] == block["n_ids"]:
            raise CorruptBlockError("The block's documents don't add up to its ids.")
        documents = {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "start": block["part_start"] + block["offset"] + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids_crc32": [
                checksum(doc_tokens) for doc_tokens in np.split(ids, bounds[1:-1])
            ],
        }
        if with_ids:
            documents["ids"] = pa.ListArray.from_arrays(bounds, ids)
        yield pa.record_batch(documents)

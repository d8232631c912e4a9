"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_data_dir, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def documents(spark: SparkSession, rows: Iterable[Mapping | str | None]) -> DataFrame:
    """Build a DataFrame from texts or row mappings, defaulting ``doc_id`` to the row index and ``source`` to "web"."""
    row_dicts = (row if isinstance(row, Mapping) else {"text": row} for row in rows)
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        ({"doc_id": n, "source": "web", **row} for n, row in enumerate(row_dicts)),
    )


def load_sample_rows(name: str = "documents") -> list[dict]:
    return pq.read_table(f"{get_data_dir('sf0.001')}/{name}.parquet").to_pylist()


def make_unique_text(n_words: int, seed: object) -> str:
    """Generate deterministic random words that are very unlikely to overlap with those of another seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=7)) for _ in range(n_words)
    )


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()

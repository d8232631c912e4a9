"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
directory containing ``documents.parquet`` and ``benchmark.parquet``. Every stage except the last preserves the columns
of ``docs``, regardless of their names. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeline.llm import mixing, queries
from gaugeline.llm.decontamination import find_contamination
from gaugeline.llm.frames import stored, temp_column_name
from gaugeline.llm.quality import judge_documents
from gaugeline.llm.simhash import drop_near_duplicates


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), repetitive, or from low-quality sources."""
    return _apply_row_filter(docs, lambda df: judge_documents(df).where("kept"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, exact copies and repeated rows, keep one row: that with the smallest id."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with the benchmark is 5% or more."""
    benchmark = queries.read_input(spark, sf_dir, "benchmark")
    return _apply_row_filter(
        docs, lambda df: find_contamination(df, benchmark).where(~col("contaminated"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero to three copies of each."""
    return _apply_row_filter(
        docs,
        lambda df: mixing.explode_copies(mixing.plan_mix(df, queries.SOURCE_WEIGHTS)),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, to token files and return each row's location, length and checksum."""
    return queries.tokenized(docs)


STAGES = [
    ("quality_rules", keep_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet in the shared directory."""
    docs = queries.read_input(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _apply_row_filter(
    docs: DataFrame, row_filter: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``row_filter`` and preserve the input columns. Extra columns get temporary names to avoid collisions."""
    safe_names = [
        name if name in ("doc_id", "text", "source") else temp_column_name()
        for name in docs.columns
    ]
    return row_filter(docs.toDF(*safe_names)).select(*safe_names).toDF(*docs.columns)

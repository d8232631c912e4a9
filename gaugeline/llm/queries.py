"""Predefined queries that each run one operator with production settings on a full table and return per-row results.

Text outputs are reported as hashes. Call the operators directly to get the full text.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from gaugeline.llm import chat, licenses, mixing, personal_data, token_files
from gaugeline.llm.decontamination import find_contamination
from gaugeline.llm.frames import select_evaluated_once
from gaugeline.llm.line_dedup import remove_boilerplate
from gaugeline.llm.quality import judge_documents
from gaugeline.llm.simhash import group_near_duplicates
from gaugeline.llm.substring_dedup import remove_repeats
from gaugeline.session import create_run_path
from gaugeline.sources.files import Folder

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SMALL_FILE_BYTES = 128 << 20
SOURCE_WEIGHTS = mixing.cyclic_weights((1, 2, 3))


def read_input(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read an input table. A single small file is repartitioned across all cores to avoid running as one task."""
    table = Folder(spark, f"{data_dir}/{name}.parquet")
    df = spark.read.parquet(table.path)
    is_single_small_file = table.is_file() and table.size() <= SMALL_FILE_BYTES
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if is_single_small_file
        else df
    )


def get_duckdb_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the query ``name``."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from every document."""
    cleaned_df = remove_boilerplate(read_input(spark, data_dir))
    n_removed = size("removed_lines").cast("long")
    return cleaned_df.select(
        "doc_id", n_removed.alias("n_removed_lines"), col("clean_text").alias("text")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's position, length and checksum."""
    return tokenized(read_input(spark, data_dir))


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as token files to a new subdirectory of the shared directory and read back per-document metadata."""
    path = create_run_path(docs.sparkSession, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_tokens(docs, path, tokenizer_file, EOS_TOKEN_ID, by_word=True)
    return token_files.read_tokens(docs.sparkSession, path, with_ids=False)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families declared in each document."""
    scanned_df = licenses.scan_licenses(
        read_input(spark, data_dir), licenses.train_classifier(spark)
    )
    confirmed_findings = F.filter(
        "license_findings", lambda finding: finding["confirmed"]
    )
    return scanned_df.select(
        "doc_id",
        "license",
        array_join("license_families", ",").alias("families"),
        F.round(array_max(confirmed_findings["probability"]), 3).alias("probability"),
        size("license_findings").cast("long").alias("n_proposed"),
        size(confirmed_findings).cast("long").alias("n_confirmed"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 1, 2, 3."""
    plan_df = mixing.plan_mix(read_input(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = col("size") * col("copies")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    clustered_df = group_near_duplicates(read_input(spark, data_dir))
    return clustered_df.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring that occurred earlier and return per-document removal statistics."""
    deduplicated_df = remove_repeats(read_input(spark, data_dir))
    n_spans = size("removed_spans").cast("long").alias("n_spans")
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether the document and its source pass the quality rules."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_df = judge_documents(read_input(spark, data_dir))
    return quality_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "host_failure_rate",
        "host_rejected",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    contamination_df = find_contamination(
        read_input(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    n_items = size("item_ids").cast("long").alias("n_items")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in each document, with counts and a digest for the kinds that are always reported."""
    base_kinds = [
        recognizer.kind for recognizer in personal_data.RECOGNIZERS if recognizer.always
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return personal_data.find_personal_data(read_input(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format flat conversations, parse the formatted text, and summarize each conversation's turns and loss mask."""
    formatted_df = chat.format_reply_trees(chat.turns_to_reply_trees(turns))
    parsed_df = select_evaluated_once(
        formatted_df,
        "conv_id",
        "formatted",
        chat.parse_turns(col("formatted")).alias("turns"),
        array_join(
            chat.extract_loss_texts(col("formatted"), col("loss_spans")), ""
        ).alias("loss"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )

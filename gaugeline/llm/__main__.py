"""Apply one training-data operator to a Parquet table and write the result to a new directory."""

from __future__ import annotations

import json
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeline.cli import run_command
from gaugeline.cli.options import INPUT_OPTION, OUTPUT_OPTION, Commands, option
from gaugeline.llm import (
    chat,
    decontamination,
    licenses,
    line_dedup,
    mixing,
    quality,
    simhash,
)
from gaugeline.llm.personal_data import find_personal_data
from gaugeline.llm.substring_dedup import remove_repeats
from gaugeline.llm.token_files import write_tokens

commands = Commands()

URL_OPTION = option(
    "--url",
    "a column of URLs whose domains are the sites; by default the column source names them",
)


@commands.add("quality", INPUT_OPTION, OUTPUT_OPTION, URL_OPTION)
def _quality(spark: SparkSession, args: Namespace) -> None:
    """Add quality metrics, per-host filter results and the kept column."""
    host = quality.extract_domain(args.url) if args.url else "source"
    quality.judge_documents(_read_input(spark, args), host).write.parquet(args.output)


@commands.add(
    "boilerplate",
    INPUT_OPTION,
    OUTPUT_OPTION,
    URL_OPTION,
    option("--min-sites", "the spread that counts", type=int, default=10),
)
def _boilerplate(spark: SparkSession, args: Namespace) -> None:
    """Add clean_text, with boilerplate lines that appear on many sites removed."""
    site = quality.extract_domain(args.url) if args.url else "source"
    line_dedup.remove_boilerplate(
        _read_input(spark, args), site, args.min_sites
    ).write.parquet(args.output)


@commands.add(
    "near-duplicates",
    INPUT_OPTION,
    OUTPUT_OPTION,
    option("--max-distance", "in bits", type=int, default=4),
)
def _near_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Keep one document of each group of near duplicates."""
    simhash.drop_near_duplicates(
        _read_input(spark, args), max_distance=args.max_distance
    ).write.parquet(args.output)


@commands.add(
    "repeats",
    INPUT_OPTION,
    OUTPUT_OPTION,
    option("--window", "the shortest repeat, in bytes", type=int, default=100),
)
def _repeats(spark: SparkSession, args: Namespace) -> None:
    """Add kept_text, with duplicate substrings removed after their first occurrence."""
    remove_repeats(_read_input(spark, args), args.window).drop("kept").write.parquet(
        args.output
    )


@commands.add(
    "contamination",
    INPUT_OPTION,
    OUTPUT_OPTION,
    option("--benchmark", "Parquet with item_id and text", required=True),
)
def _contamination(spark: SparkSession, args: Namespace) -> None:
    """Add the benchmark passages found in each document and the contaminated column."""
    benchmark = spark.read.parquet(args.benchmark)
    decontamination.find_contamination(
        _read_input(spark, args), benchmark
    ).write.parquet(args.output)


@commands.add(
    "licenses",
    INPUT_OPTION,
    OUTPUT_OPTION,
    option("--examples", "Parquet with text, family and origin to learn from"),
)
def _licenses(spark: SparkSession, args: Namespace) -> None:
    """Add the license families that each document declares."""
    model = licenses.train_classifier(
        spark, spark.read.parquet(args.examples) if args.examples else None
    )
    licenses.scan_licenses(_read_input(spark, args), model).write.parquet(args.output)


@commands.add("personal-data", INPUT_OPTION, OUTPUT_OPTION)
def _personal_data(spark: SparkSession, args: Namespace) -> None:
    """Add the spans of personal data and masked_text."""
    find_personal_data(_read_input(spark, args)).write.parquet(args.output)


@commands.add(
    "mix",
    INPUT_OPTION,
    OUTPUT_OPTION,
    option(
        "--weights",
        'a JSON object such as {"web": 1, "books": 3}',
        type=json.loads,
        required=True,
    ),
    option(
        "--share",
        "the size of the mix as a share of all words",
        type=float,
        default=1.0,
    ),
)
def _mix(spark: SparkSession, args: Namespace) -> None:
    """Upsample and downsample documents to match the given source weights."""
    mix_plan = mixing.plan_mix(
        _read_input(spark, args), mixing.named_weights(args.weights), args.share
    )
    mixing.explode_copies(mix_plan).write.parquet(args.output)


@commands.add(
    "chat",
    INPUT_OPTION,
    OUTPUT_OPTION,
    option("--paths", "how many paths of each tree to take", type=int, default=1),
)
def _chat(spark: SparkSession, args: Namespace) -> None:
    """Format reply trees, or flat conversations if the table has no parent_id."""
    input_df = _read_input(spark, args)
    messages = (
        input_df
        if "parent_id" in input_df.columns
        else chat.turns_to_reply_trees(input_df)
    )
    chat.format_reply_trees(messages, args.paths).write.parquet(args.output)


@commands.add(
    "tokens",
    INPUT_OPTION,
    OUTPUT_OPTION,
    option("--tokenizer", "a JSON file of the tokenizers library", required=True),
    option("--end-id", "the id that ends each document", type=int, required=True),
    option(
        "--by-word",
        "the tokenizer drops white space, so each word needs encoding only once",
        action="store_true",
    ),
)
def _tokens(spark: SparkSession, args: Namespace) -> None:
    """Write range-coded token ids ordered by doc_id."""
    write_tokens(
        _read_input(spark, args),
        args.output,
        args.tokenizer,
        args.end_id,
        by_word=args.by_word,
    )


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(*args.input)


def main(argv: Sequence[str] | None = None) -> None:
    run_command("gaugeline.llm", __doc__, commands, argv)


if __name__ == "__main__":
    main()

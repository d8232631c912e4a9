"""Tests that non-broadcast joins return the same results and spread hot keys across tasks."""

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from gaugeline.llm import mixing
from gaugeline.llm.joins import BROADCAST_ROWS_SETTING, skew_safe_join, salted_join
from gaugeline.llm.line_dedup import remove_boilerplate
from gaugeline.llm.quality import judge_documents
from gaugeline.llm.queries import tokenized
from gaugeline.llm.simhash import group_near_duplicates
from gaugeline.llm.substring_dedup import remove_repeats
from tests.llm.corpora import documents, make_unique_text
from tests.support import assert_same_rows, records, settings, values

NO_BROADCAST = {BROADCAST_ROWS_SETTING: -1}
OPERATORS = {
    "lines": lambda docs: remove_boilerplate(docs, min_sites=3),
    "quality": judge_documents,
    "mixing": lambda docs: mixing.plan_mix(docs, mixing.cyclic_weights([1, 2])),
    "near duplicates": lambda docs: group_near_duplicates(docs, tile_size=16),
    "repeats": lambda docs: remove_repeats(docs, max_group=8),
    "tokens": tokenized,
}


def make_skewed_df(spark, n_rows):
    """Build a skewed DataFrame in which a third of the rows have key 0 and a third have a null key."""
    return spark.range(n_rows).withColumn(
        "key", expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, many_partitions, how):
    skewed_df = make_skewed_df(spark, 600)
    lookup_df = spark.range(400).select(
        expr("nullif(id div 2, 7)").alias("key"), col("id").alias("value")
    )
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_handles_empty_input(spark):
    assert salted_join(
        make_skewed_df(spark, 0), spark.range(5).toDF("key"), ["key"], "left"
    ).isEmpty()


def test_hot_and_null_keys_are_spread_across_partitions(spark, many_partitions):
    n_rows, n_partitions = 60_000, 40
    with settings(
        spark, {**NO_BROADCAST, "spark.sql.shuffle.partitions": n_partitions}
    ):
        joined_df = skew_safe_join(
            make_skewed_df(spark, n_rows),
            spark.range(n_rows).selectExpr("id key", "id v"),
            ["key"],
            "left",
        )
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == n_rows and len(partition_sizes) == n_partitions
    assert max(partition_sizes) < 2.5 * n_rows / n_partitions


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_same_results_with_broadcast_disabled(spark, name):
    shared_text = make_unique_text(30, "shared")
    texts = [
        (
            shared_text
            if n % 3 == 0
            else f"{make_unique_text(n, n)}\n{shared_text}\n{make_unique_text(5, -n)}"
        )
        for n in range(60)
    ]
    sources = ["hot", "hot", None, "a", "b"]
    docs = documents(
        spark,
        [
            {"text": text, "source": sources[n % 5]}
            for n, text in enumerate([None, *texts])
        ],
    )
    expected = records(OPERATORS[name](docs), "doc_id")
    with settings(spark, NO_BROADCAST):
        assert records(OPERATORS[name](docs), "doc_id") == expected

import math
import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from gaugeline.llm import queries
from gaugeline.llm.frames import with_prefix_sum
from gaugeline.llm.mixing import explode_copies, named_weights, plan_mix, cyclic_weights
from tests.llm.corpora import documents
from tests.support import assert_same_rows, get_data_dir, make_df, records, values


def make_sized_docs(source, *sizes):
    return [{"source": source, "text": "w " * size} for size in sizes]


def collect_targets(plan_df):
    return {row["source"]: row["target"] for row in records(plan_df)}


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    # In code point order the weights are Z 1, a 2, ～ 3, 😀 1 and null 2. Source a hits its cap only after the first redistribution.
    rows = [
        *make_sized_docs("Z", 500),
        *make_sized_docs("a", 90),
        *make_sized_docs("～", 10),
        *make_sized_docs("😀", 0),
        *make_sized_docs(None, 400),
    ]
    plan_df = plan_mix(documents(spark, rows), cyclic_weights([1, 2, 3]))
    assert collect_targets(plan_df) == pytest.approx(
        {"Z": 700 / 3, "a": 270, "～": 30, "😀": 0, None: 1400 / 3}
    )
    assert values(plan_df.where("source IN ('a', '～', '😀')"), "copies", "source") == [
        3,
        3,
        0,
    ]


def test_oversized_budget_caps_every_weighted_source(spark):
    docs = documents(
        spark,
        [*make_sized_docs("a", 5), *make_sized_docs("b", 7), *make_sized_docs(None, 1)],
    )
    assert collect_targets(
        plan_mix(docs, named_weights({"a": 1, None: 4}), total_share=9)
    ) == {"a": 15, "b": 0, None: 3}


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(
    spark, many_partitions
):
    rng = random.Random(1)
    doc_counts = {"hot": 3000, "b": 400, "c": 700, None: 900}
    sizes = {
        source: [int(rng.paretovariate(2) * 9) for _ in range(count)]
        for source, count in doc_counts.items()
    }
    rows = [
        row for source in doc_counts for row in make_sized_docs(source, *sizes[source])
    ]
    docs = documents(spark, rows)
    weights = cyclic_weights([1, 2, 3])
    plan_df = plan_mix(docs, weights)
    results = records(plan_df)
    for source in doc_counts:
        source_rows = [row for row in results if row["source"] == source]
        rate = source_rows[0]["target"] / source_rows[0]["source_size"]
        assert {row["copies"] for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert (
            abs(sum(row["copies"] for row in source_rows) - rate * len(source_rows)) < 1
        )
        assert abs(
            sum(row["copies"] * row["size"] for row in source_rows)
            - source_rows[0]["target"]
        ) < max(row["size"] for row in source_rows)
    assert_same_rows(plan_mix(docs.repartition(5), weights), plan_df)
    assert values(plan_mix(docs, weights, seed=1), "copies", "doc_id") != values(
        plan_df, "copies", "doc_id"
    )


def test_mix_upsamples_and_drops_rows(spark):
    docs = documents(
        spark, [*make_sized_docs("rare", 2), *make_sized_docs("unwanted", 4)]
    )
    mixed_df = explode_copies(plan_mix(docs, named_weights({"rare": 1})))
    assert [(row["doc_id"], row["copy"]) for row in records(mixed_df, "copy")] == [
        (0, 0),
        (0, 1),
        (0, 2),
    ]


def test_sample_source_targets_sum_to_total_word_count(spark):
    mix_df = queries.source_mix(spark, get_data_dir("sf0.001"))
    assert sum(collect_targets(mix_df).values()) == pytest.approx(
        sum(values(mix_df, "size"))
    )
    assert mix_df.where("taken > 3 * size OR target > 3 * source_size").isEmpty()


def test_prefix_sum_carries_across_range_partitions(spark, many_partitions):
    rows = [{"kind": None if n % 7 else "rare", "n": n} for n in range(500)]
    result_df = with_prefix_sum(
        make_df(spark, "kind string, n bigint", rows),
        "total",
        col("n"),
        ["kind"],
        ["n"],
    )
    assert values(result_df.where("kind IS NULL"), "total", "n") == list(
        accumulate(n for n in range(500) if n % 7)
    )

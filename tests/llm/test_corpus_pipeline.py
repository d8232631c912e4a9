from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import documents, make_unique_text
from tests.support import make_df, records

BENCHMARK_ITEM = make_unique_text(20, "item")
ROWS = [
    *(None, "", "too short", "the same five words again " * 9),
    *[{"doc_id": 4, "text": make_unique_text(2000, 4)}] * 2,
    {"doc_id": 6, "text": f"{make_unique_text(2000, 4)} and"},
    {"doc_id": 7, "text": f"{make_unique_text(80, 7)} {BENCHMARK_ITEM}"},
    {"doc_id": 8, "text": make_unique_text(20_000, 8)},
    {"doc_id": None, "text": make_unique_text(20, 9), "source": None},
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_df(
        spark, "item_id bigint, text string", [{"item_id": 1, "text": BENCHMARK_ITEM}]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def test_stages_handle_edge_cases_and_preserve_input_columns(spark, folder):
    conflicting_cols = ("kept", "component_id", "contaminated", "size", "copy")
    docs, stage_counts = (
        documents(spark, ROWS).withColumns(
            {name: lit("mine") for name in conflicting_cols}
        ),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "source", *conflicting_cols]
        assert docs.select(*conflicting_cols).distinct().collect() == [
            ("mine",) * len(conflicting_cols)
        ]
        stage(spark, docs, str(folder)).write.parquet(str(folder / name))
        docs = spark.read.parquet(str(folder / name))
        stage_counts.append(Counter(row["doc_id"] for row in records(docs)))
    filtered, deduplicated, decontaminated, mixed, tokenized = stage_counts
    assert filtered == {4: 2, 6: 1, 7: 1, 8: 1, None: 1}
    assert deduplicated == {4: 1, 7: 1, 8: 1, None: 1}
    assert decontaminated == {4: 1, 8: 1, None: 1}
    assert mixed == tokenized == {4: 1, 8: 1, None: 3}


@pytest.mark.parametrize("rows, doc_ids", [(ROWS, [None, None, None, 4, 8]), ([], [])])
def test_pipeline_produces_contiguous_token_offsets(spark, folder, rows, doc_ids):
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    result = records(corpus_pipeline.run(spark, str(folder)), "start")
    assert [row["doc_id"] for row in result] == doc_ids
    assert [row["start"] for row in result] == [
        0,
        *accumulate(row["n_tokens"] for row in result),
    ][:-1]

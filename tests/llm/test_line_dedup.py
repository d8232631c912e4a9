import pytest
from pyspark.sql.functions import (
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    sequence,
    xxhash64,
)

from gaugeline.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from tests.llm.corpora import documents
from tests.support import records, values


def test_removes_only_lines_meeting_min_sites_threshold(spark):
    rows = [
        {"source": "a", "text": "menu\nown\n\npair\n menu\r"},
        {"source": "b", "text": "pair\n\nmenu\nMenu\n"},
        {"source": None, "text": "menu"},
        *[{"source": None, "text": "refrain\n\nrefrain"}] * 5,
    ]
    cleaned = records(remove_boilerplate(documents(spark, rows), min_sites=3), "doc_id")
    assert [row["clean_text"] for row in cleaned] == [
        "own\n\npair",
        "pair\n\nMenu\n",
        "",
        *["refrain\n\nrefrain"] * 5,
    ]
    assert [row["removed_lines"] for row in cleaned[:4]] == [[0, 4], [2], [0], []]


@pytest.mark.parametrize("sketch_bits", [6, 12])
def test_exact_counts_resolve_hll_estimates_near_threshold(
    spark, many_partitions, sketch_bits
):
    site_counts_df = spark.range(1).select(
        explode(lit([1, 50, *range(990, 1011), 5000])).alias("line")
    )
    lines_df = site_counts_df.withColumn(
        "n", explode(sequence(lit(1), "line"))
    ).withColumn("site", xxhash64("line", "n"))
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    estimates_df = lines_df.groupBy("line").agg(estimate.alias("estimate"))
    assert not estimates_df.where("(estimate >= 1000) != (line >= 1000)").isEmpty()
    boilerplate_df = find_boilerplate_lines(
        lines_df.union(lines_df).repartition(4), 1000, sketch_bits
    )
    assert values(boilerplate_df, "line") == [*range(1000, 1011), 5000]

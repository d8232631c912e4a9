"""Remove boilerplate lines that appear on many different sites."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    when,
    xxhash64,
    zip_with,
)

from gaugeline.llm.frames import (
    join_document_results,
    select_evaluated_once,
    select_keyed_texts,
    stored,
)
from gaugeline.llm.joins import skew_safe_join
from gaugeline.llm.text import WORD_PATTERN, bind_once, text_or_empty
from gaugeline.session import checkpointed

# Estimates within this many standard errors of the threshold are verified with an exact count.
# A HyperLogLog sketch with k registers has a relative standard error of 1.04 / sqrt(k).
SKETCH_MARGIN_STDDEVS = 6

_TRIM_CHARS = " \t\x0b\x0c\r"


def remove_boilerplate(
    docs: DataFrame,
    site: str | Column = "source",
    min_sites: int = 10,
    sketch_bits: int = 12,
) -> DataFrame:
    """Add ``clean_text``, without lines found on at least ``min_sites`` sites, and their indices as ``removed_lines``.

    Lines are split on line feeds, indexed from 0 and compared after trimming whitespace. Every occurrence of a
    boilerplate line is removed. Only distinct sites count, not repetitions within a site. Blank lines are kept.

    Null text is treated as empty, and all null sites count as one site. The ``min_sites`` threshold is inclusive.
    Duplicate rows do not affect site counts and get the same result. Empty input yields empty output, and existing
    output columns are overwritten.
    """
    site_key = xxhash64(site)
    lines = stored(_hash_lines(select_keyed_texts(docs, site=site_key)), "hashed-lines")
    removed = skew_safe_join(
        lines,
        checkpointed(find_boilerplate_lines(lines, min_sites, sketch_bits)),
        ["line"],
        "left_semi",
    )
    line_numbers = removed.groupBy("document").agg(
        sort_array(collect_set("number")).alias("removed_lines")
    )
    joined = join_document_results(docs, line_numbers, site_key).withColumn(
        "removed_lines", coalesce("removed_lines", array())
    )
    return joined.withColumn(
        "clean_text", _remove_lines(text_or_empty(), col("removed_lines"))
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the ``line`` values that occur with at least ``min_sites`` distinct ``site`` values.

    Each task shuffles one HyperLogLog sketch per line regardless of site cardinality, and the aggregation merges them.
    Only lines whose estimate is within the error margin of the threshold are counted exactly.
    """
    margin = math.ceil(
        min_sites * SKETCH_MARGIN_STDDEVS * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias(
        "estimate"
    )
    candidates = checkpointed(
        lines.groupBy("line").agg(estimate).where(col("estimate") >= min_sites - margin)
    )
    above_margin = col("estimate") > min_sites + margin
    borderline = skew_safe_join(
        lines, candidates.where(~above_margin).select("line"), ["line"], "left_semi"
    )
    exact_counts = borderline.groupBy("line").agg(
        count_distinct("site").alias("n_sites")
    )
    return (
        candidates.where(above_margin)
        .select("line")
        .union(exact_counts.where(col("n_sites") >= min_sites).select("line"))
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    lines = select_evaluated_once(texts, "*").select(
        "*", posexplode(split("text", "\n")).alias("number", "content")
    )
    line_hash = xxhash64(btrim("content", lit(_TRIM_CHARS)))
    return lines.where(col("content").rlike(WORD_PATTERN)).select(
        "document", "site", "number", line_hash.alias("line")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def slice_between_removed(lines: Column) -> Column:
        lower_bounds = array_prepend(line_numbers, -1)
        upper_bounds = array_append(line_numbers, size(lines))
        return zip_with(
            lower_bounds,
            upper_bounds,
            lambda lower, upper: F.slice(lines, lower + 2, upper - lower - 1),
        )

    remaining = flatten(bind_once(split(text, "\n"), slice_between_removed))
    return when(size(line_numbers) == 0, text).otherwise(array_join(remaining, "\n"))

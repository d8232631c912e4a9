"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gaugeline.llm.frames import (
    join_document_results,
    select_keyed_texts,
    with_prefix_sum,
)
from gaugeline.llm.joins import skew_safe_join
from gaugeline.llm.text import WORD_PATTERN, index_range
from gaugeline.session import checkpointed

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

# Expected copy counts are summed as decimals so that the result does not depend on partitioning.
_DECIMAL_TYPE = "decimal(16, 9)"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key ``None`` matches the null source."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = coalesce(*cases, lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Assign the weights in ``pattern`` round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", col("source").isNull())
        ranked = with_prefix_sum(flagged, "rank", lit(1), [], ["unnamed", "source"])
        weight = get(
            lit([float(weight) for weight in pattern]),
            ((col("rank") - 1) % len(pattern)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies``.

    A budget of ``total_share`` times the total word count is allocated to sources by weight. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed. Within a source, the cumulative sum of
    expected copies is shifted by a seeded offset, and a document gets one copy per integer its interval crosses.
    Documents are sorted by size, so a source deviates from its target by less than its largest document.

    Null or empty text has size 0. A null source is treated as a separate source, and a source with no words or zero
    weight gets no copies. Ties in size are broken by a seeded hash. Duplicate rows all count toward their source size
    and get the same number of copies. Empty input yields empty output, and existing output columns are overwritten.
    """
    source = col("source")
    size = regexp_count("text", lit(WORD_PATTERN)).cast("long")
    doc_sizes = select_keyed_texts(docs, source=source).groupBy(
        "document", source, size.alias("size")
    )
    doc_sizes = checkpointed(doc_sizes.agg(count("*").alias("n_rows"))).withColumn(
        "words", col("size") * col("n_rows")
    )
    sources = checkpointed(
        weighting(doc_sizes.groupBy(source).agg(F.sum("words").alias("source_size")))
    )
    # Wrap the source in a struct to make the join null-safe.
    join_key = {"boxed_source": struct(source)}
    targets = checkpointed(
        _with_target_sizes(sources, total_share, max_repeats)
        .withColumns(join_key)
        .drop("source")
    )
    with_targets = skew_safe_join(
        doc_sizes.withColumns(join_key), targets, list(join_key)
    ).drop(*join_key)

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0)).cast(
        _DECIMAL_TYPE
    )
    with_tiebreaker = with_targets.withColumn("draw", xxhash64("document", lit(seed)))
    cumulative = with_prefix_sum(
        with_tiebreaker,
        "reached",
        expected_copies,
        ["source"],
        ["words", "draw", "document"],
    )
    offset = (pmod(xxhash64(source, lit(seed)), lit(10**9)) / 10**9).cast(_DECIMAL_TYPE)
    copies = floor(col("reached") + offset) - floor(
        col("reached") - expected_copies + offset
    )
    results = cumulative.select(
        "document", "size", "source_size", "target", copies.cast("int").alias("copies")
    )
    return join_document_results(docs, results, source)


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row of the ``plan_mix`` output ``copies`` times, adding a zero-based ``copy`` index."""
    return mix_plan.withColumn("copy", explode(index_range(col("copies"))))


def _with_target_sizes(
    sources: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        aggs = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
            F.min(weight),
        )
        total_words, capped_words, uncapped_weight, min_weight = (
            value or 0 for value in sources.agg(*aggs).first()
        )
        if min_weight < 0:
            raise ValueError("Weights must not be negative.")
        next_words_per_weight = (
            (total_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = next_words_per_weight

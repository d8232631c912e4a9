"""Detect benchmark contamination in documents using a set similarity join with prefix filtering.

Each sliding window of a benchmark item is a set of (shingle, offset) pairs. A passage that meets the containment
threshold must include one of the window's rarest shingles (its prefix), so only those are joined to the documents.
Candidates whose window would extend outside the document are dropped, and the rest are verified on the actual words.

Matching scans the texts once and never shuffles them: a fixed-size Bloom filter selects the candidate positions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gaugeline.llm.frames import (
    join_document_results,
    select_evaluated_once,
    select_keyed_texts,
    stored,
)
from gaugeline.llm.joins import salted_join
from gaugeline.llm.text import (
    index_range,
    listed,
    lower_ascii,
    shingle_at,
    text_or_empty,
    extract_words,
)
from gaugeline.operators.lookup import lookup_join
from gaugeline.session import checkpointed

# Matches runs of any characters except ASCII punctuation, whitespace and control characters.
PLAIN_WORD_PATTERN = (
    f"[^{listed(chr(code) for code in range(128) if not chr(code).isalnum())}]+"
)

# Each slot holds 64 bits. The false positive rate stays around 1% for up to six benchmark shingles per slot.
BLOOM_FILTER_SLOTS = 1 << 20
BLOOM_BITS_PER_TOKEN = 4


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching benchmark windows and flagging a document as contaminated."""

    window_words: int = 13
    shingle_words: int = 5
    # Percentage of a window's shingles that must match at the same offsets; 100 requires an exact match.
    min_containment_pct: int = 100
    min_hit_pct: int = 5

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words
            and 0 < self.min_containment_pct <= 100
        ):
            raise ValueError(
                "A shingle must fit into a window, and containment lies above 0 and up to 100."
            )

    def n_shingles(self, window: Column) -> Column:
        return greatest(size(window) - self.shingle_words + 1, lit(1))

    def n_required(self, window: Column) -> Column:
        return ceil(self.n_shingles(window) * self.min_containment_pct / 100)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    filter_slots: int = BLOOM_FILTER_SLOTS,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` (word offsets, end exclusive), ``item_ids`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item shorter than a window forms a single window.
    Every word inside a matched window counts as a hit, and the ``min_hit_pct`` threshold is inclusive.
    ``filter_slots`` caps the number of Bloom filter rows broadcast; too low a value affects runtime but not results.

    Null and empty texts on either side have no words and never match. An item with a null ID produces hits but is
    omitted from ``item_ids``. Duplicate documents get the same result, and duplicate items count once. An empty
    benchmark flags no documents. Empty input yields empty output, and existing output columns are overwritten.
    """
    item_windows = checkpointed(_item_windows(benchmark, config))
    shingles = checkpointed(
        _window_shingles(item_windows.select("window").distinct(), config)
    )
    postings = stored(
        _build_postings(select_keyed_texts(docs), shingles, config, filter_slots),
        "benchmark-postings",
    )
    matched = postings.where(col("token").isNotNull())
    occurrences = checkpointed(
        _find_occurrences(
            matched, _select_prefix_shingles(shingles, matched, config), config
        )
    )

    item_matches = salted_join(
        occurrences.select("document", "window"), item_windows, ["window"]
    )
    doc_items = item_matches.groupBy("document").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    word_counts = (
        postings.where(col("position") == 0).select("document", "n_words").distinct()
    )
    joined = word_counts.join(_merge_hit_spans(occurrences), "document", "left").join(
        doc_items, "document", "left"
    )
    n_words = col("n_words").cast("long")
    n_hit = coalesce("n_hit", lit(0))
    results = joined.select(
        "document",
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        coalesce("hit_spans", array()).alias("hit_spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= config.min_hit_pct * n_words)).alias(
            "contaminated"
        ),
    )
    return join_document_results(docs, results)


def _words() -> Column:
    return extract_words(lower_ascii(text_or_empty()), PLAIN_WORD_PATTERN).alias(
        "words"
    )


def _shingle_hash(
    words: Column, start: Column, width: Column, config: OverlapConfig
) -> Column:
    """Hash the shingle at ``start``. ``width`` is below ``shingle_words`` only for items shorter than a shingle."""
    return xxhash64(
        *(when(width > i, get(words, start + i)) for i in range(config.shingle_words))
    )


def _item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    items = select_evaluated_once(benchmark, "item_id", _words()).where(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - config.window_words + 1, lit(1)))
    window = F.slice("words", col("start"), config.window_words)
    return (
        items.withColumn("start", explode(starts))
        .select("item_id", window.alias("window"))
        .distinct()
    )


def _window_shingles(windows: DataFrame, config: OverlapConfig) -> DataFrame:
    window = col("window")
    width = least(size(window), lit(config.shingle_words))
    offset = explode(index_range(config.n_shingles(window)))
    exploded = windows.select(window, width.alias("width"), offset.alias("offset"))
    return exploded.withColumn(
        "token", _shingle_hash(window, col("offset"), col("width"), config)
    )


def _bloom_filter_bits(token: Column) -> Column:
    """Return the token's bitmask within its Bloom filter slot, derived from the upper 32 bits of its hash."""
    bit_indices = (
        shiftright(token, 32 + 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOOM_BITS_PER_TOKEN)
    )
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), bit) for bit in bit_indices),
    )


def _build_postings(
    texts: DataFrame, shingles: DataFrame, config: OverlapConfig, filter_slots: int
) -> DataFrame:
    """Scan the texts once and return each position that may match a benchmark shingle, with its context words.

    Position 0 of every document is always included to carry the word count, with a null ``token`` if it has no match.
    """
    words = col("words")
    position = col("position")
    widths = sorted(
        {config.shingle_words, *shingles.agg(collect_set("width")).first()[0]}
    )
    slot = pmod("token", lit(filter_slots))
    mask = _bloom_filter_bits(col("token"))
    bloom_filter = shingles.groupBy(slot.alias("slot")).agg(
        bit_or(mask).alias("set_bits")
    )
    candidates = (
        select_evaluated_once(texts, "document", _words())
        .withColumn("width", explode(lit(widths)))
        .withColumn(
            "position",
            explode(sequence(lit(0), greatest(size(words) - col("width"), lit(0)))),
        )
        .withColumn("token", _shingle_hash(words, position, col("width"), config))
        .join(
            broadcast(bloom_filter),
            (slot == col("slot")) & (mask.bitwiseAND(col("set_bits")) == mask),
            "left",
        )
        .where(col("slot").isNotNull() | (position == 0))
        .withColumn("token", when(col("slot").isNotNull(), col("token")))
    )
    # A shingle shorter than shingle_words covers its entire item, so it needs no surrounding context.
    radius = when(
        col("width") == config.shingle_words, config.window_words - config.shingle_words
    ).otherwise(0)
    n_before = least(position, radius)
    context = when(
        col("token").isNotNull(),
        F.slice(words, position - n_before + 1, n_before + col("width") + radius),
    )
    return candidates.select(
        "document",
        size(words).alias("n_words"),
        position,
        "token",
        n_before.alias("lead"),
        context.alias("context"),
    )


def _select_prefix_shingles(
    shingles: DataFrame, postings: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, taking one more than the allowed mismatches."""
    token_counts = postings.groupBy("token").agg(count("*").alias("frequency"))
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "token", "offset"
    )
    ranked = lookup_join(shingles, token_counts, ["token"], "left").withColumn(
        "rank", row_number().over(by_frequency)
    )
    prefix_length = (
        config.n_shingles(col("window")) - config.n_required(col("window")) + 1
    )
    prefixes = ranked.where(
        (col("rank") <= prefix_length) & col("frequency").isNotNull()
    )
    return prefixes.select("token", "window", "offset")


def _find_occurrences(
    postings: DataFrame, prefixes: DataFrame, config: OverlapConfig
) -> DataFrame:
    window = col("window")
    start = col("position") - col("offset")
    end = start + size(window)
    candidates = salted_join(postings, prefixes, ["token"]).where(
        (start >= 0) & (end <= col("n_words"))
    )
    passage = F.slice("context", col("lead") - col("offset") + 1, size(window)).alias(
        "passage"
    )
    aligned = select_evaluated_once(
        candidates, "document", window, start.alias("start"), end.alias("end"), passage
    )

    def matches_at(offset: Column) -> Column:
        expected, actual = (
            shingle_at(words, offset, config.shingle_words)
            for words in (window, col("passage"))
        )
        return expected == actual

    n_contained = size(F.filter(index_range(config.n_shingles(window)), matches_at))
    return aligned.where(n_contained >= config.n_required(window)).drop("passage")


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent occurrences into spans and count the words they cover."""
    by_position = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = occurrences.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    with_span_ids = flagged.withColumn("span", count_if("opens").over(by_position))
    spans = with_span_ids.groupBy("document", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("document").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("hit_spans"),
    )

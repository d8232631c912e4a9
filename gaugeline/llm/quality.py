"""Document-level quality rules and host-level quality filtering."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from gaugeline.llm.frames import (
    join_document_results,
    select_evaluated_once,
    select_keyed_texts,
)
from gaugeline.llm.joins import skew_safe_join
from gaugeline.llm.text import (
    WORD_PATTERN,
    array_sum,
    index_range,
    bind_once,
    shingle_at,
    extract_words,
)
from gaugeline.session import checkpointed

SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents and hosts.

    The base rules (word count and repetition) reject a document directly. The symbol and duplicate-line rules
    also trigger on legitimate tables and poetry, so they only contribute to the host's failure rate.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_pct: int = 20
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    max_host_failure_rate: float = 0.5
    # A host is rejected only if its failure rate exceeds the threshold by this many posterior standard deviations.
    host_certainty: float = 2.0
    # Lower and upper bounds on the prior's effective sample size, in documents.
    prior_weight: tuple[float, float] = (2.0, 1000.0)


def judge_documents(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, ``failed_rules``, ``base_failed``, host-level results and ``kept`` to each document.

    ``host`` is a column or an expression such as ``extract_domain("url")``. Each host's failure rate is shrunk
    towards the corpus rate using a beta prior fitted to all hosts, so a host is not rejected on a tiny sample. A
    document is kept if it passes the base rules and its host is not rejected.

    Null or empty text has no words and fails. Only the base rules apply to documents with a null host. Values
    equal to a threshold pass. Duplicate rows count once per host. Empty input returns an empty DataFrame, and
    existing columns with the output names are overwritten.
    """
    host = col(host) if isinstance(host, str) else host
    host_key = when(host.isNotNull(), xxhash64(host))
    signals = checkpointed(
        _compute_quality_signals(
            select_keyed_texts(docs, host=host_key), rules
        ).distinct()
    )
    joined_df = skew_safe_join(
        signals, checkpointed(_evaluate_hosts(signals, rules)), ["host"], "left"
    )
    is_rejected = coalesce("host_rejected", lit(False))
    results_df = joined_df.withColumns(
        {"host_rejected": is_rejected, "kept": ~col("base_failed") & ~is_rejected}
    )
    return join_document_results(docs, results_df.drop("host"), host_key)


def extract_domain(url: str | Column) -> Column:
    """Return a URL's lowercase hostname without a leading ``www.`` or ``m.``, or null if it cannot be parsed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def fit_beta_prior(
    host_counts_df: DataFrame, weight_bounds: tuple[float, float]
) -> tuple[float, float]:
    """Estimate alpha and beta from each host's ``n_failed`` and ``n_documents`` using the method of moments.

    Overdispersion in the host failure rates gives the within-host correlation, which determines the prior's weight.
    """
    n_docs = col("n_documents").cast("double")
    n_failed = col("n_failed").cast("double")
    totals_df = host_counts_df.agg(
        count("*"),
        F.sum(n_docs),
        F.sum(n_failed),
        F.sum(n_docs * n_docs),
        F.sum(n_failed * n_failed / n_docs),
    )
    n_hosts, total_docs, total_failed, sum_squared_sizes, weighted_sum_squares = (
        totals_df.first()
    )
    if not n_hosts:
        return 1.0, 1.0
    mean = total_failed / total_docs
    variance = mean * (1 - mean)
    excess_dispersion = (
        weighted_sum_squares - total_docs * mean**2 - (n_hosts - 1) * variance
    )
    max_excess = variance * (
        total_docs - sum_squared_sizes / total_docs - (n_hosts - 1)
    )
    min_weight, max_weight = weight_bounds
    weight = (
        min(max(max_excess / excess_dispersion - 1, min_weight), max_weight)
        if excess_dispersion > 1e-9 * total_docs
        else max_weight
    )
    return mean * weight, (1 - mean) * weight


def _evaluate_hosts(signals: DataFrame, rules: QualityRules) -> DataFrame:
    count_exprs = count("*").alias("n_documents"), count_if(
        size("failed_rules") > 0
    ).alias("n_failed")
    host_counts_df = (
        signals.where(col("host").isNotNull()).groupBy("host").agg(*count_exprs)
    )
    alpha, beta = fit_beta_prior(host_counts_df, rules.prior_weight)
    posterior_weight = col("n_documents") + alpha + beta
    failure_rate = (col("n_failed") + alpha) / posterior_weight
    stddev = sqrt(failure_rate * (1 - failure_rate) / (posterior_weight + 1))
    is_rejected = (
        failure_rate - rules.host_certainty * stddev > rules.max_host_failure_rate
    )
    return host_counts_df.select(
        "host",
        failure_rate.alias("host_failure_rate"),
        is_rejected.alias("host_rejected"),
    )


def _compute_quality_signals(texts_df: DataFrame, rules: QualityRules) -> DataFrame:
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    split_df = select_evaluated_once(
        texts_df, "*", extract_words(col("text")).alias("words"), lines.alias("lines")
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words"), rules.repeat_window),
    }
    metrics_df = select_evaluated_once(
        split_df,
        "document",
        "host",
        *(expr.cast("long").alias(name) for name, expr in metrics.items()),
    )
    failure_conditions = {
        "too_short": col("n_words") < rules.min_words,
        "repetitive": 100 * col("n_repeat_words")
        > rules.max_repeat_pct * col("n_words"),
        "symbols": col("n_symbols") > rules.max_symbols_per_word * col("n_words"),
        "duplicate_lines": col("n_dup_lines")
        > rules.max_duplicate_line_share * col("n_lines"),
    }
    failed_rules = array_compact(
        array(
            *(when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    base_failed = failure_conditions["too_short"] | failure_conditions["repetitive"]
    return metrics_df.withColumns(
        {"failed_rules": failed_rules, "base_failed": base_failed}
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Each n-gram is packed into a long (hash in the high bits, start index in the low bits). Sorting these finds the
    few candidates that need a string comparison.
    """

    def pack_ngram(start: Column) -> Column:
        return (
            shiftleft(
                xxhash64(*(words[start + offset] for offset in range(ngram_size))), 32
            )
            + start
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            shingle_at(words, start, ngram_size).alias("window"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            transform(
                starts,
                lambda start, i: least(start - get(starts, i - 1), lit(ngram_size)),
            )
        )

    candidates = _filter_duplicate_entries(
        transform(index_range(size(words) - ngram_size + 1), pack_ngram),
        lambda packed: shiftright(packed, 32),
    )
    duplicates = _filter_duplicate_entries(
        transform(candidates, unpack_ngram), lambda entry: entry["window"]
    )
    return bind_once(sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose ``key`` occurs more than once. Sorting the entries must order them by ``key``."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key(entry).isin(
                [key(get(sorted_entries, i + offset)) for offset in (-1, 1)]
            ),
        )

    return bind_once(sort_array(entries), keep_adjacent_duplicates)

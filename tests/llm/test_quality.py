import random
from collections import Counter

import pytest

from gaugeline.llm.quality import fit_beta_prior, extract_domain, judge_documents
from tests.llm.corpora import documents, make_unique_text, split_words
from tests.support import make_df, records, values


def compute_expected_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeated_starts for offset in range(5)}
        ),
    }


def test_stats_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "A ", "b\n", "😀\t", "#|", "\n", "\r\n", "\xa0", "\x0b"]
    texts = [
        None,
        "",
        "x " * 6,
        *("".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(150)),
    ]
    for text, row in zip(
        texts, records(judge_documents(documents(spark, texts)), "doc_id"), strict=True
    ):
        assert row.items() >= compute_expected_stats(text).items()


def test_thresholds_are_inclusive(spark):
    def make_repetitive_text(n_words):
        return f"{make_unique_text(5, 'refrain')} {make_unique_text(n_words - 10, 0)} {make_unique_text(5, 'refrain')}"

    result_df = judge_documents(
        documents(
            spark,
            [
                make_unique_text(9, 1),
                make_unique_text(10, 1),
                make_repetitive_text(49),
                make_repetitive_text(50),
            ],
        )
    )
    assert values(result_df, "failed_rules", "doc_id") == [
        ["too_short"],
        [],
        ["repetitive"],
        [],
    ]
    assert values(result_df, "kept", "doc_id") == [False, True, False, True]


def test_rejects_entire_host_only_after_many_failures(spark):
    def make_pages(source, n_bad, n_good):
        texts = [make_unique_text(20, 0).replace(" ", " | ")] * n_bad + [
            make_unique_text(20, 0)
        ] * n_good
        return [{"source": source, "text": text} for text in texts]

    rows = [
        *make_pages("spam", 45, 5),
        *make_pages("unlucky", 2, 0),
        *make_pages(None, 45, 5),
    ]
    rows += [
        page for host in range(12) for page in make_pages(f"fine{host}", host % 3, 20)
    ]
    result_df = (
        judge_documents(documents(spark, rows))
        .select("source", "kept", "host_failure_rate")
        .distinct()
    )
    by_source = {row["source"]: row for row in records(result_df)}
    assert [source for source, row in by_source.items() if not row["kept"]] == ["spam"]
    assert (
        0.8 < by_source["spam"]["host_failure_rate"] < 0.9
        and by_source["unlucky"]["host_failure_rate"] < 0.65
    )
    assert (
        by_source[None]["host_failure_rate"] is None
        and by_source["fine0"]["host_failure_rate"] > 0
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(2)
    doc_counts = [rng.randrange(1, 80) for _ in range(4000)]
    failure_rates = [rng.betavariate(2, 8) for _ in doc_counts]
    hosts = [
        {"n_documents": n, "n_failed": sum(rng.random() < p for _ in range(n))}
        for n, p in zip(doc_counts, failure_rates)
    ]
    prior = fit_beta_prior(
        make_df(spark, "n_documents bigint, n_failed bigint", hosts), (1, 1000)
    )
    assert prior == pytest.approx((2, 8), rel=0.12)


def test_extracts_domain_from_url(spark):
    urls = [
        {"url": url}
        for url in (
            "https://WWW.Example.org:80/a?b",
            "http://m.example.org",
            "no url at all",
        )
    ]
    domains_df = make_df(spark, "url string", urls).withColumn(
        "domain", extract_domain("url")
    )
    assert values(domains_df, "domain", "url") == ["example.org", "example.org", None]

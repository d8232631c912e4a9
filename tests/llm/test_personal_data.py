"""Tests for PII detection and masking. All addresses and numbers are synthetic or published examples."""

import hashlib
import random
import re

from gaugeline.llm import queries
from gaugeline.llm.personal_data import RECOGNIZERS, find_personal_data
from tests.llm.corpora import DOCUMENT_SCHEMA, documents, load_sample_rows
from tests.support import get_data_dir, records, values


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_pii_spans_reference(text):
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def spans_of(spark, texts):
    return values(find_personal_data(documents(spark, texts)), "spans", "doc_id")


def generate_random_texts(count):
    rng = random.Random(1)
    fragments = [
        *"ab@@..  -+_(😀\n0123",
        "255",
        "256",
        "0" * 12,
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+48 601",
        "x@y.z",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(count)]


def test_optimized_patterns_match_reference(spark):
    texts = [None, "a@b.c_d@e.f", *generate_random_texts(1500)]
    for text, spans in zip(texts, spans_of(spark, texts), strict=True):
        assert [
            tuple(span.values())[:3]
            for span in spans
            if span["kind"] in REFERENCE_PII_RULES
        ] == find_pii_spans_reference(text)


def test_sample_document_spans_match_reference(spark):
    rows = records(
        queries.personal_data_spans(spark, get_data_dir("sf0.001")), "doc_id"
    )
    for row, spans in zip(
        rows,
        (find_pii_spans_reference(row["text"]) for row in load_sample_rows()),
        strict=True,
    ):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert sum(row[f"n_{kind}"] for kind in REFERENCE_PII_RULES) == len(spans)


def test_additional_recognizers_use_checksums_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.8)],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "IBAN: DE89370400440532013000": [("iban", 1.0)],
        "her SSN is 078-05-1120": [("ssn", 0.6)],
        "her SSN is 666-05-1120": [],
        "room 078-05-1120": [],
        "Call (202) 555-0143.": [("local_phone", 0.6)],
        "call about order 202-555-0143": [],
        "server 10.0.0.1": [("ip", 0.9)],
        "version 10.0.0.1": [("ip", 0.3)],
    }
    actual = [
        [(span["kind"], span["score"]) for span in spans]
        for spans in spans_of(spark, expected)
    ]
    assert dict(zip(expected, actual)) == expected


def test_masking_merges_overlapping_spans(spark):
    texts = [
        "\ufeff😀 root@10.0.0.1, \ufeff+48 601 234 567",
        "4111-1111-1111-1111é",
        "nothing",
        None,
    ]
    masked = values(
        find_personal_data(documents(spark, texts)), "masked_text", "doc_id"
    )
    assert masked == ["\ufeff😀 [EMAIL], \ufeff[PHONE]", "[CARD]é", "nothing", ""]


def test_masking_matches_reference(spark):
    nested_pii_text = "a1.2.3.4b5.6.7.8c@example.org and more"
    for row in records(
        find_personal_data(
            documents(spark, [nested_pii_text, *generate_random_texts(500)])
        )
    ):
        expected, cursor = "", 0
        for span in row["spans"]:
            if span["start"] >= cursor:
                expected += (
                    row["text"][cursor : span["start"]] + f"[{span['kind'].upper()}]"
                )
            cursor = max(cursor, span["end"])
        assert row["masked_text"] == expected + row["text"][cursor:]


def test_plan_evaluates_each_regex_once_without_shuffle(spark, capsys):
    docs = spark.read.parquet(f"{get_data_dir('sf0.001')}/documents.parquet")
    find_personal_data(docs).where("size(spans) > 0").explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("regexp_extract_all") == len(
        RECOGNIZERS
    )


def test_masks_streaming_input(spark, tmp_path):
    input_path = str(tmp_path / "arrived")
    output_path = str(tmp_path / "masked")
    documents(spark, ["write to ann@example.org", "nothing"]).write.parquet(input_path)
    stream_df = find_personal_data(
        spark.readStream.schema(DOCUMENT_SCHEMA).parquet(input_path)
    )
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.start(output_path).awaitTermination()
    assert values(spark.read.parquet(output_path), "masked_text", "doc_id") == [
        "write to [EMAIL]",
        "nothing",
    ]


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000,
        "a@b" + ".c" * 100_000,
        "é a@b.c" * 20_000,
    ]
    assert [len(spans) for spans in spans_of(spark, texts)] == [0, 0, 0, 1, 20_000]

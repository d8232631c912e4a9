"""Detect license families in documents by classifying paragraphs and confirming predictions against templates."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    element_at,
    exists,
    exp,
    explode,
    from_json,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gaugeline.llm.frames import (
    join_document_results,
    select_evaluated_once,
    select_keyed_texts,
)
from gaugeline.llm.license_texts import (
    UNKNOWN_FAMILY,
    generate_builtin_examples,
    templates,
)
from gaugeline.llm.text import (
    index_range,
    lower_ascii,
    shingle_at,
    text_or_empty,
    extract_words,
)
from gaugeline.session import checkpointed

PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r]*+\n|(?<=[.!?:])[ \t\r]*+\n|\n(?=\p{Lu}\p{Ll})"
NGRAM_WIDTHS = (1, 2, 3)
# N-grams made up entirely of these words carry no license signal and are excluded from the features.
STOP_WORDS = (
    *(
        "a",
        "an",
        "and",
        "are",
        "as",
        "at",
        "be",
        "by",
        "for",
        "from",
        "in",
        "is",
        "it",
        "of",
        "on",
        "or",
    ),
    *(
        "that",
        "the",
        "this",
        "to",
        "was",
        "with",
        "de",
        "der",
        "die",
        "la",
        "les",
        "los",
        "para",
        "und",
        "no",
    ),
)

_TEMPERATURES = np.geomspace(0.25, 4, 17)
_UNKNOWN_LOGIT_SHIFTS = np.linspace(-3, 3, 25)


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated multinomial logistic regression over binary word n-gram features, stored as plain lists."""

    families: list[str]
    ngrams: list[str]
    # One row per n-gram, with one weight per family.
    weights: list[list[float]]
    intercepts: list[float]
    held_out_accuracy: float


def train_classifier(
    spark: SparkSession,
    examples: DataFrame | None = None,
    max_examples: int = 50_000,
    max_ngrams: int = 20_000,
) -> LicenseModel:
    """Train the classifier on ``examples`` (``text``, ``family``, ``origin``), defaulting to the built-in examples.

    Uses up to ``max_examples`` labeled paragraphs, sampled by hash, and their ``max_ngrams`` most frequent n-grams.
    About 20% of the origins are held out, but never an entire family. The holdout set is used to choose the
    temperature and ``unknown`` logit shift that minimize log loss. Rows with a null family are ignored, and a null
    origin defaults to the text. Raises ``ValueError`` if the examples are insufficient for training and calibration.
    """
    if examples is None:
        builtin_rows = (example._asdict() for example in generate_builtin_examples())
        examples = _literal_table(
            spark, builtin_rows, "text string, family string, origin string"
        )
    sample = (
        examples.where(col("family").isNotNull())
        .orderBy(xxhash64("text"), "family")
        .limit(max_examples)
    )
    in_holdout = (
        pmod(xxhash64(coalesce(col("origin").cast("string"), text_or_empty())), lit(5))
        == 0
    )
    flagged = sample.withColumn(
        "held_out",
        in_holdout & ~bool_and(in_holdout).over(Window.partitionBy("family")),
    )
    tokenized = select_evaluated_once(
        flagged, "family", "held_out", _words(text_or_empty()).alias("words")
    )
    labeled = checkpointed(
        tokenized.select(
            "family", "held_out", _extract_ngrams(col("words")).alias("ngrams")
        )
    )

    train_df = labeled.where(~col("held_out"))
    counts = (
        train_df.select(explode("ngrams").alias("ngram"))
        .groupBy("ngram")
        .count()
        .where(col("count") > 2)
    )
    ngrams = [
        row.ngram for row in counts.orderBy(desc("count"), "ngram").take(max_ngrams)
    ]
    families = sorted(labeled.agg(collect_set("family")).first()[0])
    if UNKNOWN_FAMILY not in families or len(families) < 2:
        raise ValueError(
            f"Some examples must have the family {UNKNOWN_FAMILY!r}, and some another."
        )
    if not ngrams or labeled.where("held_out").isEmpty():
        raise ValueError(
            "The examples are too few, or of too few origins, to fit on some and calibrate on the rest."
        )
    vectorizer = CountVectorizerModel.from_vocabulary(
        ngrams, "ngrams", "features", binary=True
    )
    dataset = vectorizer.transform(labeled).withColumn(
        "label", array_position(lit(families), col("family")) - 1
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=3e-4, standardization=False, maxIter=60, tol=1e-4
    )
    lr_model = estimator.fit(dataset.where(~col("held_out")))

    predictions = (
        lr_model.transform(dataset.where("held_out"))
        .select("rawPrediction", "label")
        .collect()
    )
    logits = np.array([row.rawPrediction for row in predictions])
    labels = np.array([row.label for row in predictions])
    temperature, shifts = _fit_calibration(
        logits, labels, np.array(families) == UNKNOWN_FAMILY
    )
    return LicenseModel(
        families,
        ngrams,
        weights=(lr_model.coefficientMatrix.toArray().T / temperature).tolist(),
        intercepts=(lr_model.interceptVector.toArray() / temperature + shifts).tolist(),
        held_out_accuracy=float(
            np.mean((logits / temperature + shifts).argmax(axis=1) == labels)
        ),
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_template_share: float = 0.8,
) -> DataFrame:
    """Add ``license_findings``, the confirmed ``license_families`` and the most probable of those as ``license``.

    Each paragraph classified into a known family with at least ``min_probability`` becomes a finding. A finding is
    ``confirmed`` if the paragraph contains at least ``min_template_share`` of the n-grams in one of that family's
    names or notices.

    Documents with no confirmed finding, including those with null or empty text, get the license ``unknown``. Ties in
    probability go to the earlier paragraph. Duplicate rows get the same result. Empty input yields empty output, and
    existing output columns are overwritten.
    """
    spark = docs.sparkSession
    classified = _classify_paragraphs(
        _paragraph_features(select_keyed_texts(docs), model), model
    )
    candidates = classified.where(
        (col("family") != UNKNOWN_FAMILY) & (col("probability") >= min_probability)
    )
    shares = transform(
        "templates", lambda ids: size(array_intersect(ids, "features")) / size(ids)
    )
    max_share = coalesce(array_max(shares), lit(0.0))
    scored = candidates.join(
        broadcast(_template_features(spark, model)), "family", "left"
    ).withColumns(
        {"template_share": max_share, "confirmed": max_share >= min_template_share}
    )
    finding = struct(
        "paragraph", "family", "probability", "template_share", "confirmed"
    )
    doc_findings = scored.groupBy("document").agg(
        sort_array(collect_list(finding)).alias("license_findings")
    )

    findings = coalesce("license_findings", array())
    confirmed = F.filter(findings, lambda f: f["confirmed"])
    sort_keys = transform(
        confirmed,
        lambda f: struct(
            -f["probability"], f["paragraph"], f["family"].alias("family")
        ),
    )
    return join_document_results(docs, doc_findings).withColumns(
        {
            "license_findings": findings,
            "license_families": sort_array(array_distinct(confirmed["family"])),
            "license": coalesce(array_min(sort_keys)["family"], lit(UNKNOWN_FAMILY)),
        }
    )


def _words(text: Column) -> Column:
    return extract_words(
        replace(lower_ascii(text), lit("licence"), lit("license")),
        r"[a-z0-9\xC0-\x{24F}]+",
    )


def _extract_ngrams(words: Column) -> Column:
    def build_ngrams(width: int) -> Column:
        return transform(
            index_range(size(words) - width + 1),
            lambda start: shingle_at(words, start, width),
        )

    ngrams = array_distinct(concat(*map(build_ngrams, NGRAM_WIDTHS)))
    return F.filter(
        ngrams,
        lambda ngram: exists(split(ngram, " "), lambda word: ~word.isin(*STOP_WORDS)),
    )


def _ngram_hash(words: Column, start: Column, width: Column) -> Column:
    return xxhash64(
        *(when(width > i, get(words, start + i)) for i in range(max(NGRAM_WIDTHS)))
    )


def _extract_features(
    texts: DataFrame, keys: list[str], model: LicenseModel
) -> DataFrame:
    """Encode each ``text`` as the sorted vocabulary indices of its n-grams, dropping texts with no known n-gram."""
    words, width = col("words"), col("width")
    indexed_ngrams = posexplode(_literal(model.ngrams, "array<string>")).alias(
        "feature", "ngram"
    )
    vocab = (
        texts.sparkSession.range(1)
        .select(indexed_ngrams)
        .withColumn("words", split("ngram", " "))
    )
    vocab = vocab.select(
        "feature", _ngram_hash(words, lit(0), size(words)).alias("hash")
    )
    positions = (
        select_evaluated_once(texts, *keys, _words(col("text")).alias("words"))
        .withColumn("width", explode(lit(list(NGRAM_WIDTHS))))
        .withColumn("start", explode(index_range(size(words) - width + 1)))
    )
    matched = positions.join(
        broadcast(vocab), _ngram_hash(words, col("start"), width) == col("hash")
    )
    return matched.groupBy(*keys).agg(
        sort_array(collect_set("feature")).alias("features")
    )


def _paragraph_features(texts: DataFrame, model: LicenseModel) -> DataFrame:
    paragraphs = posexplode(split("text", PARAGRAPH_BREAK_PATTERN)).alias(
        "paragraph", "text"
    )
    return _extract_features(
        select_evaluated_once(texts, "*").select("document", paragraphs),
        ["document", "paragraph"],
        model,
    )


def _template_features(spark: SparkSession, model: LicenseModel) -> DataFrame:
    rows = (
        {"family": family, "template": text, "text": text}
        for family, text in templates()
    )
    texts = _literal_table(spark, rows, "family string, template string, text string")
    vectors = _extract_features(texts, ["family", "template"], model)
    return vectors.groupBy("family").agg(collect_list("features").alias("templates"))


def _classify_paragraphs(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    weights = _literal(model.weights, "array<array<double>>")
    logits = col("logits")
    logits_expr = aggregate(
        "features",
        _literal(model.intercepts, "array<double>"),
        lambda acc, feature: zip_with(
            acc, weights[feature], lambda total, weight: total + weight
        ),
    )
    softmax_denom = aggregate(
        logits, lit(0.0), lambda acc, logit: acc + exp(logit - array_max(logits))
    )
    family = element_at(
        lit(model.families), array_position(logits, array_max(logits)).cast("int")
    )
    scored = select_evaluated_once(paragraphs, "*", logits_expr.alias("logits"))
    return scored.withColumns({"family": family, "probability": 1 / softmax_denom})


def _fit_calibration(
    logits: np.ndarray, labels: np.ndarray, is_unknown: np.ndarray
) -> tuple[float, np.ndarray]:
    """Grid search the temperature and logit shifts by log loss. Label smoothing keeps separable data from diverging."""
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(is_unknown))[labels] * (1 - smoothing) + smoothing / len(
        is_unknown
    )

    def log_loss(params: tuple[float, float]) -> float:
        scaled = logits / params[0] + params[1] * is_unknown
        return -np.sum(
            targets * (scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True))
        )

    temperature, shift = min(
        product(_TEMPERATURES, _UNKNOWN_LOGIT_SHIFTS), key=log_loss
    )
    return temperature, shift * is_unknown


def _literal(value: object, schema: str) -> Column:
    """Encode a nested constant as a JSON literal so it becomes a single node in the query plan."""
    return from_json(lit(json.dumps(value)), schema)


def _literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        inline(_literal(list(rows), f"array<struct<{schema}>>"))
    )

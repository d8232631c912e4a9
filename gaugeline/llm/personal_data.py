"""Find and mask personal data: patterns propose spans, validators confirm them, and nearby words adjust the score.

Each row is handled on its own, so the corpus is read once, nothing is shuffled, and the input may be a stream.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    explode,
    flatten,
    forall,
    format_string,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from gaugeline.llm.frames import temp_column_name
from gaugeline.llm.text import (
    array_sum,
    bind_once,
    listed,
    running,
    slice_spans,
    text_or_empty,
)

SPAN_FIELDS = ("kind", "start", "end", "score")
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
# Context words suggesting that a matched number or address is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "sku",
    "isbn",
    "part",
    "tracking",
    "version",
    "build",
    "placeholder",
)

_EMAIL_LOCAL_CHAR = f"[{listed(string.ascii_letters + string.digits + '._%+-')}]"


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data. With ``always``, a confirmed span is reported whatever its context says."""

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    cues: tuple[str, ...]
    always: bool = False


def passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return array_sum(transform(split(reverse(digits), ""), luhn_term)) % 10 == 0


def passes_mod_97(code: Column) -> Column:
    """Check the ISO 13616 checksum: move the first four characters to the end, map letters to 10-35, test mod 97 == 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(code, lit(5)), left(code, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _accept_any_match(value: Column) -> Column:
    return value.isNotNull()


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(14, 19) & passes_luhn(
        _extract_digits(value)
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    code = replace(value, lit(" "))
    return length(code).between(15, 34) & passes_mod_97(code)


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


# Lookbehinds and possessive quantifiers don't change the matches. They keep matching linear and avoid stack overflows
# on long character runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _accept_any_match,
        score=0.8,
        cues=("mail", "email", "contact", "write"),
        always=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip,
        score=0.6,
        cues=("ip", "address", "host", "server", "client"),
        always=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card,
        score=0.7,
        cues=("card", "credit", "debit", "visa", "mastercard", "cvv", "expires"),
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone,
        score=0.6,
        cues=("phone", "tel", "call", "mobile", "fax"),
        always=True,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w{2})[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        _is_iban,
        score=0.8,
        cues=("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_ssn,
        score=0.3,
        cues=("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"[0-9(](?<![\w+(.-].)(?<![0-9] .)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{3,4}(?![\w-])",
        _accept_any_match,
        score=0.3,
        cues=("phone", "tel", "call", "mobile", "fax"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add ``spans`` (``kind``, ``start``, ``end``, ``score``) and ``masked_text``, with spans replaced by ``[KIND]``.

    Each recognizer uses leftmost non-overlapping matches. A match that fails validation is dropped, not shortened.
    Offsets are in code points with exclusive ends. Spans are sorted by start offset, then by recognizer order.
    Spans of different kinds may overlap, in which case they are merged into a single mask.

    Null or empty text yields no spans. ``min_score`` is inclusive. Duplicate rows get the same result.
    Empty input returns an empty DataFrame, and existing columns with the output names are overwritten.
    """
    text = text_or_empty()
    temp_col = temp_column_name()
    spans_by_kind = array(
        *(
            _find_spans(text, recognizer, rank, min_score)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    # Use a generator (explode) so the spans are evaluated once, however many downstream columns and filters use them.
    spans_df = docs.withColumn(
        temp_col, explode(array(sort_array(flatten(array_compact(spans_by_kind)))))
    )
    spans = transform(
        temp_col,
        lambda span: struct(*(span[field].alias(field) for field in SPAN_FIELDS)),
    )
    masked_text = when(size(temp_col) > 0, _mask_spans(text, col(temp_col))).otherwise(
        text
    )
    return spans_df.withColumns({"spans": spans, "masked_text": masked_text}).drop(
        temp_col
    )


def _find_spans(
    text: Column, recognizer: Recognizer, rank: int, min_score: float
) -> Column:
    """Return one recognizer's reportable spans, with struct fields in sort-key order, or null if nothing matches."""

    def build_span(value: Column, end: Column, context: Column) -> Column:
        fields = {
            "start": end - length(value),
            "rank": lit(rank),
            "end": end,
            "kind": lit(recognizer.kind),
            "score": _score_match(recognizer, context),
        }
        return when(
            recognizer.confirms(value),
            struct(*(field.alias(name) for name, field in fields.items())),
        )

    valid_spans = array_compact(
        _transform_matches(text, recognizer.pattern, build_span)
    )
    return (
        valid_spans
        if recognizer.always
        else F.filter(valid_spans, lambda span: span["score"] >= min_score)
    )


def _transform_matches(
    text: Column, pattern: str, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply ``func(value, end, context)`` to each match. End offsets are a cumulative sum of gap and match lengths."""

    def map_matches(matches: Column, gaps: Column) -> Column:
        def get_context(i: Column) -> Column:
            return concat_ws(
                " ",
                right(gaps[i], lit(CONTEXT_CHARS)),
                left(gaps[i + 1], lit(CONTEXT_CHARS)),
            )

        offset_deltas = transform(
            matches, lambda value, i: (length(gaps[i]) + length(value)).cast("long")
        )
        return bind_once(
            running(offset_deltas, operator.add),
            lambda ends: transform(
                matches, lambda value, i: func(value, ends[i], get_context(i))
            ),
        )

    def split_and_map(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            bind_once(split(text, pattern), lambda gaps: map_matches(matches, gaps)),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), lit(0)), split_and_map)


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else lit(0)
        )

    score = recognizer.score + CONTEXT_WEIGHT * (
        contains_any(recognizer.cues) - contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 2)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Mask ``spans`` by concatenating the unmasked segments, each followed by the label of the next span."""

    def build_segment(start: Column, end: Column, label: Column) -> Column:
        return struct(
            start.alias("start"), end.cast("long").alias("end"), label.alias("label")
        )

    def find_unmasked_segments(masked_until: Column) -> Column:
        def get_preceding_segment(span: Column, i: Column) -> Column:
            label = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= masked_until[i],
                build_segment(masked_until[i], span["start"], label),
            )

        last_segment = build_segment(
            element_at(masked_until, -1), length(text), lit("")
        )
        return concat(
            array_compact(transform(spans, get_preceding_segment)), array(last_segment)
        )

    def join_segments(segments: Column) -> Column:
        return array_join(
            zip_with(
                slice_spans(text, segments),
                segments,
                lambda part, segment: concat(part, segment["label"]),
            ),
            "",
        )

    return bind_once(
        bind_once(
            array_prepend(running(spans["end"], greatest), 0), find_unmasked_segments
        ),
        join_segments,
    )

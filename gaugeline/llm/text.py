"""Column expressions over texts, words and shingles."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def listed(characters: Iterable[str]) -> str:
    """Escape ASCII characters individually for a regex character class.

    Java matches individual characters with a lookup table, but tests ranges sequentially.
    """
    return "".join(rf"\x{ord(character):02x}" for character in characters)


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), lit(0))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z, so that hashes do not depend on the locale or Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def shingle_at(words: Column, position: Column, width: int) -> Column:
    """Join up to ``width`` words with spaces, starting at the zero-based ``position``."""
    return concat_ws(" ", *(get(words, position + offset) for offset in range(width)))


def index_range(count: Column) -> Column:
    """Return the array 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` reads it for each element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum. ``combine`` must be associative.

    Each pass doubles the stride, which costs O(n log n), whereas appending results one at a time would cost O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return bind_once(
        values,
        lambda bound: aggregate(
            index_range(ceil(log2(size(bound))).cast("int")), bound, scan_step
        ),
    )


def slice_spans(text: Column, spans: Column) -> Column:
    """Return the substring of ``text`` for each span, whose ``start`` and exclusive ``end`` are in code points.

    Slicing fixed-width UTF-32 bytes avoids scanning a long text from the beginning for every span.
    """

    def slice_span(utf32: Column, span: Column) -> Column:
        span_bytes = utf32.substr(
            (4 * span["start"] + 1).cast("int"),
            (4 * (span["end"] - span["start"])).cast("int"),
        )
        return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return bind_once(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda span: slice_span(utf32, span)),
    )

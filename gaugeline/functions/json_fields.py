"""Strict JSON parsing and typed field access, evaluated entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get_json_object,
    lit,
    regexp_replace,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

DOCUMENT_COLUMN = "document"

_PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([-0-9][-+.0-9eE]*+)'
_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class JsonValue:
    """Accessor for a path in a parsed document. ``read`` casts the value to a Spark type, returning null on failure."""

    read: Callable[[str], Column]

    def is_absent(self) -> Column:
        """Return whether the path is missing. An explicit JSON null counts as present."""
        return self.read("variant").isNull()

    def is_object(self) -> Column:
        return self.read("struct<_:variant>").isNotNull()

    def text(self) -> Column:
        """Cast any non-null value to a string, so that 7 and "7" compare equal."""
        return self.read("string")

    def string(self) -> Column:
        """Return a JSON string, or null for other types. Relies on only strings being castable to binary."""
        return self.read("binary").cast("string")

    def number(self, data_type: str = "double") -> Column:
        """Return a JSON number, or null for other types, including quoted numbers."""
        return when(self.string().isNull(), self.text().try_cast(data_type))

    def lenient_number(self, data_type: str = "double") -> Column:
        """Parse a JSON number or a plain decimal string such as "-12.50"; return null otherwise."""
        text = self.text()
        return when(
            text.rlike(_PLAIN_DECIMAL_PATTERN) | text.isNull() | self.string().isNull(),
            text.try_cast(data_type),
        )


def with_parsed_json(
    df: DataFrame, json_col: str, *, prunable: bool = False
) -> DataFrame:
    """Parse ``json_col`` for use with :func:`document` and :func:`field`. It must hold exactly one JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped
    in an array with its own hash appended as a sentinel. The sentinel is parsed as the second element only
    if nothing follows the value.

    Parsing is wrapped in a generator to stop Catalyst from inlining it into every filter on a field. With
    ``prunable`` it is a plain projection instead, which is pruned from plans that read no fields.
    """
    sentinel = xxhash64(json_col)
    parsed = try_parse_json(
        concat(lit("["), col(json_col), lit(","), sentinel.cast("string"), lit("]"))
    )
    is_single_value = try_variant_get(DOCUMENT_COLUMN, "$[1]", "bigint") == sentinel
    unvalidated_df = df.withColumn(
        DOCUMENT_COLUMN, parsed if prunable else explode(array(parsed))
    )
    return unvalidated_df.withColumn(
        DOCUMENT_COLUMN, when(is_single_value, col(DOCUMENT_COLUMN))
    )


def document() -> JsonValue:
    """Return the root value, which is absent if the input was not strictly valid JSON."""
    return JsonValue(partial(try_variant_get, DOCUMENT_COLUMN, "$[0]"))


def field(path: str) -> JsonValue:
    """Return the value at a dot-separated path in the document."""
    return JsonValue(partial(try_variant_get, DOCUMENT_COLUMN, f"$[0].{path}"))


def get_raw_text(json_col: str, key: str) -> Column:
    """Return the value at ``key`` as text, preserving the original formatting of numbers such as 15.0.

    Parsing normalizes numbers, so the rare payloads affected are reparsed with their numbers quoted.
    """
    value = field(key)
    needs_reparse = (
        col(json_col).rlike(rf'"{key}"\s*:\s*(-0|-?[0-9]+[.eE])')
        & value.number().isNotNull()
    )
    quoted_json = regexp_replace(json_col, _NEXT_NUMBER_PATTERN, '$1"$2"')
    return when(needs_reparse, get_json_object(quoted_json, f"$.{key}")).otherwise(
        value.text()
    )


def is_json() -> Column:
    """Return whether the input was strictly valid JSON."""
    return col(DOCUMENT_COLUMN).isNotNull()


def to_json_object(*columns: Column | str, keep_nulls: bool = False) -> Column:
    """Serialize columns to a JSON object, with timestamps in UTC at microsecond precision."""
    return to_json(
        struct(*columns),
        {**_WRITE_OPTIONS, "ignoreNullFields": str(not keep_nulls).lower()},
    )

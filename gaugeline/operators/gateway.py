"""Validate posted device events. A post is rejected if any of its events is invalid.

A post's events stay in a single row during validation, so accepting or rejecting it requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    flatten,
    forall,
    get,
    inline,
    isnotnull,
    length,
    lit,
    posexplode,
    rint,
    size,
    struct,
    transform,
    when,
)

from gaugeline.functions.json_fields import JsonValue, document, with_parsed_json

SINGLE_ENDPOINT = "/event"
BATCH_ENDPOINT = "/events/batch"


@dataclass(frozen=True)
class FieldRule:
    """Validation rule for one event field. ``bounds`` limit a number's value or a string's length.

    A field with a ``default`` may be absent but not null; an ``optional`` field may be either.
    """

    data_type: str
    bounds: tuple[float, float] | None = None
    vocabulary: tuple[str, ...] = ()
    optional: bool = False
    default: str | None = None

    def read(self, raw: JsonValue) -> Column:
        """Parse the value as a string or a double, returning null if it has the wrong type."""
        value = raw.string() if self.data_type == "string" else raw.lenient_number()
        return (
            value
            if self.default is None
            else when(raw.is_absent(), self.default).otherwise(value)
        )

    def objection(self, raw_text: Column, value: Column) -> Column:
        """Return the first applicable error reason ('missing', 'type' or 'range'), or null if the field is valid."""
        null_reason = lit("type")
        if self.default is None:
            null_reason = when(raw_text.isNotNull(), "type").otherwise(
                None if self.optional else "missing"
            )
        reason = when(value.isNull(), null_reason)
        if self.data_type == "int":
            reason = reason.when(value != rint(value), "type")
        if self.bounds:
            value_or_length = length(value) if self.data_type == "string" else value
            reason = reason.when(~value_or_length.between(*self.bounds), "range")
        if self.vocabulary:
            reason = reason.when(~value.isin(*self.vocabulary), "range")
        return reason


# Schema for posted device events. Temperatures are in kelvin, torque in Nm.
EVENT_RULES = {
    "device_id": FieldRule("string", (1, 50)),
    "lat": FieldRule("double", (-90, 90)),
    "lng": FieldRule("double", (-180, 180)),
    "air_temp": FieldRule("double", (290, 310)),
    "proc_temp": FieldRule("double", (300, 320)),
    "rpm": FieldRule("int", (1000, 3000)),
    "torque": FieldRule("double", (0, 100)),
    "vibration": FieldRule("double", (0, 2)),
    "ml_score": FieldRule("double", (0, 1)),
    "failure_type": FieldRule("string", (0, 50)),
    "severity": FieldRule("string", vocabulary=("OK", "WARNING", "CRITICAL")),
    "ts": FieldRule("string"),
    "event_type": FieldRule("string", default="telemetry"),
    "uptime_seconds": FieldRule("double", optional=True),
    "session_id": FieldRule("string", optional=True),
    "resolved_failure": FieldRule("string", optional=True),
    "delta_temp": FieldRule("double", optional=True),
    "power_w": FieldRule("double", optional=True),
}


def validate_posts(posts: DataFrame) -> DataFrame:
    """Add each post's typed ``events`` and validation errors (``problems``). A post with no errors is accepted."""
    fields_with_defaults = [
        name for name, rule in EVENT_RULES.items() if rule.default is not None
    ]
    fields_by_type = {
        "string": EVENT_RULES,
        "binary": EVENT_RULES,
        "variant": fields_with_defaults,
    }

    def parse_event(raw: Column) -> Column:
        return struct(
            *(
                rule.read(_get_field(raw, name)).alias(name)
                for name, rule in EVENT_RULES.items()
            )
        )

    def validate_event(raw_texts: Column, index: Column) -> Column:
        event = get("events", index)
        checks = (
            _build_validation_error(
                index, name, rule.objection(raw_texts[name], event[name])
            )
            for name, rule in EVENT_RULES.items()
        )
        return F.filter(array(*checks), lambda check: check["reason"].isNotNull())

    errors = when(
        forall("string", isnotnull), flatten(transform("string", validate_event))
    ).otherwise(array(_build_validation_error(lit(-1), "body", lit("shape"))))
    # The explode blocks pushdown of filters on the validation result, which would re-evaluate the checks.
    return (
        with_parsed_json(posts, "body")
        .withColumns(
            {
                data_type: _cast_events(data_type, names)
                for data_type, names in fields_by_type.items()
            }
        )
        .withColumn("events", transform(arrays_zip(*fields_by_type), parse_event))
        .select(*posts.columns, "events", explode(array(errors)).alias("problems"))
    )


def get_accepted_events(validated_posts: DataFrame) -> DataFrame:
    """Return one row per event of each accepted post, with the time the post was received as ``server_ts``."""
    events = validated_posts.where(size("problems") == 0).select(
        "post_id", "received_at", posexplode("events").alias("event_index", "event")
    )
    return events.selectExpr(
        "post_id",
        "event_index",
        *(
            f"CAST(event.{name} AS {rule.data_type}) AS {name}"
            for name, rule in EVENT_RULES.items()
        ),
        "received_at AS server_ts",
    )


def get_rejected_posts(validated_posts: DataFrame) -> DataFrame:
    """Return rejected posts as received, each with all its validation errors."""
    return validated_posts.where(size("problems") > 0).drop("events")


def explode_validation_errors(validated_posts: DataFrame) -> DataFrame:
    """Return one row per invalid field, to tell senders what to fix."""
    return validated_posts.select("post_id", inline("problems"))


def _cast_events(data_type: str, field_names: Iterable[str]) -> Column:
    """Read a post's events with the given fields cast to ``data_type``. Events that are not JSON objects become null."""
    event_schema = (
        f"struct<{', '.join(f'{name}: {data_type}' for name in field_names)}>"
    )
    single = array(document().read(event_schema))
    batch = document().read(f"array<{event_schema}>")
    return when(col("endpoint") == SINGLE_ENDPOINT, single).when(
        col("endpoint") == BATCH_ENDPOINT, batch
    )


def _get_field(event_by_type: Column, name: str) -> JsonValue:
    return JsonValue(lambda data_type: event_by_type[data_type][name])


def _build_validation_error(
    event_index: Column, field_name: str, reason: Column
) -> Column:
    return struct(
        event_index.alias("event_index"),
        lit(field_name).alias("field_name"),
        reason.alias("reason"),
    )

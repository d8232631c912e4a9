"""Parse raw responses from the three road APIs into events.

Each function returns every response from its API. ``problem`` is null for a valid response and otherwise holds
the rejection reason, so a job can publish valid events and report rejected responses in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from gaugeline.functions.exact import ExactNumber, round_ratio
from gaugeline.functions.json_fields import JsonValue, document, field, with_parsed_json

FAILED_REQUEST = "failed_request"
NOT_AN_OBJECT = "not_an_object"
BAD_FIELD = "bad_field"


def flow_events(responses: DataFrame) -> DataFrame:
    """Extract each point's speeds and compute congestion as the fractional drop from free-flow speed."""
    segment_field = field("flowSegmentData")
    speed_field, free_flow_field, travel_time_field = (
        field(f"flowSegmentData.{name}")
        for name in ("currentSpeed", "freeFlowSpeed", "currentTravelTime")
    )
    parsed_df = _parse_responses(responses, "flow").withColumns(
        {
            "speed": _number_or_default(speed_field, 1),
            "free": _number_or_default(free_flow_field, 1),
        }
    )
    current_speed, free_flow_speed = _to_figures("speed", "free")
    has_bad_field = (
        ~(segment_field.is_object() | segment_field.is_absent())
        | current_speed.is_missing()
        | free_flow_speed.is_missing()
    )
    free_flow_speed = free_flow_speed.unless(free_flow_speed.double < 1, 1)
    return parsed_df.select(
        "response_id",
        "nazwa",
        "lat",
        "lon",
        _number_or_default(speed_field, 0, "double").alias("predkosc_kmh"),
        _number_or_default(free_flow_field, 0, "double").alias("predkosc_free"),
        _number_or_default(travel_time_field, 0, "double").alias("zatrzymania"),
        round_ratio(
            free_flow_speed - current_speed, free_flow_speed, 2, half_even=True
        ).alias("poziom_korkow"),
        "polled_at",
        _rejection_reason(has_bad_field).alias("problem"),
    )


def route_events(responses: DataFrame) -> DataFrame:
    """Extract the first route's duration in minutes and distance in kilometres."""
    parsed_df = _parse_responses(responses, "route").withColumns(
        {
            name: field(f"routes[0].{name}").number("string")
            for name in ("duration", "distance")
        }
    )
    seconds, metres = _to_figures("duration", "distance")
    return parsed_df.select(
        "response_id",
        "nazwa",
        round_ratio(seconds, 60, 1, half_even=True).alias("czas_min"),
        round_ratio(metres, 1000, 1, half_even=True).alias("dystans_km"),
        "polled_at",
        _rejection_reason(seconds.is_missing() | metres.is_missing()).alias("problem"),
    )


def commute_events(responses: DataFrame) -> DataFrame:
    """Extract the first route's travel time with and without traffic, its traffic delay and its distance."""
    seconds, free_flow_seconds, metres = _to_figures(
        "seconds", "free_seconds", "metres"
    )
    free_flow_field = field("routes[0].summary.noTrafficTravelTimeInSeconds")
    parsed_df = (
        _parse_responses(responses, "commute")
        .withColumn(
            "seconds", field("routes[0].summary.travelTimeInSeconds").number("string")
        )
        .withColumn("free_seconds", _number_or_default(free_flow_field, col("seconds")))
        .withColumn(
            "metres", field("routes[0].summary.lengthInMeters").number("string")
        )
    )
    rejection_reason = _rejection_reason(
        seconds.is_missing() | free_flow_seconds.is_missing() | metres.is_missing()
    )
    return parsed_df.select(
        "response_id",
        "nazwa",
        "kierunek",
        round_ratio(seconds, 60, 2, half_even=True).alias("czas_min"),
        round_ratio(free_flow_seconds, 60, 2, half_even=True).alias("czas_free_min"),
        round_ratio(seconds - free_flow_seconds, 60, 2, half_even=True).alias(
            "opoznienie_min"
        ),
        round_ratio(metres, 1000, 2, half_even=True).alias("dystans_km"),
        "polled_at",
        when(col("http_status") < 400, rejection_reason)
        .otherwise(FAILED_REQUEST)
        .alias("problem"),
    )


def _parse_responses(responses: DataFrame, api: str) -> DataFrame:
    return with_parsed_json(responses.where(col("api") == api), "body")


def _to_figures(*names: str) -> list[ExactNumber]:
    return [ExactNumber.of(col(name)) for name in names]


def _number_or_default(
    value: JsonValue, default: Column | int, data_type: str = "string"
) -> Column:
    """Read a JSON number, using ``default`` only if the key is absent. Any non-numeric value yields null."""
    return coalesce(
        value.number(data_type), when(value.is_absent(), default).cast(data_type)
    )


def _rejection_reason(has_bad_field: Column) -> Column:
    return when(~document().is_object(), NOT_AN_OBJECT).when(has_bad_field, BAD_FIELD)

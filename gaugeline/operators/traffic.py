"""Congestion metrics for road measurement points."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gaugeline.functions.bands import CONGESTION_THRESHOLDS, band
from gaugeline.functions.clock import MINUTE, in_trailing_window
from gaugeline.functions.exact import (
    ExactNumber,
    alias_columns,
    round_ratio,
    partial_sum_aggregates,
)
from gaugeline.functions.json_fields import field, get_raw_text, with_parsed_json
from gaugeline.operators.ranking import newest
from gaugeline.operators.ticks import Ticks

CONGESTION_SPAN = 10 * MINUTE
POLL_TICKS = Ticks(2 * MINUTE)


def parse_measurements(raw_df: DataFrame) -> DataFrame:
    """Replace ``payload`` with typed columns. Unparseable fields become null, and no rows are dropped."""
    return with_parsed_json(raw_df, "payload").select(
        *(name for name in raw_df.columns if name != "payload"),
        get_raw_text("payload", "nazwa").alias("point_name"),
        field("lat").lenient_number().alias("lat"),
        field("lon").lenient_number().alias("lon"),
        field("predkosc_kmh").lenient_number().alias("speed_kmh"),
        field("predkosc_free").lenient_number().alias("free_speed_kmh"),
        field("poziom_korkow").lenient_number().alias("congestion"),
        field("poziom_korkow").lenient_number("string").alias("congestion_text"),
    )


def compute_window_sums(
    raw_df: DataFrame, ticks: Ticks = POLL_TICKS, span: timedelta = CONGESTION_SPAN
) -> DataFrame:
    """Compute partial sums per point name over the trailing ``span`` of each polling tick."""
    partial_sums = ticks.sums(
        parse_measurements(raw_df), span, by=["point_name"], **_partial_aggregates()
    )
    return partial_sums.withColumnRenamed("tick", "window_end")


def aggregate_congestion_windows(partial_sums: DataFrame) -> DataFrame:
    """Merge partial sums, which may include earlier results, and compute congestion per window and point."""
    totals_df = partial_sums.groupBy("window_end", "point_name").agg(
        *(F.sum(name).alias(name) for name in _partial_aggregates())
    )
    return totals_df.select(
        "*", _mean_percent(ExactNumber.summed("level_sum"), col("levels"))
    )


def congestion_map(
    raw_df: DataFrame, as_of: datetime, span: timedelta = CONGESTION_SPAN
) -> DataFrame:
    """Compute each point's mean congestion over the trailing ``span``, with its coordinates and colour band."""
    return (
        parse_measurements(raw_df.where(in_trailing_window("created_at", as_of, span)))
        .groupBy("point_name", "lat", "lon")
        .agg(*alias_columns(_partial_aggregates()))
        .select(
            "point_name",
            "lat",
            "lon",
            "samples",
            _mean_percent(ExactNumber.summed("level_sum"), col("levels")),
        )
        .withColumn("band", band(col("congestion_pct"), "green", CONGESTION_THRESHOLDS))
    )


def get_recent_measurements(raw_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest ``limit`` measurements, parsing only the selected rows."""
    congestion_level = ExactNumber.of(col("congestion_text"))
    return parse_measurements(newest(raw_df, ["created_at", "id"], limit)).select(
        "place",
        "id",
        "created_at",
        "point_name",
        "speed_kmh",
        "free_speed_kmh",
        _mean_percent(congestion_level, 1),
    )


def _partial_aggregates() -> dict[str, Column]:
    level_sums = partial_sum_aggregates("level_sum", col("congestion_text"))
    return {"samples": count("*"), **level_sums, "levels": count("congestion")}


def _mean_percent(level_sum: ExactNumber, level_count: Column | int) -> Column:
    """Return the mean congestion level as an integer percentage, rounding half away from zero."""
    return (
        round_ratio(level_sum, level_count, 0, half_even=False, percent=True)
        .try_cast("int")
        .alias("congestion_pct")
    )

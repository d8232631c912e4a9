"""Hourly snapshots of the dashboard's two alert panels, reconstructed from a consumer's alert log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    struct,
    zeroifnull,
)

from gaugeline.functions.clock import HOUR, MICROSECOND, add_duration
from gaugeline.operators.fleet import ALERT_COLUMNS, DASHBOARD_SPAN, MAX_LISTED_ALERTS
from gaugeline.operators.ticks import Ticks


def get_visible_alerts(alerts: DataFrame, ticks: Sequence[datetime]) -> DataFrame:
    """Return one row per alert and ``tick`` at which it had arrived and was within the dashboard's time range."""
    first_tick, last_tick = min(ticks), max(ticks)
    candidate_alerts = alerts.where(
        (col("ts") >= first_tick - DASHBOARD_SPAN) & (col("server_ts") <= last_tick)
    )
    expires_at = add_duration(
        least(add_duration("ts", DASHBOARD_SPAN), lit(last_tick)), MICROSECOND
    )
    hourly_ticks = Ticks(HOUR).between(
        greatest("server_ts", lit(first_tick)), expires_at
    )
    return candidate_alerts.withColumn("tick", hourly_ticks).where(
        col("tick").isin(*ticks)
    )


def rank_latest_alerts(
    visible_alerts: DataFrame, id_cols: Sequence[str], limit: int = MAX_LISTED_ALERTS
) -> DataFrame:
    """Return the latest alerts per tick, ranked in ``place``. Spark applies ``limit`` per tick before the shuffle."""
    newest_first = Window.partitionBy("tick").orderBy(*map(desc, ("ts", *id_cols)))
    ranked_alerts = visible_alerts.select(
        "tick", row_number().over(newest_first).alias("place"), *ALERT_COLUMNS
    )
    return ranked_alerts.where(col("place") <= limit)


def summarize_device_alerts(
    visible_alerts: DataFrame, ranked_alerts: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Return the last hour's alert count, listed alert count, top rank and latest alert per tick and device."""
    alert_details = struct(*(name for name in ALERT_COLUMNS if name != "device_id"))
    device_stats = visible_alerts.groupBy("tick", "device_id").agg(
        count_if(col("ts") > add_duration("tick", -HOUR)).alias("alerts_last_hour"),
        max_by(alert_details, struct("ts", *id_cols)).alias("newest"),
    )
    rank_stats = ranked_alerts.groupBy("tick", "device_id").agg(
        count("*").alias("listed"), F.min("place").alias("first_place")
    )
    return device_stats.join(rank_stats, ["tick", "device_id"], "left").select(
        "tick",
        "device_id",
        "alerts_last_hour",
        zeroifnull("listed").alias("listed"),
        "first_place",
        "newest.*",
    )

"""Alerting for commutes whose travel time stays above a threshold."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from gaugeline.functions.clock import EPOCH, MINUTE, add_duration
from gaugeline.operators.history import History, latest, total


@dataclass(frozen=True)
class AlertRule:
    """Fire once the latest travel time, in either direction, has been above ``threshold`` minutes for ``hold``."""

    threshold: float = 25.0
    hold: timedelta = MINUTE

    def breached(self) -> Column:
        return (col("travel_minutes") > self.threshold).eqNullSafe(True)


DEFAULT_RULE = AlertRule()


def find_breaches(
    trips: DataFrame, as_of: datetime, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per run of consecutive trips above the threshold, with when it started, fired and ended."""
    non_breach_flag = (~col("above")).cast("int")
    flagged_trips = trips.select(
        "id",
        "commute_id",
        "created_at",
        "travel_minutes",
        rule.breached().alias("above"),
    )
    # Gaps and islands: counting the preceding non-breaching rows groups each breach with the row that ends it.
    breaches = (
        History(trips, ["commute_id"], ["created_at", "id"])
        .running(flagged_trips, calm_rows=total(non_breach_flag))
        .groupBy("commute_id", (col("calm_rows") - non_breach_flag).alias("run"))
        .agg(
            F.min(when(col("above"), struct("created_at", "id"))).alias("first"),
            F.max(when(~col("above"), col("created_at"))).alias("ended_at"),
            F.max(when(~col("above"), _non_breach_state())).alias("end_state"),
            count_if("above").alias("samples"),
            F.max("travel_minutes").alias("peak_minutes"),
        )
        .where(col("samples") > 0)
    )
    fires_at = add_duration("first.created_at", rule.hold)
    return breaches.select(
        "commute_id",
        col("first.id").alias("first_id"),
        col("first.created_at").alias("pending_at"),
        when(fires_at <= coalesce("ended_at", lit(as_of)), fires_at).alias("fired_at"),
        "ended_at",
        "end_state",
        "samples",
        "peak_minutes",
    )


def find_open_breaches(trips: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Return one representative trip, with its ``breach_since``, for each commute with an ongoing breach."""
    breach_start = col("pending_at")
    return (
        find_breaches(trips, EPOCH, rule)
        .where(col("ended_at").isNull())
        .withColumns(
            {
                "created_at": breach_start,
                "breach_since": breach_start,
                "travel_minutes": col("peak_minutes"),
            }
        )
        .select("commute_id", "created_at", "travel_minutes", "breach_since")
    )


def with_alert_state(
    trips: DataFrame,
    history: History,
    rule: AlertRule = DEFAULT_RULE,
    open_breach_start: Column | None = None,
) -> DataFrame:
    """Add the alert state and breach start time to each trip.

    To resume an ongoing breach, a streaming caller passes its start time as ``open_breach_start`` on the
    commute's first row.
    """
    breach_start = (
        col("created_at")
        if open_breach_start is None
        else coalesce(open_breach_start, "created_at")
    )
    run_length_df = history.run_length(trips, "_run", rule.breached())
    state = (
        when(~rule.breached(), _non_breach_state())
        .when(add_duration("_since", rule.hold) <= col("created_at"), "Firing")
        .otherwise("Pending")
    )
    return (
        history.running(
            run_length_df, _since=latest(when(col("_run") == 1, breach_start))
        )
        .withColumns(
            {"alert_state": state, "breach_since": when(rule.breached(), col("_since"))}
        )
        .drop("_run", "_since")
    )


def _non_breach_state() -> Column:
    return when(col("travel_minutes").isNull(), "NoData").otherwise("Normal")

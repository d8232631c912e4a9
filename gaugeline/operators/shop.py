"""Web shop event parsing and dashboard metrics.

:func:`typed_events` parses raw JSON payloads into typed columns. All other functions take typed events,
either directly from that function or from the table its output was written to.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, count_if, when, zeroifnull

from gaugeline.functions.bands import encode_label
from gaugeline.functions.clock import (
    HOUR,
    MINUTE,
    floor_to,
    in_range,
    parse_timestamp_ntz,
)
from gaugeline.functions.exact import (
    ExactNumber,
    alias_columns,
    ratio,
    round_ratio,
    partial_sum_aggregates,
)
from gaugeline.functions.json_fields import field, get_raw_text, with_parsed_json
from gaugeline.operators.history import History
from gaugeline.operators.ranking import newest
from gaugeline.operators.ticks import Ticks
from gaugeline.session import checkpointed

LOGINS = "login_events"
CLICKS = "click_events"
PURCHASES = "purchase_events"
TOPICS = (LOGINS, CLICKS, PURCHASES)

REFRESH_TICKS = Ticks(5 * MINUTE)
SERIES_NAMES = {CLICKS: "Clicks", LOGINS: "Logins"}


def typed_events(raw_df: DataFrame) -> DataFrame:
    """Replace ``payload`` with typed columns. Unparseable fields become null, and no rows are dropped."""
    return with_parsed_json(raw_df, "payload", prunable=True).select(
        *(name for name in raw_df.columns if name != "payload"),
        get_raw_text("payload", "user_id").alias("user_id"),
        field("action").text().alias("action"),
        field("amount").lenient_number().alias("amount"),
        field("price_factor").lenient_number().alias("price_factor"),
        field("gps.lat").lenient_number().alias("lat"),
        field("gps.lon").lenient_number().alias("lon"),
        parse_timestamp_ntz(field("timestamp").text()).alias("produced_at"),
    )


def filter_topics(events: DataFrame, *topics: str) -> DataFrame:
    """Filter events to the given topics."""
    return events.where(col("topic").isin(*topics))


def count_topic_events(topic: str) -> Column:
    """Count the events of the given topic in each group."""
    return count_if(col("topic") == topic)


def revenue_sums() -> dict[str, Column]:
    """Return the partial aggregates of purchase amounts that :func:`revenue` reads."""
    return partial_sum_aggregates(
        "revenue", when(col("topic") == PURCHASES, col("amount"))
    )


def revenue() -> Column:
    """Return the revenue of an aggregated row, or null if the group has no amounts."""
    return ExactNumber.summed("revenue").double


def or_zero(*names: str) -> list[Column]:
    """Return the named columns with nulls replaced by 0."""
    return [zeroifnull(name).alias(name) for name in names]


def compute_headline_kpis(
    events: DataFrame,
    ticks: Ticks = REFRESH_TICKS,
    span: timedelta = HOUR,
    active_span: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Compute orders, revenue and average order value over ``span``, and users who clicked within ``active_span``."""
    purchases = filter_topics(events, PURCHASES)
    sales = ticks.sums(
        purchases, span, orders=F.count("*"), priced=F.count("amount"), **revenue_sums()
    )
    active_users = ticks.aggregate(
        filter_topics(events, CLICKS),
        active_span,
        active_users=count_distinct("user_id"),
    )
    return ticks.combine(events, sales, active_users).select(
        "tick",
        *or_zero("orders"),
        revenue().alias("revenue"),
        ratio(revenue(), col("priced")).alias("avg_order_value"),
        *or_zero("active_users"),
    )


def compute_funnel(
    events: DataFrame, ticks: Ticks = REFRESH_TICKS, span: timedelta = HOUR
) -> DataFrame:
    """Count logins, clicks and purchases over ``span``. A high click-to-purchase ratio suggests a broken checkout."""
    stage_counts = {
        "logins": count_topic_events(LOGINS),
        "clicks": count_topic_events(CLICKS),
        "purchases": count_topic_events(PURCHASES),
    }
    clicks_per_purchase = round_ratio(
        col("clicks"), col("purchases"), 1, half_even=False
    )
    return ticks.combine(events, ticks.sums(events, span, **stage_counts)).select(
        "tick",
        *or_zero(*stage_counts),
        clicks_per_purchase.alias("click_purchase_ratio"),
    )


def activity_per_minute(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count clicks and logins per minute in [start, end), in long format for a single chart."""
    return (
        filter_topics(events, *SERIES_NAMES)
        .where(in_range("created_at", start, end))
        .groupBy(
            _minute_start(),
            encode_label(col("topic"), SERIES_NAMES, None).alias("series"),
        )
        .agg(F.count("*").alias("event_count"))
    )


def compute_revenue_per_minute(
    events: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute revenue for each minute in [start, end) that has at least one purchase."""
    purchases = filter_topics(events, PURCHASES).where(
        in_range("created_at", start, end)
    )
    per_minute_df = purchases.groupBy(_minute_start()).agg(
        *alias_columns(revenue_sums())
    )
    return per_minute_df.select("minute_start", revenue().alias("revenue"))


def revenue_moving_average(
    events: DataFrame, start: datetime, end: datetime, window_size: int = 5
) -> DataFrame:
    """Compute revenue per minute and its moving average over the last ``window_size`` minutes that had purchases."""
    per_minute_df = checkpointed(compute_revenue_per_minute(events, start, end))
    smoothed_df = History(per_minute_df, [], ["minute_start"]).trailing(
        per_minute_df,
        window_size,
        lambda df, frames: df.withColumn(
            "revenue_trend", avg("revenue").over(frames.last(window_size))
        ),
    )
    return smoothed_df.select("minute_start", "revenue", "revenue_trend")


def get_latest_purchases(
    events: DataFrame, start: datetime, end: datetime, count: int = 500
) -> DataFrame:
    """Return the latest purchases in [start, end). Also accepts raw events, so only the selected rows need parsing."""
    return newest(
        filter_topics(events, PURCHASES).where(in_range("created_at", start, end)),
        ["created_at", "id"],
        count,
    )


def _minute_start() -> Column:
    return floor_to("created_at", MINUTE).alias("minute_start")

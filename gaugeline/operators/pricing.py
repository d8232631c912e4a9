"""Shop metrics, the pricing decisions derived from them, and the impact of those decisions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
    zeroifnull,
)

from gaugeline.functions.bands import encode_label
from gaugeline.functions.clock import HOUR, MINUTE
from gaugeline.functions.exact import ExactNumber, alias_columns, ratio, round_ratio
from gaugeline.operators.asof import asof_join
from gaugeline.operators.ranking import get_latest_per_key
from gaugeline.operators.shop import (
    CLICKS,
    PURCHASES,
    count_topic_events,
    filter_topics,
    or_zero,
    revenue,
    revenue_sums,
)
from gaugeline.operators.ticks import Ticks

PRICE_UP = "PRICE_UP"
PROMO = "PROMO"
NEUTRAL = "NEUTRAL"
PRICE_FACTORS = {NEUTRAL: 1.0, PRICE_UP: 1.2, PROMO: 0.8}
REASONS = {
    NEUTRAL: "Revenue is steady, so prices stay at their list level.",
    PRICE_UP: "Revenue is rising, so prices go up by 20%.",
    PROMO: "Revenue is falling, so a promotion takes 20% off.",
}

# Price-setting agent: its ID in the decisions table, schedule and threshold (percent).
TREND_AGENT = "agent_sql"
TREND_TICKS = Ticks(5 * MINUTE)
TREND_THRESHOLD_PCT = 10

# Advisory agent: its ID, schedule, lookback window and thresholds (percent).
POLICY_AGENT = "agent_eshop"
POLICY_TICKS = Ticks(HOUR)
POLICY_SPAN = 15 * MINUTE
POLICY_HIGH_CONVERSION = 40
POLICY_LOW_CONVERSION = 10
POLICY_TREND_THRESHOLD_PCT = 20


def compute_shop_signals(events: DataFrame, ticks: Ticks, span: timedelta) -> DataFrame:
    """Compute traffic, revenue, conversion and revenue trend per tick over the trailing ``span``.

    The trend is the percentage change from the previous window of the same length.
    """
    clicks = filter_topics(events, CLICKS)
    purchases = filter_topics(events, PURCHASES)
    traffic = ticks.aggregate(
        clicks, span, clicks=count("*"), active_users=count_distinct("user_id")
    )
    is_current_window = col("age") == 0
    sales_aggs = {"purchases": count("*"), **revenue_sums()}
    sales = ticks.sums(purchases, span, spans_back=2, **sales_aggs).select(
        "tick",
        *(when(is_current_window, col(name)).alias(name) for name in sales_aggs),
        *(
            when(~is_current_window, col(name)).alias(f"earlier_{name}")
            for name in revenue_sums()
        ),
    )
    current_revenue = ExactNumber.summed("revenue").or_zero()
    prev_revenue = ExactNumber.summed("earlier_revenue").or_zero()
    conversion_rate = round_ratio(
        col("purchases"), col("clicks"), 1, half_even=True, percent=True
    )
    trend_pct = round_ratio(
        current_revenue - prev_revenue, prev_revenue, 1, half_even=True, percent=True
    )
    return ticks.combine(events, traffic, sales).select(
        "tick",
        *or_zero("clicks", "purchases", "active_users"),
        current_revenue.double.alias("revenue"),
        prev_revenue.double.alias("revenue_prev"),
        zeroifnull(conversion_rate).alias("conversion_rate"),
        when(prev_revenue.double > 0, trend_pct)
        .otherwise(0.0)
        .alias("revenue_trend_pct"),
    )


def decide_from_trend(trend_pct: Column) -> Column:
    """Map a revenue trend, in percent, to a pricing decision."""
    return (
        when(trend_pct > TREND_THRESHOLD_PCT, PRICE_UP)
        .when(trend_pct < -TREND_THRESHOLD_PCT, PROMO)
        .otherwise(NEUTRAL)
    )


def compute_trend_decisions(events: DataFrame, ticks: Ticks = TREND_TICKS) -> DataFrame:
    """Compute a decision and price factor for each tick from the revenue trend since the previous tick."""
    decisions_df = compute_shop_signals(events, ticks, ticks.every).withColumn(
        "decision", decide_from_trend(col("revenue_trend_pct"))
    )
    decision = col("decision")
    return decisions_df.withColumns(
        {
            "price_factor": encode_label(decision, PRICE_FACTORS, None),
            "reasoning": encode_label(decision, REASONS, None),
        }
    )


def compute_policy_decisions(
    events: DataFrame, ticks: Ticks = POLICY_TICKS, span: timedelta = POLICY_SPAN
) -> DataFrame:
    """Recommend a decision per tick from conversion and revenue trend. ``PRICE_UP`` takes precedence over ``PROMO``."""
    conversion_rate = col("conversion_rate")
    trend_pct = col("revenue_trend_pct")
    decision = (
        when(
            (conversion_rate > POLICY_HIGH_CONVERSION)
            | (trend_pct > POLICY_TREND_THRESHOLD_PCT),
            PRICE_UP,
        )
        .when(
            (conversion_rate < POLICY_LOW_CONVERSION)
            | (trend_pct < -POLICY_TREND_THRESHOLD_PCT),
            PROMO,
        )
        .otherwise(NEUTRAL)
    )
    return compute_shop_signals(events, ticks, span).withColumn("decision", decision)


def conversion_percent() -> Column:
    """Return the unrounded conversion rate in percent, or 0 if there are no clicks."""
    return zeroifnull(ratio(col("purchases") * 100, col("clicks")))


def build_decision_annotations(
    actions: DataFrame, start: datetime, end: datetime, agent_id: str = TREND_AGENT
) -> DataFrame:
    """Build chart annotations for one agent's price increases and promotions from ``start`` to ``end``, inclusive."""
    return actions.where(
        (col("agent_id") == agent_id)
        & col("decision").isin(PRICE_UP, PROMO)
        & col("decided_at").between(start, end)
    ).select(
        "id",
        "decided_at",
        col("decision").alias("annotation"),
        array("decision").alias("tags"),
    )


def price_in_force(events: DataFrame, actions: DataFrame) -> DataFrame:
    """Join each purchase to the price factor active at the time, defaulting to 1 if the action or factor is missing."""
    price_factor = coalesce("action_factor", lit(1.0))
    return _with_active_action(filter_topics(events, PURCHASES), actions).select(
        "id", "created_at", "action_id", price_factor.alias("factor_in_force"), "amount"
    )


def compute_decision_impact(events: DataFrame, actions: DataFrame) -> DataFrame:
    """Aggregate clicks, purchases and revenue by the agent and decision type active at event time."""
    activity = filter_topics(events, PURCHASES).unionByName(
        filter_topics(events, CLICKS).withColumn("amount", lit(None))
    )
    return (
        _with_active_action(activity, actions)
        .groupBy("agent_id", "decision", col("action_id").isNull().alias("before_any"))
        .agg(
            count_distinct("action_id").alias("actions"),
            count_topic_events(CLICKS).alias("clicks"),
            count_topic_events(PURCHASES).alias("purchases"),
            *alias_columns(revenue_sums()),
        )
        .where(col("actions") > 0)
        .withColumns(
            {"revenue": zeroifnull(revenue()), "conversion_rate": conversion_percent()}
        )
        .drop("before_any", "revenue_excess")
    )


def _with_active_action(events: DataFrame, actions: DataFrame) -> DataFrame:
    """As-of join each event to the active action. Timestamp ties go to the last logged action (highest ID)."""
    selected_actions = actions.select(
        "decided_at", "id", "agent_id", "decision", "price_factor"
    )
    renamed_actions = selected_actions.withColumnsRenamed(
        {"id": "action_id", "price_factor": "action_factor"}
    )
    deduplicated_actions = get_latest_per_key(
        renamed_actions, ["decided_at"], ["action_id"]
    )
    return asof_join(
        events.select("id", "topic", "created_at", "amount"),
        "created_at",
        "id",
        deduplicated_actions,
        "decided_at",
    )

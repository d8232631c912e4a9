"""Backtest the pricing feedback loop, in which each decision scales the revenue used by the next decision.

The loop depends only on its last two price factors, so it can be evaluated in parallel as a nine-state machine.
Each tick computes its outcome for every state, giving a transition table (``move``) that maps each start state
to the next state. Transitions are composed per day and then per year, and a prefix scan gives each day's
state at midnight. No group holds more than one day of ticks, one year of days or one row per year.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bround,
    col,
    collect_list,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from gaugeline.functions.bands import encode_label
from gaugeline.functions.clock import utc_date
from gaugeline.functions.exact import ExactNumber, partial_sum_aggregates
from gaugeline.operators.pricing import PRICE_FACTORS, TREND_TICKS, decide_from_trend
from gaugeline.operators.shop import PURCHASES, filter_topics
from gaugeline.operators.ticks import Ticks
from gaugeline.session import checkpointed

# A state is an index into this list of (previous tick's factor, current tick's factor). The initial state is 0.
STATES = [list(pair) for pair in itertools.product(PRICE_FACTORS.values(), repeat=2)]


def replay_price_feedback(events: DataFrame, ticks: Ticks = TREND_TICKS) -> DataFrame:
    """Simulate each tick's revenue, trend and decision as if the pricing agent had run from the first tick."""
    outcomes = struct(
        "tick", transform(lit(STATES), _compute_tick_outcome).alias("outcomes")
    )
    daily_df = checkpointed(
        _compute_list_price_revenue(events, ticks)
        .groupBy(utc_date("tick").alias("day"))
        .agg(sort_array(collect_list(outcomes)).alias("ticks"))
        .withColumn(
            "moves", transform("ticks", lambda tick: tick["outcomes"]["next_state"])
        )
    )

    def replay_tick(tick: Column, index: Column) -> Column:
        state = _apply_transitions(F.slice("moves", 1, index), col("state"))
        return struct(
            tick["tick"].alias("tick"), get(tick["outcomes"], state).alias("outcome")
        )

    return (
        daily_df.join(
            _compute_day_start_states(
                daily_df.select("day", _compose_transitions("moves").alias("move"))
            ),
            "day",
        )
        .select(inline(transform("ticks", replay_tick)))
        .select("tick", "outcome.*")
        .withColumn("next_factor", encode_label(col("decision"), PRICE_FACTORS, None))
        .drop("next_state")
    )


def _compute_list_price_revenue(events: DataFrame, ticks: Ticks) -> DataFrame:
    """Compute revenue excluding the checkout price factor for each tick (``base``) and the previous tick (``before``)."""
    checkout_factor = when(col("price_factor") > 0, col("price_factor")).otherwise(1.0)
    purchases = filter_topics(ticks.in_reach(events, ticks.every), PURCHASES)
    sums = partial_sum_aggregates("sales", col("amount") / checkout_factor)
    lags = {"base": 0, "before": 1}
    pivot_cols = (
        when(col("age") == lags[period], col(part)).alias(f"{period}_{part}")
        for period in lags
        for part in sums
    )
    totals = ticks.combine(
        events,
        ticks.sums(purchases, ticks.every, spans_back=2, **sums).select(
            "tick", *pivot_cols
        ),
    )
    return totals.select(
        "tick",
        *(
            ExactNumber.summed(f"{period}_sales").or_zero().double.alias(period)
            for period in lags
        ),
    )


def _compute_tick_outcome(factors: Column, state: Column) -> Column:
    revenue = col("base") * factors[1]
    previous_revenue = col("before") * factors[0]
    trend = when(
        previous_revenue > 0, 100 * (revenue - previous_revenue) / previous_revenue
    ).otherwise(0.0)
    decision = decide_from_trend(bround(trend, 1))
    decision_index = encode_label(
        decision, {name: index for index, name in enumerate(PRICE_FACTORS)}, None
    )
    return struct(
        col("base").alias("base_revenue"),
        factors[1].alias("applied_factor"),
        revenue.alias("revenue"),
        trend.alias("trend_pct"),
        decision.alias("decision"),
        (state % len(PRICE_FACTORS) * len(PRICE_FACTORS) + decision_index).alias(
            "next_state"
        ),
    )


def _compute_day_start_states(daily_df: DataFrame) -> DataFrame:
    """Compute each day's starting ``state`` from the daily transition tables in ``move``."""
    year = F.year("day").alias("year")
    yearly_df = daily_df.groupBy(year).agg(
        _compose_transitions(_collect_transitions("day")["move"]).alias("move")
    )
    year_start_states = (
        yearly_df.agg(_collect_transitions("year").alias("years"))
        .select("years", posexplode("years.year").alias("index", "year"))
        .select(
            "year",
            _apply_transitions(F.slice("years.move", 1, col("index")), lit(0)).alias(
                "state"
            ),
        )
    )
    prior_days_window = (
        Window.partitionBy("year")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_transitions = collect_list("move").over(prior_days_window)
    return (
        daily_df.select("*", year)
        .join(year_start_states, "year")
        .select("day", _apply_transitions(prior_transitions, "state").alias("state"))
    )


def _collect_transitions(period_col: str) -> Column:
    return sort_array(collect_list(struct(period_col, "move")))


def _apply_transitions(transitions: Column | str, start_state: Column | str) -> Column:
    return aggregate(
        transitions, start_state, lambda state, transition: get(transition, state)
    )


def _compose_transitions(transitions: Column | str) -> Column:
    return transform(
        lit(list(range(len(STATES)))),
        lambda start_state: _apply_transitions(transitions, start_state),
    )

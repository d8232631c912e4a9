"""Pricing agent jobs. Each evaluates one tick or backfills a range, and appends to a shared decisions table."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, unix_seconds

from gaugeline.functions.clock import from_epoch_micros
from gaugeline.operators import policy_advice, pricing
from gaugeline.operators.narration import LanguageModel
from gaugeline.operators.pricing import (
    POLICY_AGENT,
    POLICY_TICKS,
    TREND_AGENT,
    TREND_TICKS,
)
from gaugeline.session import checkpointed
from gaugeline.sources.schemas import SCHEMAS
from gaugeline.sources.table import Table

# A decision id is the tick in epoch seconds with the agent's digit appended.
AGENT_ROUNDING_DIGITS = {POLICY_AGENT: 1, TREND_AGENT: 2}


def decisions_table(spark: SparkSession, path: str) -> Table:
    """Return the decisions table shared by all agents, creating it if it does not exist."""
    return Table(spark, path, SCHEMAS["agent_actions"], "decided_at")


def get_last_logged_tick(decisions: Table, agent_id: str) -> datetime | None:
    """Return the agent's latest logged tick. Resuming from it lets a run catch up without reading older events."""
    (latest_micros,) = (
        decisions.read()
        .where(col("agent_id") == agent_id)
        .agg(unix_micros(F.max("decided_at")))
        .first()
    )
    return None if latest_micros is None else from_epoch_micros(latest_micros)


def run_price_agent(
    events: DataFrame,
    decisions: Table,
    first_tick: datetime | None = None,
    last_tick: datetime | None = None,
) -> DataFrame:
    """Set the price factor for every unlogged five-minute tick from ``first_tick`` to ``last_tick``.

    The bounds default to the time range of the typed ``events``; set both to the same value to run a single tick.
    Returns the new decisions with their signals.
    """
    candidates = pricing.compute_trend_decisions(
        events, replace(TREND_TICKS, first=first_tick, last=last_tick)
    )
    new_decisions = checkpointed(
        _filter_unlogged_ticks(
            candidates, decisions.read(first_tick, last_tick), TREND_AGENT
        )
    )
    _append_decisions(new_decisions, decisions, TREND_AGENT)
    return new_decisions


def run_policy_agent(
    events: DataFrame,
    decisions: Table,
    first_tick: datetime | None = None,
    last_tick: datetime | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Log pricing advice for every unlogged hourly tick from ``first_tick`` to ``last_tick``. Sets no price factor."""
    candidates = pricing.compute_policy_decisions(
        events, replace(POLICY_TICKS, first=first_tick, last=last_tick)
    )
    new_decisions = policy_advice.explain(
        checkpointed(
            _filter_unlogged_ticks(
                candidates, decisions.read(first_tick, last_tick), POLICY_AGENT
            )
        ),
        model,
    )
    _append_decisions(
        new_decisions.withColumn("price_factor", lit(None)), decisions, POLICY_AGENT
    )
    return new_decisions


def _filter_unlogged_ticks(
    candidates: DataFrame, logged_decisions: DataFrame, agent_id: str
) -> DataFrame:
    logged_ticks = logged_decisions.where(col("agent_id") == agent_id).select(
        col("decided_at").alias("tick")
    )
    return candidates.join(logged_ticks, "tick", "left_anti")


def _append_decisions(
    new_decisions: DataFrame, decisions: Table, agent_id: str
) -> None:
    records = new_decisions.withColumns(
        {
            "id": unix_seconds("tick") * 10 + AGENT_ROUNDING_DIGITS[agent_id],
            "decided_at": col("tick"),
            "revenue_15min": col("revenue"),
            "active_users": col("active_users").try_cast("int"),
            "agent_id": lit(agent_id),
        }
    )
    decisions.append(records)

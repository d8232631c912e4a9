"""Queries for the shop dashboard, pricing agents and shop streaming jobs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import agents, ingest
from gaugeline.operators import conversion, price_replay, pricing, shop
from gaugeline.operators.narration import LanguageModel
from gaugeline.plans.moments import AS_OF, SHOP_DASHBOARD_SPAN
from gaugeline.session import create_run_path
from gaugeline.sources.inputs import read_table, stream_table
from gaugeline.sources.table import Table
from gaugeline.streaming.aggregates import ActiveUsersJob, ShopKpiJob
from gaugeline.streaming.conversions import ConversionJob
from gaugeline.streaming.topics import TopicLandingJob


def shop_events_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON events into a typed table partitioned by topic and date."""
    raw_events = read_table(spark, data_dir, "shop_events")
    return ingest.store_typed_shop_events(
        raw_events, create_run_path(spark, "typed-events")
    ).drop("event_date")


def shop_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders, revenue, average order value and active users at each five-minute refresh."""
    return shop.compute_headline_kpis(_read_events(spark, data_dir))


def topics_to_shop_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shop pipeline end to end: ingest broker records into landing tables, then compute the headline KPIs."""
    landing_job = TopicLandingJob(spark, create_run_path(spark, "landing"), shop.TOPICS)
    raw_events = landing_job.run(
        stream_table(spark, data_dir, "topic_messages")
    ).landed()
    return shop.compute_headline_kpis(shop.typed_events(raw_events))


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the last hour's purchases per click at each refresh, using a 30-minute attribution window per user."""
    return conversion.conversion_rate(_read_events(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the last hour's logins, clicks and purchases at each refresh."""
    return shop.compute_funnel(_read_events(spark, data_dir))


def activity_per_minute(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    span: timedelta = SHOP_DASHBOARD_SPAN,
) -> DataFrame:
    """Count clicks and logins per minute over the dashboard time range."""
    return shop.activity_per_minute(_read_events(spark, data_dir), as_of - span, as_of)


def revenue_per_minute(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    span: timedelta = SHOP_DASHBOARD_SPAN,
) -> DataFrame:
    """Sum revenue per minute over the dashboard time range, omitting minutes with no purchases."""
    return shop.compute_revenue_per_minute(
        _read_events(spark, data_dir), as_of - span, as_of
    )


def revenue_moving_average(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    span: timedelta = SHOP_DASHBOARD_SPAN,
) -> DataFrame:
    """Compute revenue per minute and its five-row moving average."""
    return shop.revenue_moving_average(
        _read_events(spark, data_dir), as_of - span, as_of
    )


def purchase_locations(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    span: timedelta = SHOP_DASHBOARD_SPAN,
) -> DataFrame:
    """Return the latest 500 purchases with their coordinates."""
    latest_purchases = shop.get_latest_purchases(
        read_table(spark, data_dir, "shop_events"), as_of - span, as_of
    )
    return shop.typed_events(latest_purchases).select(
        "place", "id", "created_at", "lat", "lon", "amount"
    )


def decision_annotations(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    span: timedelta = SHOP_DASHBOARD_SPAN,
) -> DataFrame:
    """Return the price agent's price increases and promotions as chart annotations."""
    return pricing.build_decision_annotations(
        read_table(spark, data_dir, "agent_actions"), as_of - span, as_of
    )


def price_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price factor in effect at the time of each purchase."""
    return pricing.price_in_force(
        _read_events(spark, data_dir), read_table(spark, data_dir, "agent_actions")
    )


def price_decision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks, purchases and revenue by price decision type."""
    return pricing.compute_decision_impact(
        _read_events(spark, data_dir), read_table(spark, data_dir, "agent_actions")
    )


def price_feedback_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the pricing feedback loop on historical purchases."""
    return price_replay.replay_price_feedback(_read_events(spark, data_dir))


def price_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive and log a price factor from the revenue trend for each five-minute interval."""
    return agents.run_price_agent(
        _read_events(spark, data_dir), _create_decisions_table(spark)
    )


def shop_policy_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive and log hourly pricing recommendations from the conversion rate and trend."""
    return agents.run_policy_agent(
        _read_events(spark, data_dir), _create_decisions_table(spark)
    ).drop("reasoning", "source")


def shop_policy_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly pricing recommendations with reasoning from the session's language model, falling back to rules."""
    return agents.run_policy_agent(
        _read_events(spark, data_dir),
        _create_decisions_table(spark),
        model=LanguageModel.configured(spark),
    )


def shop_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15-minute KPIs incrementally from the event stream."""
    return (
        ShopKpiJob(spark, create_run_path(spark, "shop-kpis"))
        .run(stream_table(spark, data_dir, "shop_events"))
        .result()
    )


def active_users_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate active user count per five-minute window of the clickstream."""
    job = ActiveUsersJob(spark, create_run_path(spark, "active-users"))
    return job.run(stream_table(spark, data_dir, "shop_events")).result()


def conversion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed click to the same user's purchases within 30 minutes before or after it."""
    job = ConversionJob(spark, create_run_path(spark, "conversions"))
    return (
        job.run(stream_table(spark, data_dir, "shop_events")).finish().outcomes.read()
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.typed_events(read_table(spark, data_dir, "shop_events"))


def _create_decisions_table(spark: SparkSession) -> Table:
    return agents.decisions_table(spark, create_run_path(spark, "decisions"))

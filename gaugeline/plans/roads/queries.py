"""Queries for road feed ingestion, the traffic dashboard, commute reports and travel-time alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import commute_jobs, ingest
from gaugeline.operators import commute, traffic
from gaugeline.operators.narration import LanguageModel
from gaugeline.plans.moments import AS_OF, get_nightly_run_times
from gaugeline.session import create_run_path
from gaugeline.sources.inputs import read_table, stream_table
from gaugeline.sources.table import Table
from gaugeline.streaming.aggregates import CongestionJob
from gaugeline.streaming.commute_alerts import CommuteAlertJob, RoutedCommuteAlertJob


def traffic_flow_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw traffic flow responses as traffic events with a congestion level."""
    return _ingest(spark, data_dir, "flow")


def route_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw routing responses as route events, converted to minutes and kilometres."""
    return _ingest(spark, data_dir, "route")


def commute_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw travel-time responses as commute events with their delay."""
    return _ingest(spark, data_dir, "commute")


def congestion_map(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute congestion per measurement point over the last ten minutes."""
    return traffic.congestion_map(read_table(spark, data_dir, "traffic_events"), as_of)


def recent_traffic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 traffic measurements."""
    return traffic.get_recent_measurements(
        read_table(spark, data_dir, "traffic_events")
    )


def congestion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate congestion per named point in ten-minute windows, updating incrementally with each poll."""
    job = CongestionJob(spark, create_run_path(spark, "congestion"))
    return job.run(stream_table(spark, data_dir, "traffic_events")).result()


def polls_to_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the traffic pipeline end to end: publish raw responses as messages, then aggregate congestion per point."""
    output_path = create_run_path(spark, "flow")
    ingest.ingest_road_responses(
        read_table(spark, data_dir, "road_responses"), "flow", output_path
    )
    messages = Table(spark, f"{output_path}/{ingest.ROAD_FEEDS['flow'].topic}").read()
    events = messages.withColumnsRenamed(
        {"value": "payload", "polled_at": "created_at"}
    )
    return traffic.aggregate_congestion_windows(
        traffic.compute_window_sums(events)
    ).drop("level_sum", "level_sum_excess", "levels")


def current_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest travel time for each commute and direction."""
    return commute.get_current_travel_time(_read_trips(spark, data_dir))


def hourly_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean travel time by local hour on working days."""
    return commute.hourly_travel_time(_read_trips(spark, data_dir))


def weekly_commute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate travel time and delay by week, working day, direction and hour."""
    return commute.compute_weekly_profile(_read_trips(spark, data_dir))


def commute_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the departure times from home and work that minimise delay on each weekday."""
    return commute.commute_plan(_read_trips(spark, data_dir), as_of)


def commute_digest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each working day's hourly statistics as lines of text."""
    return commute.format_daily_digest(_read_trips(spark, data_dir))


def daily_commute_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the reports for the last seven nightly runs and return their underlying next-day profiles."""
    return commute_jobs.run_daily_reports(
        _read_trips(spark, data_dir),
        _create_reports_table(spark),
        get_nightly_run_times(as_of, 7),
    )


def weekly_commute_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best travel hours for each working day and write one report per commute and week."""
    return commute_jobs.run_weekly_reports(
        _read_trips(spark, data_dir), _create_reports_table(spark)
    )


def commute_day_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each day's delays, rush hour and worst trip, and write one review per commute and day."""
    return commute_jobs.run_day_reviews(
        _read_trips(spark, data_dir), _create_reports_table(spark)
    )


def newest_commute_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the reports for the last seven nightly runs and return the latest three, as listed on the dashboard."""
    reports_table = _create_reports_table(spark)
    commute_jobs.run_daily_reports(
        _read_trips(spark, data_dir), reports_table, get_nightly_run_times(as_of, 7)
    )
    return commute_jobs.get_latest_reports(reports_table).select(
        "place", *commute_jobs.REPORT_KEY, "report"
    )


def commute_report_prose(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Generate next-day advice and last week's summary with the session's language model, falling back to rules."""
    reports_table = _create_reports_table(spark)
    commute_jobs.run_prose_reports(
        _read_trips(spark, data_dir),
        reports_table,
        as_of,
        LanguageModel.configured(spark),
    )
    return reports_table.read().select(*commute_jobs.REPORT_KEY, "report", "source")


def commute_alert_rule(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return all breaches of the 25-minute threshold and write a notification for each one that fired an alert."""
    notifications_table = commute_jobs.notifications_table(
        spark, create_run_path(spark, "notifications")
    )
    return commute_jobs.notify_breaches(
        _read_trips(spark, data_dir), notifications_table, as_of
    )


def _ingest(spark: SparkSession, data_dir: str, api: str) -> DataFrame:
    return ingest.ingest_road_responses(
        read_table(spark, data_dir, "road_responses"), api, create_run_path(spark, api)
    )


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return commute.parse_trips(read_table(spark, data_dir, "commute_events"))


def _create_reports_table(spark: SparkSession) -> Table:
    return commute_jobs.reports_table(spark, create_run_path(spark, "reports"))

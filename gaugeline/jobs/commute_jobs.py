"""Jobs for the nightly and weekly commute reports and for travel-time alert notifications."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    format_string,
    lit,
    timestamp_micros,
    unix_date,
)

from gaugeline.functions.clock import DAY, in_range, to_micros
from gaugeline.operators import commute, commute_reports
from gaugeline.operators.commute_alerts import DEFAULT_RULE, AlertRule, find_breaches
from gaugeline.operators.narration import LanguageModel
from gaugeline.operators.ranking import newest
from gaugeline.session import checkpointed
from gaugeline.sources.table import Table

REPORT_KEY = ("commute_id", "report_date", "kind")
REPORT_SCHEMA = """
    commute_id bigint, report_date date, kind string, report string, source string,
    report_day timestamp, stored_at timestamp"""
NOTIFICATION_SCHEMA = "commute_id bigint, first_id bigint, pending_at timestamp, fired_at timestamp, message string"


def reports_table(spark: SparkSession, path: str) -> Table:
    """Return the reports table (one row per commute, date and kind), creating it if it does not exist."""
    return Table(spark, path, REPORT_SCHEMA, "report_day")


def notifications_table(spark: SparkSession, path: str) -> Table:
    """Return the alert notifications table (one row per fired breach), creating it if it does not exist."""
    return Table(spark, path, NOTIFICATION_SCHEMA, "pending_at")


def run_daily_reports(
    trips: DataFrame, reports: Table, run_times: Sequence[datetime]
) -> DataFrame:
    """Store each commute's report for the day after each run time, skipping weekends. Returns the profiles."""
    profiles = checkpointed(commute.compute_next_day_profiles(trips, run_times))
    _store_reports(
        commute_reports.daily_reports(profiles).withColumn("source", lit("rules")),
        reports,
    )
    return profiles


def run_weekly_reports(
    trips: DataFrame, reports: Table, run_date: date | None = None
) -> DataFrame:
    """Store each commute's report for the workweek before ``run_date`` (all weeks if None). Returns the best hours."""
    best_hours = checkpointed(
        commute.find_best_hours(
            trips if run_date is None else filter_previous_workweek(trips, run_date)
        )
    )
    _store_reports(
        commute_reports.weekly_reports(best_hours).withColumn("source", lit("rules")),
        reports,
    )
    return best_hours


def run_day_reviews(
    trips: DataFrame, reports: Table, run_date: date | None = None
) -> DataFrame:
    """Store each commute's review of the day before ``run_date`` (all days if None). Returns the review metrics."""
    if run_date is None:
        reviews = commute.day_reviews(trips)
    else:
        midnight = datetime.combine(run_date, time(), ZoneInfo(commute.LOCAL_ZONE))
        lookback_trips = trips.where(
            in_range("created_at", midnight - DAY - commute.PROFILE_SPAN, midnight)
        )
        reviews = commute.day_reviews(lookback_trips).where(
            col("local_date") == run_date - DAY
        )
    reviews = checkpointed(reviews)
    _store_reports(
        commute_reports.format_review_reports(reviews).withColumn(
            "source", lit("rules")
        ),
        reports,
    )
    return reviews


def run_prose_reports(
    trips: DataFrame,
    reports: Table,
    run_time: datetime,
    model: LanguageModel | None = None,
) -> None:
    """Store next-day advice and previous-week commentary. Reports that already exist are not sent to the model."""
    profiles = commute.compute_next_day_profiles(trips, [run_time])
    plans = commute.commute_plan(trips, run_time)
    advice = commute_reports.build_daily_advice(profiles, plans)
    commentary = commute_reports.build_weekly_commentary(
        commute.find_best_hours(filter_previous_workweek(trips, run_time.date()))
    )
    existing_reports = reports.read(since=run_time - timedelta(weeks=2))
    drafts = advice.unionByName(commentary).join(
        existing_reports, list(REPORT_KEY), "left_anti"
    )
    reports.append(
        _with_report_timestamps(commute_reports.rewrite_with_llm(drafts, model))
    )


def get_latest_reports(reports: Table, count: int = 3) -> DataFrame:
    """Return the most recently stored reports for the dashboard."""
    return newest(
        reports.read().drop("report_day"),
        ["stored_at", "report_date", "commute_id", "kind"],
        count,
    )


def notify_breaches(
    trips: DataFrame,
    notifications: Table,
    as_of: datetime,
    rule: AlertRule = DEFAULT_RULE,
) -> DataFrame:
    """Record one notification for each breach that fired, and return all breaches."""
    breaches = checkpointed(find_breaches(trips, as_of, rule))
    message = format_string(
        f"Commute %d takes more than {rule.threshold:g} minutes.", "commute_id"
    )
    fired_breaches = breaches.where(col("fired_at").isNotNull()).withColumn(
        "message", message
    )
    notifications.append_new(fired_breaches, ["commute_id", "first_id"])
    return breaches


def filter_previous_workweek(
    trips: DataFrame, run_date: date, time_zone: str = commute.LOCAL_ZONE
) -> DataFrame:
    """Filter trips to Monday through Friday, local time, of the calendar week before ``run_date``."""
    monday = datetime.combine(
        run_date - (run_date.weekday() + 7) * DAY, time(), ZoneInfo(time_zone)
    )
    return trips.where(in_range("created_at", monday, monday + commute.FRIDAY * DAY))


def _store_reports(report_df: DataFrame, reports: Table) -> None:
    reports.append_new(_with_report_timestamps(report_df), REPORT_KEY)


def _with_report_timestamps(report_df: DataFrame) -> DataFrame:
    midnight = timestamp_micros(
        unix_date("report_date").cast("bigint") * to_micros(DAY)
    )
    return report_df.withColumns(
        {"report_day": midnight, "stored_at": current_timestamp()}
    )

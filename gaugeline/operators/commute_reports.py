"""Text reports and advice built from commute profiles, one per commute and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    floor,
    format_string,
    lit,
    min_by,
    nullif,
    struct,
    weekday,
    when,
)

from gaugeline.functions.bands import encode_label
from gaugeline.operators.commute import (
    TO_HOME,
    TO_WORK,
    concat_ordered_lines,
    format_one_decimal,
)
from gaugeline.operators.narration import LanguageModel

DAILY = "daily"
WEEKLY = "weekly"
REVIEW = "review"
MISSING_VALUE_TEXT = "-"
NO_PLAN_MESSAGE = "There are too few measurements to plan the day."
DIRECTION_NAMES = {TO_WORK: "to work", TO_HOME: "home"}

WEEK_TABLE_HEADER = "| Day | Best hour out | Time out | Best hour back | Time back |\n|---|---|---|---|---|\n"
PROMPTS = {
    DAILY: "Advise a commuter on tomorrow in a few sentences. Keep to the schedule and the hourly figures below.\n\n",
    WEEKLY: "Comment in two or three sentences on a commuter's past week, then repeat the table below.\n\n",
}


def daily_reports(profiles: DataFrame) -> DataFrame:
    """Format next-day profiles as text, ordered by direction (to work, then home) and hour."""
    line = format_string(
        "%s %02d:00  %s, delay %s, %d samples",
        encode_label(col("direction"), DIRECTION_NAMES, None),
        "local_hour",
        _format_minutes("avg_minutes"),
        _format_minutes("avg_delay"),
        "samples",
    )
    return _aggregate_reports(
        profiles,
        DAILY,
        concat_ordered_lines(line, "direction", "local_hour").alias("report"),
    )


def weekly_reports(best_hours: DataFrame) -> DataFrame:
    """Format each week's best hours as a Markdown table with one row per day."""
    return _aggregate_reports(best_hours, WEEKLY, _format_week_table())


def format_review_reports(reviews: DataFrame) -> DataFrame:
    """Format daily reviews as text, with one line per direction (to work, then home)."""
    line = format_string(
        "%s: %d samples, delay %s, rush hour %s, worst %s, over the usual %s",
        encode_label(col("direction"), DIRECTION_NAMES, None),
        "samples",
        _format_minutes("avg_delay"),
        _hour("rush_hour"),
        _format_minutes("worst_minutes"),
        _format_minutes("minutes_over_usual"),
    )
    dated_reviews = reviews.withColumnRenamed("local_date", "report_date")
    return _aggregate_reports(
        dated_reviews, REVIEW, concat_ordered_lines(line, "direction").alias("report")
    )


def build_daily_advice(profiles: DataFrame, plans: DataFrame) -> DataFrame:
    """Build daily reports prefixed with the best schedule for that weekday."""
    schedule = format_string(
        "On %s leave home at %s to reach work at %s. Work for %d minutes, leave at %s and be home at %s.",
        _day_name("report_date"),
        *map(_clock, ("leave_home", "arrive_work")),
        "work_minutes",
        *map(_clock, ("leave_work", "arrive_home")),
    )
    intro = when(col("leave_home").isNull(), NO_PLAN_MESSAGE).otherwise(schedule)
    reports = daily_reports(profiles)
    return (
        reports.withColumn("day_of_week", weekday("report_date") + 1)
        .join(plans, ["commute_id", "day_of_week"], "left")
        .withColumn("report", concat_ws("\n\n", intro, "report"))
        .select(*reports.columns)
    )


def build_weekly_commentary(best_hours: DataFrame) -> DataFrame:
    """Build weekly reports prefixed with the least delayed trip in each direction."""

    def describe_best_trip(leg: str, direction: str) -> Column:
        sentence = format_string(
            f"The smoothest trip {direction} was on %s at %s, with a delay of %s.",
            _day_name("local_date"),
            _hour(f"{leg}_hour"),
            _format_minutes(f"{leg}_delay"),
        )
        return min_by(
            sentence,
            when(col(f"{leg}_delay").isNotNull(), struct(f"{leg}_delay", "local_date")),
        )

    intro = nullif(
        concat_ws(
            " ",
            describe_best_trip("out", "to work"),
            describe_best_trip("back", "home"),
        ),
        lit(""),
    )
    return _aggregate_reports(
        best_hours,
        WEEKLY,
        concat_ws("\n\n", intro, _format_week_table()).alias("report"),
    )


def rewrite_with_llm(drafts: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Rewrite draft reports with a language model and add a ``source`` column.

    The draft is kept unchanged if the model fails ('fallback') or no model is given ('rules').
    """
    if model is None:
        return drafts.withColumn("source", lit("rules"))
    has_answer = col("answer") != ""
    return (
        model.ask(drafts, concat(encode_label(col("kind"), PROMPTS, None), "report"))
        .withColumn("report", when(has_answer, col("answer")).otherwise(col("report")))
        .select(
            *drafts.columns,
            when(has_answer, "model").otherwise("fallback").alias("source"),
        )
    )


def _aggregate_reports(df: DataFrame, kind: str, report: Column) -> DataFrame:
    return df.groupBy("commute_id", "report_date").agg(lit(kind).alias("kind"), report)


def _format_week_table() -> Column:
    cells = (
        _hour("out_hour"),
        _format_minutes("out_minutes"),
        _hour("back_hour"),
        _format_minutes("back_minutes"),
    )
    line = format_string("| %s |", concat_ws(" | ", _day_name("local_date"), *cells))
    return concat(
        lit(WEEK_TABLE_HEADER), concat_ordered_lines(line, "local_date")
    ).alias("report")


def _day_name(date_col: str) -> Column:
    return date_format(date_col, "EEEE")


def _hour(hour_col: str) -> Column:
    return when(col(hour_col).isNull(), MISSING_VALUE_TEXT).otherwise(
        format_string("%02d:00", hour_col)
    )


def _format_minutes(minutes_col: str) -> Column:
    return coalesce(
        concat(format_one_decimal(col(minutes_col)), lit(" min")),
        lit(MISSING_VALUE_TEXT),
    )


def _clock(minutes_after_midnight: str) -> Column:
    minutes = F.round(minutes_after_midnight).cast("bigint")
    return format_string("%02d:%02d", floor(minutes / 60), minutes % 60)

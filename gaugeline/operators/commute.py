"""Travel time analytics for monitored commutes: profiles by local hour, best hours and departure plans.

:func:`parse_trips` parses the raw JSON into columns, and functions with a ``trips`` parameter take its result.
Sums are kept as exact decimals until output, because the best hour is selected by comparing means.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    explode,
    floor,
    format_string,
    hour,
    lit,
    map_from_entries,
    max_by,
    min_by,
    sort_array,
    struct,
    try_element_at,
    unix_date,
    when,
)

from gaugeline.functions.bands import TRAVEL_MINUTES_THRESHOLDS, band
from gaugeline.functions.clock import DAY, to_local_time
from gaugeline.functions.exact import (
    ExactNumber,
    alias_columns,
    round_ratio,
    partial_sum_aggregates,
)
from gaugeline.functions.json_fields import field, with_parsed_json
from gaugeline.operators.ranking import get_latest_per_key

LOCAL_ZONE = "Europe/Warsaw"
TO_WORK, TO_HOME = "dojazd", "powrot"
FRIDAY = 5
PROFILE_SPAN = timedelta(weeks=8)

# Search space and constraints for commute plans, in minutes. Times of day count from local midnight.
DEPARTURES = range(390, 511, 5)
WORK_LENGTHS = (480, 485, 490, 495)
EARLIEST_START_MINUTE = 420
EARLIEST_END, LATEST_END = 870, 1110

DIGEST_LINE_FORMAT = "%02d:00 — %s min, opóźnienie: %s min"

_MEAN_COMPONENTS = ("sum", "sum_excess", "count")


def parse_trips(raw_df: DataFrame) -> DataFrame:
    """Parse ``payload`` into direction, travel time and delay columns. Unparseable fields are null."""
    return with_parsed_json(raw_df, "payload", prunable=True).select(
        "id",
        "commute_id",
        "created_at",
        field("kierunek").text().alias("direction"),
        field("czas_min").lenient_number().alias("travel_minutes"),
        field("opoznienie_min").lenient_number().alias("delay_minutes"),
    )


def with_route(raw_df: DataFrame) -> DataFrame:
    """Add ``route`` (null unless it is a JSON string) and ``travel_minutes`` from the payload."""
    fields = {
        "route": field("nazwa").string(),
        "travel_minutes": field("czas_min").lenient_number(),
    }
    return with_parsed_json(raw_df, "payload").select(
        *raw_df.columns, *alias_columns(fields)
    )


def get_known_routes(raw_df: DataFrame) -> DataFrame:
    """Return the ``route`` and ``commute_id`` of every stored record."""
    return with_route(raw_df).select("route", "commute_id")


def get_current_travel_time(trips: DataFrame) -> DataFrame:
    """Return the latest measurement per commute and direction, with its colour band."""
    measurements = _filter_valid_directions(trips).select(
        "commute_id", "direction", "id", "created_at", "travel_minutes"
    )
    latest_df = get_latest_per_key(
        measurements, ["commute_id", "direction"], ["created_at", "id"]
    )
    return latest_df.withColumn(
        "band", band(col("travel_minutes"), "green", TRAVEL_MINUTES_THRESHOLDS)
    )


def hourly_travel_time(trips: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the mean travel time by local hour on working days."""
    return _aggregate_hourly(_filter_working_days(trips, timezone)).select(
        "commute_id", "direction", "local_hour", "avg_minutes"
    )


def compute_weekly_profile(trips: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Compute the mean travel time and delay by week, working day, direction and local hour."""
    return _aggregate_hourly(
        _filter_working_days(trips, timezone), "week_start", "day_of_week"
    ).select(
        "commute_id",
        "week_start",
        "day_of_week",
        "direction",
        "local_hour",
        "avg_minutes",
        "avg_delay",
    )


def compute_next_day_profiles(
    trips: DataFrame,
    run_times: Sequence[datetime],
    span: timedelta = PROFILE_SPAN,
    timezone: str = LOCAL_ZONE,
) -> DataFrame:
    """Compute the hourly profile for the day after each run, using that weekday's trips in the preceding ``span``.

    All runs are computed in a single pass by exploding each trip into the runs it belongs to. If several runs
    fall on the same date, the latest is used.
    """

    def includes_trip(run: Column) -> Column:
        return (run["weekday"] == col("day_of_week")) & col("created_at").between(
            run["start"], run["end"]
        )

    latest_run_by_date = {(run + DAY).date(): run for run in sorted(run_times)}
    runs = array(
        *(
            _run(report_date, run - span, run)
            for report_date, run in latest_run_by_date.items()
        )
    )
    trips_in_range = trips.where(
        col("created_at").between(min(run_times) - span, max(run_times))
    )
    report_dates = F.filter(runs, includes_trip)["report_date"]
    report_trips = _filter_working_days(trips_in_range, timezone).withColumn(
        "report_date", explode(report_dates)
    )
    return _aggregate_hourly(report_trips, "report_date").select(
        "report_date",
        "commute_id",
        "direction",
        "local_hour",
        "avg_minutes",
        "avg_delay",
        "samples",
    )


def find_best_hours(trips: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Find the hour with the lowest mean delay per working day and direction. ``report_date`` is that week's Friday."""

    def select_best_hour(direction: str) -> Column:
        is_eligible = (col("direction") == direction) & col("avg_delay").isNotNull()
        hour_stats = struct(
            *(col(source).alias(alias) for source, alias in output_aliases.items())
        )
        return min_by(
            hour_stats,
            when(is_eligible, struct("avg_delay", "exact_delay", "local_hour")),
        )

    output_aliases = {
        "local_hour": "hour",
        "avg_minutes": "minutes",
        "avg_delay": "delay",
    }
    return (
        _aggregate_hourly(
            _filter_working_days(trips, timezone), "local_date", "week_start"
        )
        .groupBy(
            "commute_id",
            "local_date",
            date_add("week_start", FRIDAY - 1).alias("report_date"),
        )
        .agg(
            select_best_hour(TO_WORK).alias("out"),
            select_best_hour(TO_HOME).alias("back"),
        )
        .select(
            "commute_id",
            "local_date",
            "report_date",
            *(
                col(leg)[name].alias(f"{leg}_{name}")
                for leg in ("out", "back")
                for name in output_aliases.values()
            ),
        )
    )


def commute_plan(
    trips: DataFrame,
    as_of: datetime,
    span: timedelta = PROFILE_SPAN,
    timezone: str = LOCAL_ZONE,
) -> DataFrame:
    """Choose departure times per commute and weekday that minimize the outbound delay, then the return delay."""

    def lookup_hourly_stats(profile_col: str, departure_col: str) -> Column:
        return try_element_at(
            profile_col, floor(floor(departure_col) / 60).try_cast("int")
        )

    arrive_home = coalesce(
        col("leave_work") + col("back.minutes"),
        col("leave_work") + col("back.avg_minutes"),
    )
    schedule = struct(
        "leave_home",
        col("arrive_work").cast("double").alias("arrive_work"),
        "work_minutes",
        col("leave_work").cast("double").alias("leave_work"),
        arrive_home.alias("arrive_home"),
    )
    is_feasible = (
        (col("arrive_work") >= EARLIEST_START_MINUTE)
        & col("leave_work").between(EARLIEST_END, LATEST_END)
        & col("back").isNotNull()
    )
    sort_key = struct(
        col("out.delay").alias("out_delay"), "back.delay", "leave_home", "work_minutes"
    )
    return (
        _build_weekday_profiles(
            trips.where(col("created_at").between(as_of - span, as_of)), timezone
        )
        .withColumn("leave_home", explode(lit(list(DEPARTURES))))
        .withColumn("out", lookup_hourly_stats("out_hours", "leave_home"))
        .withColumn("arrive_work", col("leave_home") + col("out.minutes"))
        .withColumn("work_minutes", explode(lit(list(WORK_LENGTHS))))
        .withColumn("leave_work", col("arrive_work") + col("work_minutes"))
        .withColumn("back", lookup_hourly_stats("back_hours", "leave_work"))
        .groupBy("commute_id", "day_of_week")
        .agg(min_by(schedule, when(is_feasible, sort_key)).alias("schedule"))
        .where(col("schedule").isNotNull())
        .select("commute_id", "day_of_week", "schedule.*")
    )


def format_daily_digest(trips: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Format the hourly means per working day and direction as a text digest of at most 24 lines."""

    def format_mean(metric: str) -> Column:
        return format_one_decimal(
            round_ratio(
                ExactNumber.summed(f"{metric}_sum"),
                col(f"{metric}_count"),
                1,
                half_even=True,
            )
        )

    return (
        _aggregate_hourly(_filter_working_days(trips, timezone), "local_date")
        .where((col("minutes_count") > 0) & (col("delay_count") > 0))
        .withColumn(
            "line",
            format_string(
                DIGEST_LINE_FORMAT,
                "local_hour",
                format_mean("minutes"),
                format_mean("delay"),
            ),
        )
        .groupBy("commute_id", "local_date", "direction")
        .agg(
            concat_ordered_lines(col("line"), "local_hour").alias("digest"),
            count("*").cast("int").alias("line_count"),
        )
    )


def day_reviews(
    trips: DataFrame, span: timedelta = PROFILE_SPAN, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute the mean delay, rush hour, slowest trip and minutes over baseline per commute, day and direction.

    A trip's baseline is the mean travel time for the same hour and weekday over the preceding ``span``.
    """
    slowest_trip = F.min(
        struct(
            (-col("travel_minutes")).alias("negated"), "created_at", "travel_minutes"
        )
    )
    non_null_minutes = explode(array_compact(array("travel_minutes")))
    valid_trips = _with_local_calendar(trips, timezone).withColumn(
        "travel_minutes", non_null_minutes
    )
    weekday_hour_window = Window.partitionBy(
        "commute_id", "direction", "day_of_week", "local_hour"
    )
    baseline_window = weekday_hour_window.orderBy(unix_date("local_date")).rangeBetween(
        -span.days, -1
    )
    hourly_df = _aggregate_hourly(
        valid_trips, "local_date", "day_of_week", worst=slowest_trip
    ).withColumns(
        {
            f"usual_{component}": F.sum(f"minutes_{component}").over(baseline_window)
            for component in _MEAN_COMPONENTS
        }
    )
    excess_minutes = (
        col("avg_minutes")
        - ExactNumber.summed("usual_sum").mean(col("usual_count")).double
    )
    daily_df = hourly_df.groupBy("commute_id", "local_date", "direction").agg(
        F.sum("samples").alias("samples"),
        *(
            F.sum(f"delay_{component}").alias(f"delay_{component}")
            for component in _MEAN_COMPONENTS
        ),
        max_by(
            "local_hour", struct("avg_minutes", "exact_minutes", -col("local_hour"))
        ).alias("rush_hour"),
        F.min("worst").alias("worst"),
        (
            F.sum(excess_minutes * col("samples"))
            / F.sum(when(excess_minutes.isNotNull(), col("samples")))
        ).alias("over"),
    )
    return daily_df.select(
        *("commute_id", "local_date", "direction", "samples"),
        ExactNumber.summed("delay_sum")
        .mean(col("delay_count"))
        .double.alias("avg_delay"),
        "rush_hour",
        col("worst.travel_minutes").alias("worst_minutes"),
        col("worst.created_at").alias("worst_at"),
        col("over").alias("minutes_over_usual"),
    )


def format_one_decimal(value: Column) -> Column:
    """Format a number to one decimal place, rounding half to even and never producing -0.0."""
    overflow_fallback = when(
        value.isNotNull(), format_string("%.1f", value.cast("double"))
    )
    return coalesce(
        bround(value, 1).try_cast("decimal(20,1)").cast("string"), overflow_fallback
    )


def concat_ordered_lines(line: Column, *order_by: str) -> Column:
    """Aggregate the lines of a small group into one newline-separated string, sorted by ``order_by``."""
    return array_join(
        sort_array(collect_list(struct(*order_by, line.alias("line"))))["line"], "\n"
    )


def _run(report_date: date, start: datetime, end: datetime) -> Column:
    values = {
        "report_date": report_date,
        "weekday": report_date.isoweekday(),
        "start": start,
        "end": end,
    }
    return struct(*(lit(value).alias(name) for name, value in values.items()))


def _build_weekday_profiles(trips: DataFrame, timezone: str) -> DataFrame:
    """Build two hour-to-means maps per commute and weekday. They total at most 48 entries, so plans need no join."""
    means = struct(
        col("exact_minutes").alias("minutes"),
        "avg_minutes",
        col("avg_delay").alias("delay"),
    )

    def build_hourly_map(direction: str) -> Column:
        entry = when(col("direction") == direction, struct("local_hour", means))
        return map_from_entries(collect_list(entry))

    return (
        _aggregate_hourly(_filter_working_days(trips, timezone), "day_of_week")
        .dropna(subset=["avg_minutes", "avg_delay"])
        .groupBy("commute_id", "day_of_week")
        .agg(
            build_hourly_map(TO_WORK).alias("out_hours"),
            build_hourly_map(TO_HOME).alias("back_hours"),
        )
    )


def _filter_valid_directions(trips: DataFrame) -> DataFrame:
    """Keep trips to work or home. Uses ``explode`` because predicate pushdown of a filter would repeat the JSON parse."""
    valid_direction = when(col("direction").isin(TO_WORK, TO_HOME), array("direction"))
    return trips.withColumn("direction", explode(valid_direction))


def _filter_working_days(trips: DataFrame, timezone: str) -> DataFrame:
    return _with_local_calendar(
        trips.where(F.weekday(to_local_time("created_at", timezone)) < FRIDAY), timezone
    )


def _with_local_calendar(trips: DataFrame, timezone: str) -> DataFrame:
    local_date = col("_clock").cast("date")
    weekday = F.weekday("_clock")
    return (
        _filter_valid_directions(trips)
        .withColumn("_clock", to_local_time("created_at", timezone))
        .withColumns(
            {
                "local_date": local_date,
                "week_start": date_sub(local_date, weekday),
                "day_of_week": weekday + 1,
                "local_hour": hour("_clock"),
            }
        )
    )


def _aggregate_hourly(
    trips: DataFrame, *keys: str, **extra_aggregates: Column
) -> DataFrame:
    """Compute the sum, count and mean of travel time and delay per commute, direction, local hour and ``keys``."""
    aggregates = {"samples": count("*"), **extra_aggregates}
    means = {}
    for metric, source_col in {
        "minutes": "travel_minutes",
        "delay": "delay_minutes",
    }.items():
        aggregates |= {
            **partial_sum_aggregates(f"{metric}_sum", col(source_col)),
            f"{metric}_count": count(source_col),
        }
        mean = ExactNumber.summed(f"{metric}_sum").mean(col(f"{metric}_count"))
        means |= {f"avg_{metric}": mean.double, f"exact_{metric}": mean.exact}
    return (
        trips.groupBy("commute_id", *keys, "direction", "local_hour")
        .agg(*alias_columns(aggregates))
        .withColumns(means)
    )

"""Evaluate how well stored scores and alarms predicted subsequent failures."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    substring_index,
    unix_micros,
    when,
)

from gaugeline.functions.clock import (
    HOUR,
    in_trailing_window,
    seconds_between,
    add_duration,
    utc_date,
)
from gaugeline.functions.sensors import NO_FAILURE, is_failure
from gaugeline.ml import evaluation
from gaugeline.operators.history import WindowFrames, History, latest
from gaugeline.operators.telemetry import ALARM_THRESHOLD

WARNING_HORIZON = timedelta(seconds=500)
FAILURE_MODES = ("HDF", "PWF", "CLOG", "BEARING")


def label_readings(
    metrics: DataFrame, horizon: timedelta = WARNING_HORIZON
) -> DataFrame:
    """Return the scored, healthy readings, with ``label`` 1 if their session fails within the next ``horizon``.

    ``failure_mode`` is the first entry in the next failure's comma-separated label, and ``probability`` is
    the stored score.
    """
    return _label_by_next_failure(
        metrics, _build_reverse_session_history(metrics), horizon
    )


def predict_from_alarms(labelled_df: DataFrame) -> DataFrame:
    """Set ``prediction`` to 1 where an alarm was raised, and 0 otherwise."""
    return labelled_df.withColumn("prediction", _is_alarm_raised().cast("int"))


def predict_from_threshold(
    labelled_df: DataFrame, threshold: float = ALARM_THRESHOLD
) -> DataFrame:
    """Set ``prediction`` by binarizing the stored score at ``threshold``."""
    return labelled_df.withColumn(
        "prediction", (col("probability") >= threshold).cast("int")
    )


def compute_recall_by_failure_mode(
    metrics: DataFrame, threshold: float = ALARM_THRESHOLD
) -> DataFrame:
    """Compute the recall of the stored scores for each failure mode."""
    predictions = predict_from_threshold(label_readings(metrics), threshold)
    return evaluation.recall_by_group(
        predictions.where(col("failure_mode").isin(*FAILURE_MODES)), "failure_mode"
    )


def compute_session_lead_times(metrics: DataFrame) -> DataFrame:
    """Return each session with an alarm or failure, and its lead time if the first alarm preceded the first failure."""
    has_alarm = _is_evaluable() & _is_alarm_raised()
    has_failure = is_failure("failure_type")
    lead_minutes = seconds_between("first_alarm_at", "first_failure_at") / 60
    return (
        metrics.where(has_alarm | has_failure)
        .groupBy("device_id", "session_id")
        .agg(
            F.min(when(has_alarm, col("ts"))).alias("first_alarm_at"),
            F.min(when(has_failure, col("ts"))).alias("first_failure_at"),
        )
        .withColumn("lead_minutes", when(lead_minutes > 0, lead_minutes))
    )


def compute_daily_quality(
    metrics: DataFrame, horizon: timedelta = WARNING_HORIZON
) -> DataFrame:
    """Compute true positives, false negatives, false positives and the mean session lead time per UTC date."""
    counts = (
        label_readings(metrics, horizon)
        .groupBy(utc_date("ts").alias("reading_date"))
        .agg(*_alarm_outcome_counts())
    )
    lead_times = (
        compute_session_lead_times(metrics)
        .groupBy(utc_date("first_alarm_at").alias("reading_date"))
        .agg(avg("lead_minutes").alias("lead_minutes"))
    )
    return _with_rates(counts, hours=24).join(lead_times, "reading_date", "left")


def compute_recent_quality(
    metrics: DataFrame,
    as_of: datetime,
    span: timedelta = 3 * HOUR,
    horizon: timedelta = WARNING_HORIZON,
) -> DataFrame:
    """Compute one row of alarm quality metrics for the readings and first alarms in the trailing ``span``.

    A failure just after the span still makes an alarm a true positive, and lead times use complete sessions.
    """
    extended_window_df = metrics.where(
        in_trailing_window("ts", as_of + horizon, span + horizon)
    )
    labelled_df = label_readings(extended_window_df, horizon).where(
        in_trailing_window("ts", as_of, span)
    )
    lead_times = compute_session_lead_times(metrics).where(
        in_trailing_window("first_alarm_at", as_of, span)
    )
    combined_df = labelled_df.unionByName(lead_times, allowMissingColumns=True)
    return _with_rates(
        combined_df.agg(
            *_alarm_outcome_counts(), avg("lead_minutes").alias("lead_minutes")
        ),
        span / HOUR,
    )


def sweep_alarm_settings(
    metrics: DataFrame,
    thresholds: Sequence[float] = evaluation.THRESHOLDS,
    min_run_lengths: Sequence[int] = (1, 2, 3),
    horizon: timedelta = WARNING_HORIZON,
) -> DataFrame:
    """Backtest every combination of alarm threshold and minimum run length.

    The last n scores all reach a threshold if and only if their minimum does. One rolling minimum column
    per run length therefore covers every threshold, without duplicating rows for each setting.
    """
    score = coalesce("fail_probability", lit(float("-inf")))

    def with_rolling_minimums(df: DataFrame, frames: WindowFrames) -> DataFrame:
        row_number = F.row_number().over(frames.ordered())
        minimums = {
            f"floor_{n}": when(row_number >= n, F.min(score).over(frames.last(n)))
            for n in min_run_lengths
        }
        return df.withColumns(minimums)

    def build_report_row(threshold: float, min_run: int) -> Column:
        is_alarm = (col(f"floor_{min_run}") >= threshold).eqNullSafe(True)
        counts = {
            **evaluation.outcome_counts(is_alarm),
            "tn": count_if(~is_alarm & (col("label") == 0)),
        }
        return evaluation.report_row(threshold=threshold, min_run=min_run, **counts)

    minimums_df = History(metrics, ["device_id"], ["ts", "id"]).trailing(
        metrics, max(min_run_lengths), with_rolling_minimums
    )
    labelled_df = _label_by_next_failure(
        minimums_df, _build_reverse_session_history(metrics), horizon
    )
    return evaluation.compute_report(
        labelled_df,
        [
            build_report_row(threshold, n)
            for threshold in thresholds
            for n in min_run_lengths
        ],
    )


def _is_alarm_raised() -> Column:
    return col("is_pre_failure").eqNullSafe(1)


def _alarm_outcome_counts() -> list[Column]:
    return [
        count.alias(name)
        for name, count in evaluation.outcome_counts(_is_alarm_raised()).items()
    ]


def _with_rates(counts: DataFrame, hours: float) -> DataFrame:
    return evaluation.with_precision_recall(counts).withColumn(
        "false_alarms_per_hour", col("fp") / hours
    )


def _is_evaluable() -> Column:
    return (col("failure_type") == NO_FAILURE) & col("fail_probability").isNotNull()


def _build_reverse_session_history(metrics: DataFrame) -> History:
    """Order each session newest first. Healthy rows sort first on ties, so they only match strictly later failures."""
    order_by = [-unix_micros("ts"), is_failure("failure_type"), bitwise_not("id")]
    return History(metrics, ["device_id", "session_id"], order_by)


def _label_by_next_failure(
    metrics: DataFrame, reverse_history: History, horizon: timedelta
) -> DataFrame:
    has_failure = is_failure("failure_type")
    next_failure_df = reverse_history.running(
        metrics.where(_is_evaluable() | has_failure),
        next_failure=latest(when(has_failure, struct("ts", "failure_type"))),
    )
    return next_failure_df.where(_is_evaluable()).withColumns(
        {
            "label": (col("next_failure.ts") <= add_duration("ts", horizon))
            .eqNullSafe(True)
            .cast("int"),
            "failure_mode": substring_index("next_failure.failure_type", ",", 1),
            "probability": col("fail_probability"),
        }
    )

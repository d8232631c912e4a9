"""Evaluate stored scores and alarms against the failures that followed within 500 seconds."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugeline.ml import evaluation
from gaugeline.operators import alarm_quality
from gaugeline.operators.fleet import DASHBOARD_SPAN
from gaugeline.plans.moments import AS_OF
from gaugeline.sources.inputs import read_table


def alarm_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of raised alarms against subsequent failures."""
    return evaluation.confusion_matrix(
        alarm_quality.predict_from_alarms(_read_labelled_readings(spark, data_dir))
    )


def alarm_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the stored scores for normal and pre-failure readings."""
    return evaluation.class_report(
        alarm_quality.predict_from_threshold(_read_labelled_readings(spark, data_dir))
    )


def alarm_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the stored scores."""
    return evaluation.roc_auc(_read_labelled_readings(spark, data_dir))


def precision_recall_at_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the stored scores at six thresholds."""
    return evaluation.precision_recall_at(_read_labelled_readings(spark, data_dir))


def recall_by_failure_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall of the stored scores for each failure mode."""
    return alarm_quality.compute_recall_by_failure_mode(_read_metrics(spark, data_dir))


def operational_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live alarm's daily recall, precision, false alarms per hour and lead time."""
    return alarm_quality.compute_daily_quality(_read_metrics(spark, data_dir))


def recent_alarm_quality(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    span: timedelta = DASHBOARD_SPAN,
) -> DataFrame:
    """Compute the live alarm's recall, precision, false alarms per hour and lead time over the last three hours."""
    return alarm_quality.compute_recent_quality(
        _read_metrics(spark, data_dir), as_of, span
    )


def session_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's first alarm and first failure, to identify failures with no prior alarm."""
    return alarm_quality.compute_session_lead_times(_read_metrics(spark, data_dir))


def alarm_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true positives and false alarms for each threshold and minimum run length."""
    return alarm_quality.sweep_alarm_settings(_read_metrics(spark, data_dir))


def _read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hvac_metrics")


def _read_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return alarm_quality.label_readings(_read_metrics(spark, data_dir))

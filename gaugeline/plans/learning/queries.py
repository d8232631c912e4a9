"""Queries for fault rules, training sets, features, dataset splits and the four models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from gaugeline.ml import drift, features, training_sets
from gaugeline.ml.training_sets import (
    COMPACT_FAILURE_SET,
    FAILURE_SET,
    RUL_SET,
    SHORT_HORIZON_SET,
    TrainingSet,
)
from gaugeline.operators.telemetry import VELOCITIES
from gaugeline.session import create_run_path
from gaugeline.sources.inputs import read_table


def detect_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all three versions of the fault rules to each test rig reading."""
    return training_sets.detect_failures(_read_runs(spark, data_dir))


def training_set_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the main training set's rows and sequences by label, induced anomaly mode and fault combination."""
    return training_sets.compute_label_distribution(
        training_sets.failure_labels(_read_runs(spark, data_dir))
    )


def rul_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of the remaining useful life (RUL) target."""
    return training_sets.rul_summary(training_sets.rul_set(_read_runs(spark, data_dir)))


def rul_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 34 features of the remaining useful life (RUL) model."""
    return features.rul_features(_read_runs(spark, data_dir))


def short_horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 37 features of the lightweight pre-failure model."""
    return features.short_horizon_features(_read_runs(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights to compensate for imbalanced failure classes."""
    return training_sets.compute_class_weights(
        _read_labelled_samples(spark, data_dir), "failure_class"
    )


def sensor_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of fleet sensor readings from the test rig training data."""
    return drift.compute_daily_drift(
        _read_runs(spark, data_dir), read_table(spark, data_dir, "hvac_metrics")
    )


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_runs")


def _read_labelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_sets.label_samples(read_table(spark, data_dir, "machine_samples"))


def _create_output_path(spark: SparkSession) -> str:
    return create_run_path(spark, "model")

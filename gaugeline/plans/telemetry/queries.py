"""Queries for the ingestion gateway, per-device signals and telemetry consumers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs import ingest
from gaugeline.ml import features
from gaugeline.operators import gateway, telemetry
from gaugeline.plans.moments import STREAM_ENDS_AT
from gaugeline.session import create_run_path
from gaugeline.sources.inputs import read_table, stream_table
from gaugeline.streaming.aggregates import DeviceStateJob
from gaugeline.streaming.alert_board import AlertDashboardJob
from gaugeline.streaming.silences import DeviceOfflineJob


def telemetry_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp and publish the events from valid posts, and quarantine invalid posts."""
    return ingest.ingest_device_posts(
        read_table(spark, data_dir, "telemetry_posts"),
        create_run_path(spark, "gateway"),
    )


def telemetry_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posted event, field and reason for each validation error."""
    return gateway.explode_validation_errors(
        gateway.validate_posts(read_table(spark, data_dir, "telemetry_posts"))
    )


def unknown_failure_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrecognised failure labels with their occurrence counts."""
    return telemetry.find_unknown_failure_labels(_read_messages(spark, data_dir))


def sensor_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature delta, power, load ratio and sensor rates of change for each reading."""
    return telemetry.compute_sensor_signals(_read_messages(spark, data_dir))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's twelve signals and their rolling means, trends and deviations since the last service."""
    return features.compute_rolling_features(_read_messages(spark, data_dir))


def model_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 93 features of the pre-failure model for each reading."""
    return features.model_feature_vectors(_read_messages(spark, data_dir))


def service_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's readings into episodes delimited by repairs."""
    return telemetry.service_episodes(_read_messages(spark, data_dir))


def session_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's sessions with the service event or new session that indicates a repair."""
    return telemetry.session_episodes(_read_messages(spark, data_dir))


def device_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uptime for each reading, extrapolating it where none was reported."""
    return telemetry.compute_device_uptime(_read_messages(spark, data_dir))


def streak_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alarm for each reading that is at least the third consecutive high score."""
    return telemetry.streak_alarms(_read_messages(spark, data_dir))


def device_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's current state from the telemetry stream."""
    job = DeviceStateJob(spark, create_run_path(spark, "device-states"))
    return job.run(stream_table(spark, data_dir, "hvac_telemetry")).result()


def device_silence_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = STREAM_ENDS_AT
) -> DataFrame:
    """Detect offline periods over one minute, with the device's failure state at the start and its reconnect time."""
    job = DeviceOfflineJob(spark, create_run_path(spark, "silences"))
    return job.run(stream_table(spark, data_dir, "hvac_telemetry")).silences(as_of)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hvac_telemetry")

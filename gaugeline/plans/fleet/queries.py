"""Queries for the fleet dashboard panels and reading retention. If ``devices`` is omitted, all devices are included."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.clock import HOUR
from gaugeline.operators import fleet
from gaugeline.plans.moments import AS_OF
from gaugeline.session import create_run_path
from gaugeline.sources.inputs import read_table
from gaugeline.sources.table import Table


def device_tower(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank recently seen devices by their latest failure probability."""
    return fleet.device_tower(
        _read_status(spark, data_dir), _read_metrics(spark, data_dir), as_of
    )


def fleet_status_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the devices that are online, failing and at each severity level."""
    return fleet.count_devices_by_status(_read_status(spark, data_dir), as_of)


def failing_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently failing devices, most recently seen first."""
    return fleet.failing_devices(_read_status(spark, data_dir))


def device_map(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return online devices with their location and colour score."""
    return fleet.build_device_map(_read_status(spark, data_dir), as_of)


def device_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all known devices in sorted order."""
    return fleet.device_list(_read_status(spark, data_dir))


def latest_device_reading(
    spark: SparkSession, data_dir: str, devices: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest score, severity, speed and failure code for each device."""
    return fleet.get_latest_readings(_read_metrics(spark, data_dir, devices))


def device_alert_counts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    devices: Sequence[str] | None = None,
    span: timedelta = HOUR,
    alert_log: str | None = None,
) -> DataFrame:
    """Count alerts per known device over the last ``span`` (one hour by default)."""
    alerts = _read_alerts(spark, data_dir, devices, alert_log)
    return fleet.count_alerts_per_device(
        _read_status(spark, data_dir, devices), alerts, as_of, span
    )


def recent_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    devices: Sequence[str] | None = None,
    span: timedelta = fleet.DASHBOARD_SPAN,
    alert_log: str | None = None,
) -> DataFrame:
    """Return the latest 100 alerts in the last ``span`` (three hours by default)."""
    return fleet.recent_alerts(
        _read_alerts(spark, data_dir, devices, alert_log), as_of, span
    )


def device_sensor_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    devices: Sequence[str] | None = None,
    span: timedelta = fleet.DASHBOARD_SPAN,
) -> DataFrame:
    """Return score and sensor time series for the last ``span`` (three hours by default)."""
    return fleet.build_sensor_series(
        _read_metrics(spark, data_dir), as_of, devices, span
    )


def live_telemetry_table(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    devices: Sequence[str] | None = None,
    span: timedelta = fleet.DASHBOARD_SPAN,
) -> DataFrame:
    """Return each device's latest 200 readings in the last ``span`` (three hours by default), rounded for display."""
    return fleet.build_live_table(_read_metrics(spark, data_dir, devices), as_of, span)


def device_state_timeline(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    devices: Sequence[str] | None = None,
    span: timedelta = fleet.DASHBOARD_SPAN,
) -> DataFrame:
    """Return each device's operating state per minute."""
    return fleet.build_state_timeline(
        _read_metrics(spark, data_dir, devices), as_of, span
    )


def heuristic_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a risk score for each stored reading from its proximity to the fault thresholds."""
    return fleet.compute_heuristic_risk_scores(_read_metrics(spark, data_dir))


def _read_status(
    spark: SparkSession, data_dir: str, devices: Sequence[str] | None = None
) -> DataFrame:
    return fleet.filter_devices(
        read_table(spark, data_dir, "hvac_device_status"), devices
    )


def _read_metrics(
    spark: SparkSession, data_dir: str, devices: Sequence[str] | None = None
) -> DataFrame:
    return fleet.filter_devices(read_table(spark, data_dir, "hvac_metrics"), devices)


def _read_alerts(
    spark: SparkSession,
    data_dir: str,
    devices: Sequence[str] | None,
    alert_log: str | None,
) -> DataFrame:
    """Read a consumer's ``alert_log`` if given, regardless of its settings; otherwise derive alerts from the readings."""
    alerts = (
        Table(spark, alert_log).read()
        if alert_log
        else _read_metrics(spark, data_dir).where(fleet.is_alert())
    )
    return fleet.filter_devices(alerts, devices)

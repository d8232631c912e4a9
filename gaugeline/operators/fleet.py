"""Queries for the fleet dashboard panels, built on the device status table and stored readings.

Device clocks can run ahead, so lookback filters such as "the last three hours" have no upper bound.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    every,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from gaugeline.functions import sensors
from gaugeline.functions.bands import encode_label
from gaugeline.functions.clock import HOUR, MINUTE, floor_to, seconds_between
from gaugeline.functions.exact import ExactNumber, round_ratio
from gaugeline.operators.history import History
from gaugeline.operators.lookup import filter_by_keys
from gaugeline.operators.ranking import newest, get_latest_per_key, with_row_number
from gaugeline.operators.telemetry import ALARM_THRESHOLD
from gaugeline.session import checkpointed

ONLINE_SPAN = MINUTE
TOWER_SPAN = 10 * MINUTE
DASHBOARD_SPAN = 3 * HOUR
MAX_LISTED_ALERTS = 100
ALERT_COLUMNS = ("ts", "device_id", "ml_score", "failure_type", "severity")
ZERO_CELSIUS_IN_KELVIN = Decimal("273.15")

# Dashboard display values: a numeric code for each individual failure type, and the scores that set map colours.
FAILURE_CODES = {"HDF": 1, "PWF": 2, "OSF": 3, "TWF": 4}
FAILING_MAP_SCORE = 0.95
SEVERITY_MAP_SCORES = {"CRITICAL": 0.85, "WARNING": 0.55}
NORMAL_MAP_SCORE = 0.2


def filter_devices(df: DataFrame, devices: Sequence[str] | None) -> DataFrame:
    """Filter to the devices selected on the dashboard, or return all rows if none are given."""
    return df.where(col("device_id").isin(*devices)) if devices else df


def is_alert(threshold: float = ALARM_THRESHOLD) -> Column:
    """Return whether a stored reading belongs in the alert log: it raised an alarm or scored at least ``threshold``."""
    return (col("is_pre_failure") == 1) | (col("ml_score") >= threshold)


def count_devices_by_status(status: DataFrame, as_of: datetime) -> DataFrame:
    """Count total, online and failing devices, and the devices at each severity."""
    severities = ("OK", "WARNING", "CRITICAL")
    return status.agg(
        F.count("*").alias("devices"),
        count_if(_seen_within(as_of, ONLINE_SPAN)).alias("online_devices"),
        count_if(sensors.is_failure("last_failure_type")).alias("failing_devices"),
        *(
            count_if(col("last_severity") == name).alias(f"{name.lower()}_devices")
            for name in severities
        ),
    )


def device_list(status: DataFrame) -> DataFrame:
    """List all known devices, numbered by ID in code point order."""
    return with_row_number(status.select("device_id"), ["device_id"])


def failing_devices(status: DataFrame) -> DataFrame:
    """List the currently failing devices, most recently seen first."""
    failing_df = status.where(sensors.is_failure("last_failure_type"))
    display_df = failing_df.select(
        "device_id", "last_failure_type", "last_severity", "last_seen"
    )
    return with_row_number(display_df, [-unix_micros("last_seen"), "device_id"])


def build_device_map(status: DataFrame, as_of: datetime) -> DataFrame:
    """Return online devices with their coordinates and the score that sets their map colour."""
    score = when(sensors.is_failure("last_failure_type"), FAILING_MAP_SCORE).otherwise(
        encode_label(col("last_severity"), SEVERITY_MAP_SCORES, NORMAL_MAP_SCORE)
    )
    return status.where(_seen_within(as_of, ONLINE_SPAN)).select(
        "device_id",
        col("lat").alias("latitude"),
        col("lng").alias("longitude"),
        col("last_severity").alias("severity"),
        "last_failure_type",
        "last_seen",
        score.alias("score"),
    )


def device_tower(
    status: DataFrame, metrics: DataFrame, as_of: datetime, span: timedelta = TOWER_SPAN
) -> DataFrame:
    """Rank recently seen devices by their latest failure probability, descending with nulls last."""
    readings = metrics.select(
        "device_id", "ts", "id", "fail_probability", "is_pre_failure"
    )
    active_df = status.where(_seen_within(as_of, span))
    risk_df = active_df.join(
        find_latest_readings_for_devices(
            readings, active_df.select("device_id"), as_of - HOUR
        ),
        "device_id",
        "left",
    ).select(
        "device_id",
        col("last_failure_type").alias("failure"),
        col("last_severity").alias("severity"),
        F.round("fail_probability", 2).alias("fail_prob"),
        "is_pre_failure",
        round_ratio(col("uptime_seconds"), 60, 1, half_even=False).alias("uptime_min"),
        F.round(seconds_between("last_seen", lit(as_of)))
        .cast("bigint")
        .alias("seconds_ago"),
    )
    return with_row_number(
        checkpointed(risk_df),
        [col("fail_prob").isNull(), 0 - col("fail_prob"), "device_id"],
    )


def find_latest_readings_for_devices(
    metrics: DataFrame, devices: DataFrame, recent_cutoff: datetime
) -> DataFrame:
    """Return the latest reading for each of ``devices``.

    Rows before ``recent_cutoff`` are read only for devices with no reading since then.
    """

    def get_latest_for_devices(readings: DataFrame, device_ids: DataFrame) -> DataFrame:
        return get_latest_per_key(
            filter_by_keys(readings, device_ids), ["device_id"], ["ts", "id"]
        )

    recent_readings = checkpointed(
        get_latest_for_devices(metrics.where(col("ts") >= recent_cutoff), devices)
    )
    missing_devices = devices.join(recent_readings, "device_id", "left_anti")
    return recent_readings.unionByName(
        get_latest_for_devices(
            metrics.where(col("ts") < recent_cutoff), missing_devices
        )
    )


def get_latest_readings(metrics: DataFrame) -> DataFrame:
    """Return each device's latest reading, with the failure type encoded as a number."""
    failure_code = encode_label(col("failure_type"), FAILURE_CODES, 0)
    readings = metrics.select(
        "device_id",
        "id",
        "ts",
        "ml_score",
        "severity",
        "rpm",
        failure_code.alias("failure_code"),
    )
    return get_latest_per_key(readings, ["device_id"], ["ts", "id"])


def count_alerts_per_device(
    status: DataFrame, alerts: DataFrame, as_of: datetime, span: timedelta = HOUR
) -> DataFrame:
    """Count the alerts in the last ``span`` for every known device."""
    counts = alerts.where(col("ts") > as_of - span).groupBy("device_id").count()
    return status.join(counts, "device_id", "left").select(
        "device_id", zeroifnull("count").alias("alerts")
    )


def recent_alerts(
    alerts: DataFrame,
    as_of: datetime,
    span: timedelta = DASHBOARD_SPAN,
    count: int = MAX_LISTED_ALERTS,
) -> DataFrame:
    """Return the latest ``count`` alerts in the last ``span``."""
    return newest(
        _since(alerts, as_of, span).select("id", *ALERT_COLUMNS), ["ts", "id"], count
    )


def build_sensor_series(
    metrics: DataFrame,
    as_of: datetime,
    devices: Sequence[str] | None = None,
    span: timedelta = DASHBOARD_SPAN,
) -> DataFrame:
    """Build score and sensor time series for ``devices`` (all by default), with points numbered in time order."""
    readings = filter_devices(_since(metrics, as_of, span), devices)
    return (
        _build_device_history(readings)
        .numbered(readings, "point_no")
        .select(
            *("id", "device_id", "point_no", "ts", "ml_score"),
            (col("air_temp") - float(ZERO_CELSIUS_IN_KELVIN)).alias("air_c"),
            (col("proc_temp") - float(ZERO_CELSIUS_IN_KELVIN)).alias("proc_c"),
            *("rpm", "torque", "vibration"),
        )
    )


def build_live_table(
    metrics: DataFrame,
    as_of: datetime,
    span: timedelta = DASHBOARD_SPAN,
    count: int = 200,
) -> DataFrame:
    """Return each device's latest ``count`` readings, rounded for display."""

    def to_celsius(kelvin_col: str) -> Column:
        degrees = ExactNumber.of(col(kelvin_col)) - ExactNumber.of(
            lit(ZERO_CELSIUS_IN_KELVIN)
        )
        return coalesce(F.round(degrees.exact, 1).cast("double"), degrees.double)

    readings = _since(metrics, as_of, span)
    return (
        _build_device_history(readings)
        .newest(readings, count)
        .select(
            *("device_id", "place", "id", "ts"),
            to_celsius("air_temp").alias("air_c"),
            to_celsius("proc_temp").alias("proc_c"),
            "rpm",
            F.round("torque", 1).alias("torque_nm"),
            F.round("vibration", 3).alias("vibration"),
            F.round("ml_score", 3).alias("ml_score"),
            *("failure_type", "severity"),
        )
    )


def build_state_timeline(
    metrics: DataFrame, as_of: datetime, span: timedelta = DASHBOARD_SPAN
) -> DataFrame:
    """Compute a ``working`` flag per device and minute: 1 if every reading reports no failure, otherwise 0."""
    return (
        _since(metrics, as_of, span)
        .groupBy("device_id", floor_to("ts", MINUTE).alias("minute_start"))
        .agg(
            every(col("failure_type").eqNullSafe(sensors.NO_FAILURE))
            .cast("int")
            .alias("working")
        )
    )


def compute_heuristic_risk_scores(metrics: DataFrame) -> DataFrame:
    """Compute the fault count and rule-based risk score for each reading."""
    fault_counts = metrics.withColumn("fault_count", sensors.fault_count())
    return fault_counts.select(
        "id",
        "fault_count",
        sensors.heuristic_risk(col("fault_count")).alias("risk_score"),
    )


def _seen_within(as_of: datetime, span: timedelta) -> Column:
    return col("last_seen") > as_of - span


def _since(metrics: DataFrame, as_of: datetime, span: timedelta) -> DataFrame:
    return metrics.where(col("ts") >= as_of - span)


def _build_device_history(readings: DataFrame) -> History:
    return History(readings, ["device_id"], ["ts", "id"])

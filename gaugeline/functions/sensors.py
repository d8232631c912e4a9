"""Ventilation unit physics: derived signals, fault rules and a heuristic risk score."""

from __future__ import annotations

import math
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    nullif,
    when,
)

NO_FAILURE = "None"

# Default value for each sensor, used when a device omits the reading.
NOMINAL_READINGS = {
    "air_temp": 300.0,
    "proc_temp": 310.0,
    "rpm": 1538.0,
    "torque": 40.0,
    "vibration": 0.03,
}
SENSORS = tuple(NOMINAL_READINGS)

# Fault thresholds: temperature deltas in kelvin, power in watts, torque in Nm, wear in minutes, strain in Nm*min.
MIN_COOLING_TEMP_DELTA = 8.6
MIN_COOLING_RPM = 1380
MIN_POWER = 3500
MAX_POWER = 9000
CLOG_TORQUE = 60
STRICT_CLOG_TORQUE = 45
CLOG_TEMP_DELTA = 13.5
MAX_VIBRATION = 0.8
WEAR_FAILURE_MIN = 200
WEAR_FAILURE_MAX = 240
MAX_STRAIN = {"L": 13000, "M": 12000, "H": 11000}


def delta_temp() -> Column:
    """Return the process temperature minus the air temperature."""
    return col("proc_temp") - col("air_temp")


def power_w() -> Column:
    """Return the shaft power in watts."""
    return col("torque") * col("rpm") * 2 * math.pi / 60


def load_to_temp_ratio() -> Column:
    """Return the ratio of power to absolute temperature delta, in watts per kelvin."""
    return power_w() / (F.abs(delta_temp()) + 0.001)


def strain_limit() -> Column:
    """Return the maximum strain (wear times torque) for the row's product type, or null for an unknown type."""
    return coalesce(
        *(
            when(col("product_type") == product_type, limit)
            for product_type, limit in MAX_STRAIN.items()
        )
    )


def fault_margins() -> dict[str, Column]:
    """Return the margins to the heat and power thresholds, negative when a threshold is violated."""
    return {
        "hdf_margin": delta_temp() - MIN_COOLING_TEMP_DELTA,
        "pwf_margin": least(power_w() - MIN_POWER, MAX_POWER - power_w()),
    }


def wear_rules() -> dict[str, Column]:
    """Return the fault rules for machines with a wear sensor: heat, power, overstrain and tool wear."""
    strain = col("tool_wear") * col("torque")
    return {
        **_heat_and_power_rules(),
        "OSF": strain > coalesce(strain_limit(), lit(MAX_STRAIN["L"])),
        "TWF": col("tool_wear").between(WEAR_FAILURE_MIN, WEAR_FAILURE_MAX),
    }


def ventilation_rules(clog_torque: float = CLOG_TORQUE) -> dict[str, Column]:
    """Return the fault rules for ventilation units: heat, power, clogged filter and worn bearing."""
    return {
        **_heat_and_power_rules(),
        "CLOG": (col("torque") > clog_torque) | (delta_temp() > CLOG_TEMP_DELTA),
        "BEARING": col("vibration") > MAX_VIBRATION,
    }


def format_fault_label(rules: dict[str, Column]) -> Column:
    """Return the comma-separated names of the triggered rules, or 'None' if no rule is triggered."""
    fault_names = concat_ws(
        ",", *(when(condition, name) for name, condition in rules.items())
    )
    return coalesce(nullif(fault_names, lit("")), lit(NO_FAILURE))


def is_failure(label_col: str) -> Column:
    """Return whether the label is anything other than 'None', or null if the label is null."""
    return col(label_col) != NO_FAILURE


def fault_count() -> Column:
    """Count the triggered ventilation rules. Returns null if any sensor reading is missing."""
    has_all_readings = reduce(and_, (col(sensor).isNotNull() for sensor in SENSORS))
    return when(
        has_all_readings,
        reduce(
            add, (condition.cast("int") for condition in ventilation_rules().values())
        ),
    )


def heuristic_risk(n_faults: Column) -> Column:
    """Score risk from 0.02 to 0.39 by proximity to a threshold if fault-free, otherwise from 0.42 up by fault count."""
    proximity = greatest(
        _linear_ramp(delta_temp(), MIN_COOLING_TEMP_DELTA + 6, MIN_COOLING_TEMP_DELTA)
        * _linear_ramp(col("rpm"), MIN_COOLING_RPM + 500, MIN_COOLING_RPM),
        _linear_ramp(power_w(), 6500, MIN_POWER),
        _linear_ramp(power_w(), 6500, MAX_POWER),
        _linear_ramp(col("torque"), 40, 65),
        _linear_ramp(col("vibration"), 0.3, MAX_VIBRATION),
    )
    no_fault_risk = least(lit(0.39), 0.02 + 0.38 * proximity)
    return when(n_faults == 0, no_fault_risk).otherwise(0.42 + 0.15 * (n_faults - 1))


def _heat_and_power_rules() -> dict[str, Column]:
    return {
        "HDF": (delta_temp() < MIN_COOLING_TEMP_DELTA) & (col("rpm") < MIN_COOLING_RPM),
        "PWF": (power_w() < MIN_POWER) | (power_w() > MAX_POWER),
    }


def _linear_ramp(value: Column, safe_value: float, limit: float) -> Column:
    """Scale ``value`` linearly from 0 at ``safe_value`` to 1 at ``limit``, clamped to [0, 1]."""
    return greatest(
        lit(0.0), least(lit(1.0), (value - float(safe_value)) / (limit - safe_value))
    )

"""Data drift between the fleet's sensor readings and the rig data used to train the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    avg,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    ln,
    struct,
    when,
    zip_with,
)

from gaugeline.functions.clock import utc_date
from gaugeline.functions.sensors import SENSORS
from gaugeline.operators.history import History, total
from gaugeline.session import checkpointed

NUM_BINS = 10
MIN_BIN_SHARE = 0.0001


def compute_daily_drift(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute drift metrics per UTC date and sensor.

    Reports the fleet and rig means, the share of readings outside the rig's range and the population stability index
    (PSI). Bin edges are the exact deciles of the rig values; a value on an edge falls into the lower bin.
    """
    value = col("value")
    n_readings = col("readings")
    rig_readings = runs.select("sequence_id", "step", *SENSORS).distinct()
    # The profile has one row per sensor, so it is small enough to broadcast.
    rig_profile = broadcast(
        checkpointed(
            _build_rig_profile(
                checkpointed(
                    _unpivot_sensors(rig_readings).groupBy("sensor", "value").count()
                )
            )
        )
    )
    daily_stats = (
        _unpivot_sensors(metrics, utc_date("ts").alias("reading_date"))
        .join(rig_profile, "sensor")
        .groupBy("reading_date", "sensor")
        .agg(
            count("*").alias("readings"),
            avg(value).alias("fleet_mean"),
            count_if(~value.between(col("least"), col("greatest"))).alias("outside"),
            array(
                *(
                    count_if(value <= col("cuts")[i]["value"])
                    for i in range(NUM_BINS - 1)
                )
            ).alias("up_to"),
        )
    )
    shares = _bin_shares(col("up_to"), n_readings), _bin_shares(
        col("cuts.up_to"), col("rig_rows")
    )
    psi_terms = zip_with(
        *shares, lambda actual, expected: (actual - expected) * ln(actual / expected)
    )
    return daily_stats.join(rig_profile, "sensor").select(
        *("reading_date", "sensor", "readings", "fleet_mean", "rig_mean"),
        (col("outside") / n_readings).alias("outside_share"),
        aggregate(psi_terms, lit(0.0), lambda acc, x: acc + x).alias("drift_index"),
    )


def _unpivot_sensors(readings: DataFrame, *id_cols: Column) -> DataFrame:
    entries = (
        struct(lit(name).alias("sensor"), col(name).cast("double").alias("value"))
        for name in SENSORS
    )
    return readings.select(*id_cols, inline(array(*entries))).where(
        col("value").isNotNull()
    )


def _build_rig_profile(histogram: DataFrame) -> DataFrame:
    """Compute each sensor's count, mean, range and deciles, with the cumulative row count (``up_to``) at each decile."""
    value, n_rows = col("value"), col("count")
    totals = histogram.groupBy("sensor").agg(
        F.sum(n_rows).alias("rig_rows"),
        (F.sum(value * n_rows) / F.sum(n_rows)).alias("rig_mean"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    )
    cumulative = History(histogram, ["sensor"], ["value"]).running(
        histogram, up_to=total(n_rows)
    )
    decile_conditions = (
        col("up_to") * NUM_BINS >= decile * col("rig_rows")
        for decile in range(1, NUM_BINS)
    )
    bin_edges = array(
        *(
            F.min(when(condition, struct("value", "up_to")))
            for condition in decile_conditions
        )
    )
    return (
        cumulative.join(broadcast(totals), "sensor")
        .groupBy(*totals.columns)
        .agg(bin_edges.alias("cuts"))
    )


def _bin_shares(cumulative_counts: Column, n_rows: Column) -> Column:
    lower = array_prepend(cumulative_counts, lit(0).cast("bigint"))
    upper = array_append(cumulative_counts, n_rows)
    return zip_with(
        lower,
        upper,
        lambda low, high: greatest((high - low) / n_rows, lit(MIN_BIN_SHARE)),
    )

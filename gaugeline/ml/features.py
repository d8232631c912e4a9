"""Feature engineering shared by training, rescoring and the streaming consumer."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lag,
    least,
    lit,
    row_number,
    struct,
    when,
)

from gaugeline.functions import sensors
from gaugeline.operators.history import WindowFrames, History
from gaugeline.operators.lookup import lookup_join
from gaugeline.operators.ranking import with_row_number
from gaugeline.operators.rolling import with_moments
from gaugeline.operators.telemetry import (
    VELOCITY_SENSORS,
    SIGNALS,
    VELOCITIES,
    build_device_history,
    deduplicate_messages,
    is_service,
    compute_per_episode,
    with_signals,
    with_uptime,
)
from gaugeline.session import checkpointed

STEP_SECONDS = 10
UPTIME_SCALE = 1800

# Window lengths, in rows.
WINDOWS = {"short": 5, "mid": 20, "long": 60}
SHORT_HORIZON_WINDOW = 20
RUL_WINDOW = 3

# The oldest row in the longest window needs one preceding row to compute its velocity.
FEATURE_LOOKBACK_ROWS = WINDOWS["long"]

STATISTICS = ("ma_short", "ma_mid", "ma_long", "trend_sl", "trend_ml", "std_mid")
ROLLING_STATISTICS = tuple(
    f"{signal}_{statistic}" for signal in SIGNALS for statistic in STATISTICS
)
TRENDS = {
    f"{signal}_{trend}": f"{signal}_{mean} - {signal}_ma_long"
    for signal in SIGNALS
    for trend, mean in (("trend_sl", "ma_short"), ("trend_ml", "ma_mid"))
}
FILL_RATIOS = tuple(f"buffer_fill_{name}" for name in WINDOWS)
ROLLING_FEATURES = (*SIGNALS, *ROLLING_STATISTICS, *FILL_RATIOS)
PROXIMITY_FEATURES = (
    "hdf_margin",
    "pwf_margin",
    "thermal_instability",
    "mechanical_instability",
    "load_ratio_trend",
)
PREFAILURE_FEATURES = (
    *SIGNALS,
    *ROLLING_STATISTICS,
    "uptime_norm",
    *FILL_RATIOS,
    *PROXIMITY_FEATURES,
)

DRIFT_STATISTICS = ("rmean", "rgrad", "rstd")
SHORT_HORIZON_SIGNALS = (*sensors.SENSORS, "delta_temp", "power_w", *VELOCITIES)
SHORT_HORIZON_FEATURES = (
    *("uptime_norm", "buffer_fill_ratio", "hdf_margin", "pwf_margin"),
    *(
        f"{signal}_{statistic}"
        for signal in SHORT_HORIZON_SIGNALS
        for statistic in DRIFT_STATISTICS
    ),
)
SHORT_HORIZON_PRODUCT_FEATURES = (
    "product_type_enc",
    *(name for name in SHORT_HORIZON_FEATURES if name != "buffer_fill_ratio"),
)
RUL_SIGNALS = (
    "air_temp",
    "proc_temp",
    "rpm",
    "torque",
    "tool_wear",
    "vibration",
    "delta_temp",
    "power_w",
)
RUL_FEATURES = (
    *(
        "product_type_enc",
        "step_norm",
        "hdf_margin",
        "pwf_margin",
        "osf_margin",
        "twf_margin",
    ),
    *(f"{sensor}_rate" for sensor in VELOCITY_SENSORS),
    *(
        f"{signal}_{statistic}"
        for signal in RUL_SIGNALS
        for statistic in DRIFT_STATISTICS
    ),
)


def build_sequence_history(runs: DataFrame) -> History:
    """Build a history of test-rig readings, partitioned by sequence and ordered by step."""
    return History(runs, ["sequence_id"], ["step"])


def step_fill_ratio() -> Column:
    """Return the fill ratio of the short-horizon window implied by the step number, capped at 1."""
    return least(lit(1.0), (col("step") + 1.0) / SHORT_HORIZON_WINDOW)


def with_rolling_features(readings: DataFrame, frames: WindowFrames) -> DataFrame:
    """Add the twelve signals, six rolling statistics per signal, and the fill ratios of the three windows."""
    short, mid, long = WINDOWS.values()
    feature_exprs = [
        f"rows_{length} / {length} AS buffer_fill_{name}"
        for name, length in WINDOWS.items()
    ]
    for signal in SIGNALS:
        feature_exprs += [
            f"moments_{length}.{signal}_mean AS {signal}_ma_{name}"
            for name, length in WINDOWS.items()
        ]
        feature_exprs.append(
            f"sqrt(moments_{mid}.{signal}_m2 / rows_{mid}) AS {signal}_std_mid"
        )
    signals_df = with_signals(readings, frames)
    moments_df = with_moments(
        signals_df, frames, SIGNALS, (short, mid, long), spread_up_to=mid
    )
    rolling_df = with_trends(moments_df.selectExpr(*signals_df.columns, *feature_exprs))
    return rolling_df.selectExpr(*signals_df.columns, *FILL_RATIOS, *ROLLING_STATISTICS)


def with_trends(means_df: DataFrame) -> DataFrame:
    """Add each signal's trends: its short and mid moving averages minus its long moving average."""
    return means_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in TRENDS.items())
    )


def with_proximity_features(rolling_df: DataFrame, uptime_seconds: Column) -> DataFrame:
    """Add normalized uptime and fault proximity features, completing the pre-failure model's 93 features."""
    return rolling_df.withColumns(
        {
            "uptime_norm": uptime_seconds / UPTIME_SCALE,
            **sensors.fault_margins(),
            "thermal_instability": col("proc_temp_std_mid") * col("delta_temp_std_mid"),
            "mechanical_instability": col("vibration_std_mid") * col("torque_std_mid"),
            "load_ratio_trend": col("load_to_temp_ratio_trend_sl"),
        }
    )


def with_model_features(messages: DataFrame, history: History) -> DataFrame:
    """Add the pre-failure model's features to device messages with ``uptime``. Windows reset after each service."""
    return with_proximity_features(
        compute_per_episode(
            messages, history, FEATURE_LOOKBACK_ROWS, with_rolling_features
        ),
        col("uptime"),
    )


def compute_rolling_features(messages: DataFrame) -> DataFrame:
    """Compute the signals, rolling statistics and fill ratios for each device reading."""
    readings = deduplicate_messages(messages, *sensors.SENSORS)
    rolling_df = compute_per_episode(
        readings,
        build_device_history(messages),
        FEATURE_LOOKBACK_ROWS,
        with_rolling_features,
    )
    return rolling_df.where(~is_service()).select(
        "msg_id", "device_id", *ROLLING_FEATURES
    )


def model_feature_vectors(messages: DataFrame) -> DataFrame:
    """Compute the pre-failure model's 93 features for each device reading, matching the streaming consumer."""
    history = build_device_history(messages)
    uptime_df = with_uptime(
        deduplicate_messages(messages, "uptime_seconds", *sensors.SENSORS), history
    )
    return (
        with_model_features(uptime_df, history)
        .where(~is_service())
        .select("msg_id", "device_id", *PREFAILURE_FEATURES)
    )


def with_short_horizon_features(readings: DataFrame, frames: WindowFrames) -> DataFrame:
    """Add the short-horizon model's 37 features to test-rig readings that already have the signal columns."""
    return _with_drift_features(
        readings, frames, SHORT_HORIZON_SIGNALS, (5, SHORT_HORIZON_WINDOW)
    ).withColumns(
        {
            "uptime_norm": col("step") * float(STEP_SECONDS) / UPTIME_SCALE,
            "buffer_fill_ratio": step_fill_ratio(),
            **sensors.fault_margins(),
        }
    )


def short_horizon_features(runs: DataFrame) -> DataFrame:
    """Compute the short-horizon model's features for each distinct test-rig reading."""

    def add_features(df: DataFrame, frames: WindowFrames) -> DataFrame:
        return with_short_horizon_features(with_signals(df, frames), frames)

    readings = runs.select("sequence_id", "step", *sensors.SENSORS).distinct()
    features_df = build_sequence_history(runs).trailing(
        readings, SHORT_HORIZON_WINDOW + 1, add_features
    )
    return features_df.select("sequence_id", "step", *SHORT_HORIZON_FEATURES)


def encode_product_types(readings: DataFrame) -> DataFrame:
    """Label-encode the distinct product types, starting from 0 in code point order."""
    product_types = with_row_number(
        checkpointed(readings.select("product_type").distinct()), ["product_type"]
    )
    return product_types.select(
        "product_type", (col("place") - 1).cast("int").alias("product_type_enc")
    )


def with_rul_features(
    readings: DataFrame, history: History, product_codes: DataFrame
) -> DataFrame:
    """Add the remaining useful life (RUL) model's 34 features to distinct test-rig readings with ``tool_wear``.

    ``step_norm`` looks ahead to the sequence's last step, so these features are only valid for completed runs.
    """
    last_steps = readings.groupBy("sequence_id").agg(F.max("step").alias("last_step"))
    enriched_df = lookup_join(
        lookup_join(readings, last_steps, ["sequence_id"]),
        product_codes,
        ["product_type"],
        "left",
    ).withColumns(
        {
            "delta_temp": sensors.delta_temp(),
            "power_w": sensors.power_w(),
            "step_norm": when(
                col("last_step") > 0, col("step") / col("last_step")
            ).otherwise(0.0),
        }
    )
    drift_df = history.trailing(
        enriched_df,
        RUL_WINDOW,
        partial(_with_drift_features, signals=RUL_SIGNALS, blocks=[RUL_WINDOW]),
    )
    return drift_df.withColumns(
        {
            **sensors.fault_margins(),
            "osf_margin": sensors.strain_limit() - col("tool_wear") * col("torque"),
            "twf_margin": float(sensors.WEAR_FAILURE_MIN) - col("tool_wear"),
            **{f"{sensor}_rate": col(f"{sensor}_rgrad") for sensor in VELOCITY_SENSORS},
        }
    )


def rul_features(runs: DataFrame) -> DataFrame:
    """Compute the RUL model's features for each distinct test-rig reading with a non-null ``tool_wear``."""
    wear_readings = runs.where(col("tool_wear").isNotNull()).drop("anomaly_mode")
    features_df = with_rul_features(
        wear_readings.distinct(),
        build_sequence_history(wear_readings),
        encode_product_types(wear_readings),
    )
    return features_df.select("sequence_id", "step", *RUL_FEATURES)


def _with_drift_features(
    readings: DataFrame,
    frames: WindowFrames,
    signals: Sequence[str],
    blocks: Sequence[int],
) -> DataFrame:
    """Add each signal's rolling mean, mean change and sample standard deviation over ``blocks[-1]`` rows.

    The row-to-row changes in a window sum to the difference between the current row and the row
    preceding the window (or the first row, if there is none), so only those two rows are needed.
    """
    length, values = blocks[-1], struct(*signals)
    gradient_inputs = {
        "_origin": coalesce(
            lag(values, length).over(frames.ordered()),
            first(values).over(frames.so_far()),
        ),
        "_changes": least(row_number().over(frames.ordered()) - 1, lit(length)),
    }
    feature_exprs = []
    for signal in signals:
        feature_exprs += [
            f"moments_{length}.{signal}_mean AS {signal}_rmean",
            f"try_divide(double({signal}) - _origin.{signal}, _changes) AS {signal}_rgrad",
            f"sqrt(moments_{length}.{signal}_m2 / greatest(rows_{length} - 1, 1)) AS {signal}_rstd",
        ]
    moments_df = with_moments(
        readings.withColumns(gradient_inputs),
        frames,
        signals,
        blocks,
        spread_up_to=length,
    )
    return moments_df.selectExpr(*readings.columns, *feature_exprs)

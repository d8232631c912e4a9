"""Build labelled training sets from test-rig sequences and machine samples, and report their class balance."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    create_map,
    explode,
    greatest,
    inline,
    lit,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gaugeline.functions import sensors
from gaugeline.functions.bands import encode_label
from gaugeline.ml import features
from gaugeline.operators.history import History, total
from gaugeline.operators.lookup import lookup_join
from gaugeline.operators.telemetry import with_signals
from gaugeline.session import checkpointed

NORMAL, PRE_FAILURE, FAILING = 0, 1, 2
NEVER_FAILS_SECONDS = 9999

# Seconds before the first fault that are labelled pre-failure, and the number of steps kept after it.
HORIZON_SECONDS, TAIL_STEPS = 500, 20
SHORT_HORIZON_SECONDS, SHORT_TAIL_STEPS = 300, 5

# Failure types in machine samples, keyed by class index.
FAILURE_CLASSES = {
    0: "No Failure",
    1: "Heat Dissipation Failure",
    2: "Overstrain Failure",
    3: "Power Failure",
    4: "Tool Wear Failure",
    5: "Random Failures",
}


@dataclass(frozen=True)
class TrainingSet:
    """A training set definition: its builder function, CSV schema and the column used to report class balance."""

    build: Callable[[DataFrame], DataFrame]
    columns: dict[str, str]
    balance: str

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def detect_failures(runs: DataFrame) -> DataFrame:
    """Apply all three versions of the fault rules to each distinct reading, with one column per version."""
    return runs.select(
        "sequence_id",
        "step",
        sensors.format_fault_label(sensors.wear_rules()).alias("wear_rules"),
        sensors.format_fault_label(sensors.ventilation_rules()).alias("standard_rules"),
        sensors.format_fault_label(
            sensors.ventilation_rules(sensors.STRICT_CLOG_TORQUE)
        ).alias("strict_rules"),
    ).distinct()


def failure_labels(
    runs: DataFrame,
    horizon_seconds: int = HORIZON_SECONDS,
    tail_steps: int = TAIL_STEPS,
) -> DataFrame:
    """Label distinct readings as normal, pre-failure or failing. Readings with no injected fault are normal."""
    truncated_df = _truncate_after_first_fault(
        runs, sensors.ventilation_rules(), tail_steps, col("anomaly_mode") == "NONE"
    )
    label = when(col("has_failure") == 1, FAILING).when(
        col("rul_seconds") <= horizon_seconds, PRE_FAILURE
    )
    return truncated_df.withColumn("label", label.otherwise(NORMAL))


def failure_set(runs: DataFrame) -> DataFrame:
    """Build the main training set: labelled readings with their rolling features."""
    history = features.build_sequence_history(runs)
    return history.trailing(
        failure_labels(runs),
        features.FEATURE_LOOKBACK_ROWS,
        features.with_rolling_features,
    )


def short_horizon_set(runs: DataFrame) -> DataFrame:
    """Build the short-horizon training set, which has a shorter horizon and tail and includes sensor velocities."""
    labelled_df = failure_labels(runs, SHORT_HORIZON_SECONDS, SHORT_TAIL_STEPS)
    signals_df = features.build_sequence_history(runs).trailing(
        labelled_df, 1, with_signals
    )
    return signals_df.withColumn("buffer_fill_ratio", features.step_fill_ratio())


def rul_set(runs: DataFrame) -> DataFrame:
    """Build the remaining useful life (RUL) training set from readings with ``tool_wear`` in sequences that fail."""
    wear_readings = runs.where(col("tool_wear").isNotNull())
    truncated_df = _truncate_after_first_fault(
        wear_readings, sensors.wear_rules(), SHORT_TAIL_STEPS, lit(False)
    )
    return truncated_df.withColumns(
        {"delta_temp": sensors.delta_temp(), "power_w": sensors.power_w()}
    )


_LABELLED_COLUMNS = {
    "sequence_id": "bigint",
    "step": "int",
    "t_seconds": "int",
    "anomaly_mode": "string",
    "failure_type": "string",
    "has_failure": "int",
    "rul_seconds": "int",
}
FAILURE_SET = TrainingSet(
    failure_set,
    {
        **_LABELLED_COLUMNS,
        "label": "int",
        **dict.fromkeys(features.ROLLING_FEATURES, "double"),
    },
    "label",
)
# FAILURE_SET without the rolling features, which dominate the CSV size and can be recomputed at training time.
COMPACT_FAILURE_SET = TrainingSet(
    failure_labels,
    {**_LABELLED_COLUMNS, "label": "int", **dict.fromkeys(sensors.SENSORS, "double")},
    "label",
)
SHORT_HORIZON_SET = TrainingSet(
    short_horizon_set,
    {
        **_LABELLED_COLUMNS,
        "label": "int",
        "product_type": "string",
        **dict.fromkeys(
            (*features.SHORT_HORIZON_SIGNALS, "buffer_fill_ratio"), "double"
        ),
    },
    "label",
)
RUL_SET = TrainingSet(
    rul_set,
    {
        **_LABELLED_COLUMNS,
        "product_type": "string",
        **dict.fromkeys(features.RUL_SIGNALS, "double"),
    },
    "failure_type",
)


def compute_label_distribution(labelled_df: DataFrame) -> DataFrame:
    """Count rows and sequences per label, per anomaly mode and per fault combination."""
    categories = create_map(
        *(lit("label"), col("label").cast("string")),
        *(lit("anomaly_mode"), col("anomaly_mode")),
        *(lit("failure_type"), when(col("has_failure") == 1, col("failure_type"))),
    )
    return (
        labelled_df.select(
            "sequence_id", explode(categories).alias("dimension", "category")
        )
        .where(col("category").isNotNull())
        .groupBy("dimension", "category")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("sequence_id").alias("n_sequences"),
        )
    )


def rul_summary(
    labelled_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact interpolated percentiles of the RUL.

    All statistics are derived from a histogram, so the raw values are never collected on a single node.
    """
    value, frequency = col("value"), col("count")
    histogram = checkpointed(
        labelled_df.groupBy(col("rul_seconds").cast("double").alias("value")).count()
    )
    n_rows, mean = histogram.agg(
        zeroifnull(F.sum(frequency)),
        try_divide(F.sum(value * frequency), F.sum(frequency)),
    ).first()
    mean = lit(mean).cast("double")

    def interpolate_percentile(percentile: int) -> Column:
        lower_index, remainder = divmod(percentile * (n_rows - 1), 100)
        low, high = (
            F.min(when(col("up_to") > min(index, n_rows - 1), value))
            for index in (lower_index, lower_index + 1)
        )
        return (low + (high - low) * remainder / 100).alias(f"p{percentile}")

    return (
        History(histogram, [], ["value"])
        .running(histogram, up_to=total(frequency))
        .agg(
            zeroifnull(F.sum(frequency)).alias("n_rows"),
            mean.alias("mean_seconds"),
            sqrt(
                try_divide(F.sum(frequency * (value - mean) ** 2), F.sum(frequency) - 1)
            ).alias("std_seconds"),
            F.min(value).alias("min_seconds"),
            *map(interpolate_percentile, percentiles),
            F.max(value).alias("max_seconds"),
        )
    )


def failure_class() -> Column:
    """Encode ``failure_type`` as a class index. Unknown and null labels map to no failure."""
    return encode_label(
        col("failure_type"), {name: code for code, name in FAILURE_CLASSES.items()}, 0
    )


def label_samples(samples: DataFrame) -> DataFrame:
    """Return the distinct pairs of sample ID and failure class."""
    return samples.select(
        "sample_id", failure_class().alias("failure_class")
    ).distinct()


def compute_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Compute balanced and one-vs-rest weights for each class of a low-cardinality label column."""
    class_counts = df.groupBy(label_col).agg(count("*").alias("samples"))
    return (
        class_counts.agg(
            collect_list(struct(label_col, "samples")).alias("classes"),
            F.sum("samples").alias("total"),
        )
        .select(inline("classes"), "total", size("classes").alias("kinds"))
        .select(
            label_col,
            "samples",
            (col("total") / (col("kinds") * col("samples"))).alias("balanced_weight"),
            ((col("total") - col("samples")) / col("samples")).alias("positive_weight"),
        )
    )


def _truncate_after_first_fault(
    runs: DataFrame, rules: dict[str, Column], tail_steps: int, is_exempt: Column
) -> DataFrame:
    """Keep distinct readings up to ``tail_steps`` after each sequence's first fault, and add the seconds until it.

    Rows matching ``is_exempt`` are never marked faulty and are always kept. Other rows are dropped if their
    sequence has no fault.
    """
    fault_label = when(is_exempt, sensors.NO_FAILURE).otherwise(
        sensors.format_fault_label(rules)
    )
    faulty_df = runs.where(fault_label != sensors.NO_FAILURE)
    first_faults = faulty_df.groupBy("sequence_id").agg(
        F.min("step").alias("fault_step")
    )
    steps_to_fault = col("fault_step") - col("step")
    seconds_to_fault = greatest(steps_to_fault, lit(0)) * features.STEP_SECONDS
    return (
        lookup_join(runs.distinct(), first_faults, ["sequence_id"], "left")
        .where(is_exempt | (steps_to_fault >= -tail_steps))
        .withColumn("failure_type", fault_label)
        .withColumns(
            {
                "t_seconds": col("step") * features.STEP_SECONDS,
                "has_failure": sensors.is_failure("failure_type").cast("int"),
                "rul_seconds": when(is_exempt, NEVER_FAILS_SECONDS).otherwise(
                    seconds_to_fault
                ),
            }
        )
        .drop("fault_step")
    )

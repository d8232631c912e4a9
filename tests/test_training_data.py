import math
import random

import pytest
from pyspark.sql.functions import col
from gaugeline.ml import drift, evaluation, features, training_sets
from tests.builders import numbered, make_reading, make_rig_run
from tests.support import make_df, records, values

PREDICTIONS_SCHEMA = "label int, prediction int, probability double"


def test_labels_count_down_to_first_failure_and_stop_after_post_failure_window(spark):
    rows = make_rig_run(
        1, [0, 9, 10, 59, 60, 61, 80, 81], faulty=[60, 81]
    ) + make_rig_run(2, range(3))
    rows += make_rig_run(3, [0, 1], "NONE", faulty=[1]) + make_rig_run(
        4, [0], faulty=[0]
    )
    labelled = records(
        training_sets.failure_labels(make_df(spark, "sensor_runs", rows * 2)),
        "sequence_id",
        "step",
    )
    assert [
        (row["sequence_id"], row["rul_seconds"], row["label"]) for row in labelled
    ] == [
        *[
            (1, 600, 0),
            (1, 510, 0),
            (1, 500, 1),
            (1, 10, 1),
            (1, 0, 2),
            (1, 0, 1),
            (1, 0, 1),
        ],
        *[(3, 9999, 0), (3, 9999, 0), (4, 0, 2)],
    ]


def test_wear_failures_depend_on_product_type(spark):
    cases = [
        ("H", 190, 58.0),
        ("M", 190, 58.0),
        ("?", 241, 54.0),
        ("L", 200, 40.0),
        ("H", None, 58.0),
    ]
    rows = [
        {
            **make_rig_run(1, [step])[0],
            "product_type": product_type,
            "tool_wear": wear,
            "torque": torque,
            "rpm": 1400,
        }
        for step, (product_type, wear, torque) in enumerate(cases)
    ]
    runs_df = make_df(spark, "sensor_runs", rows)
    assert values(training_sets.detect_failures(runs_df), "wear_rules", "step") == [
        "OSF",
        "None",
        "OSF",
        "TWF",
        "None",
    ]
    actual = records(features.rul_features(runs_df), "step")
    assert [row["product_type_enc"] for row in actual] == [1, 3, 0, 2]
    assert [row["osf_margin"] for row in actual] == [-20, 980, None, 5000]
    assert [row["torque_rate"] for row in actual] == [None, 0, -2, -6]


def test_roc_auc_matches_pairwise_comparison(spark, either_plan):
    rng = random.Random(2)
    rows = [
        {"label": n % 3 // 2, "probability": rng.randrange(40 + n % 3 * 5) / 50}
        for n in range(300)
    ]
    scores = {
        label: [row["probability"] for row in rows if row["label"] == label]
        for label in (0, 1)
    }
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in scores[1] for neg in scores[0]
    )
    (actual,) = records(evaluation.roc_auc(make_df(spark, PREDICTIONS_SCHEMA, rows)))
    assert actual == {
        "positives": 100,
        "negatives": 200,
        "roc_auc": u_statistic / 20_000,
    }


def test_reports_keep_all_rows_with_no_positive_samples(spark):
    df = make_df(
        spark, PREDICTIONS_SCHEMA, [{"label": 0, "prediction": 0, "probability": 0.3}]
    )
    assert values(evaluation.confusion_matrix(df), "n_rows", "actual", "predicted") == [
        1,
        0,
        0,
        0,
    ]
    assert values(evaluation.class_report(df), "f1_score", "class_name") == [
        1.0,
        0.0,
        0.5,
        1.0,
    ]
    assert (
        values(evaluation.precision_recall_at(df), "precision_score", "threshold")
        == [0.0] + [None] * 5
    )
    assert values(evaluation.roc_auc(df), "roc_auc") == [None]


def test_rul_error_buckets_exclude_upper_bound(spark):
    cases = [
        (0, 3.0, "test"),
        (59, 55.0, "test"),
        (60, 0.0, "train"),
        (9999, 9998.0, "test"),
    ]
    rows = (
        {"rul_seconds": rul, "predicted_seconds": predicted, "split": split}
        for rul, predicted, split in cases
    )
    errors_df = evaluation.rul_errors(
        make_df(spark, "rul_seconds int, predicted_seconds double, split string", rows)
    )
    by_bucket = {row.pop("bucket"): tuple(row.values()) for row in records(errors_df)}
    assert by_bucket["0-60"] == (2, 2, 3.5, 12.5**0.5) and by_bucket["60-300"] == (
        1,
        0,
        None,
        None,
    )
    assert by_bucket["1200-9999"] == (0, 0, None, None) and by_bucket["all"][:3] == (
        4,
        3,
        8 / 3,
    )


@pytest.mark.parametrize(
    "count, expected", [(0, [0] + [None] * 7), (1, [1, 0, None, 0, 0, 0, 0, 0])]
)
def test_rul_summary_handles_empty_and_single_row_input(spark, count, expected):
    (summary,) = records(
        training_sets.rul_summary(
            spark.range(count).select(col("id").alias("rul_seconds"))
        )
    )
    assert list(summary.values()) == expected


def test_drift_compares_proportions_in_exact_decile_bins(spark, either_plan):
    rig_rows = [
        {**row, "torque": row["step"] + 1.0} for row in make_rig_run(1, range(10))
    ]
    fleet_rows = numbered(
        make_reading(0, torque=torque, rpm=None)
        for torque in (1.0, 0.5, 9.5, 11.0, None)
    )
    drift_df = drift.compute_daily_drift(
        make_df(spark, "sensor_runs", rig_rows + rig_rows[:3]),
        make_df(spark, "hvac_metrics", fleet_rows),
    )
    by_sensor = {row["sensor"]: list(row.values())[2:] for row in records(drift_df)}
    expected_psi = 2 * 0.4 * math.log(5) + 8 * (0.0001 - 0.1) * math.log(0.001)
    assert by_sensor["torque"] == pytest.approx([4, 5.5, 5.5, 0.5, expected_psi])
    assert by_sensor["air_temp"] == [5, 300, 300, 0, 0] and "rpm" not in by_sensor

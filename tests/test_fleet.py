import pytest

from gaugeline.operators import alarm_quality, fleet
from tests.builders import numbered, make_reading
from tests.support import at, make_df, records, collect_sorted_tuples, values


def make_metrics_df(spark, rows):
    return make_df(spark, "hvac_metrics", numbered(rows))


def test_online_cutoff_is_under_one_minute_and_unknown_labels_are_failures(spark):
    states = [(-60, "None"), (-59.9, "none"), (5, ""), (-999, None)]
    rows = (
        {"device_id": str(s), "last_seen": at(seconds=s), "last_failure_type": label}
        for s, label in states
    )
    status_df = make_df(spark, "hvac_device_status", rows)
    assert list(
        records(fleet.count_devices_by_status(status_df, at()))[0].values()
    ) == [4, 2, 2, 0, 0, 0]
    assert values(fleet.failing_devices(status_df), "device_id", "place") == [
        "5",
        "-59.9",
    ]


def test_device_tower_rounds_half_up_and_ranks_null_scores_last(spark, either_plan):
    rows = (
        {"device_id": device_id, "last_seen": at(seconds=-2.5), "uptime_seconds": 9.0}
        for device_id in "ABCD"
    )
    scores = [
        ("B", 0, 0.9),
        ("B", 1, None),
        ("C", 99, 0.285),
        ("D", 0, 0.1),
        ("D", 0, 0.294),
    ]
    metrics_df = make_metrics_df(
        spark,
        [
            make_reading(second, device_id, fail_probability=score)
            for device_id, second, score in scores
        ],
    )
    tower = records(
        fleet.device_tower(
            make_df(spark, "hvac_device_status", rows), metrics_df, at()
        ),
        "place",
    )
    ranked = [(row["device_id"], row["fail_prob"]) for row in tower]
    assert ranked == [("C", 0.29), ("D", 0.29), ("A", None), ("B", None)]
    assert (tower[0]["uptime_min"], tower[0]["seconds_ago"]) == (0.2, 3)


def test_celsius_uses_decimal_rounding(spark):
    metrics_df = make_metrics_df(
        spark,
        [make_reading(0, air_temp=kelvin) for kelvin in (300.0, 300.2, 273.1, None)],
    )
    assert values(fleet.build_live_table(metrics_df, at()), "air_c", "id") == [
        26.9,
        27.1,
        -0.1,
        None,
    ]


def test_sensor_series_filters_by_exact_device_id(spark):
    metrics_df = make_metrics_df(
        spark,
        [
            make_reading(-3 * 3600 - 1),
            make_reading(-3 * 3600),
            make_reading(0, "A "),
            make_reading(0, "B"),
        ],
    )
    assert values(fleet.build_sensor_series(metrics_df, at(), ["A", "B"]), "id") == [
        2,
        4,
    ]
    assert values(fleet.build_sensor_series(metrics_df, at()), "id") == [2, 3, 4]


def test_heuristic_risk_increases_with_threshold_proximity_then_fault_count(spark):
    overrides = [
        {},
        {"vibration": 0.7},
        {"vibration": 0.8},
        {"vibration": 0.9, "torque": 70.0},
        {"rpm": None},
    ]
    scored = records(
        fleet.compute_heuristic_risk_scores(
            make_metrics_df(
                spark, [make_reading(0, **override) for override in overrides]
            )
        ),
        "id",
    )
    assert [row["fault_count"] for row in scored] == [0, 0, 0, 3, None]
    heat_risk = 0.02 + 0.38 * (1 - 1.4 / 6) * (1 - 120 / 500)
    assert [row["risk_score"] for row in scored] == pytest.approx(
        [heat_risk, 0.324, 0.39, 0.72, None]
    )


def test_positive_label_requires_strictly_later_failure_in_same_session(
    spark, either_plan
):
    rows = [
        make_reading(-0.000001),
        make_reading(0),
        make_reading(500),
        make_reading(499, session_id="other"),
        make_reading(499, "B"),
    ]
    rows += [
        make_reading(500, failure_type="PWF,HDF"),
        make_reading(500, failure_type="CLOG"),
        make_reading(1, failure_type=None),
    ]
    rows += [make_reading(2, fail_probability=None), make_reading(500)]
    labeled = records(alarm_quality.label_readings(make_metrics_df(spark, rows)), "id")
    assert {row["id"]: row["label"] for row in labeled} == {
        1: 0,
        2: 1,
        3: 0,
        4: 0,
        5: 0,
        10: 0,
    }
    assert labeled[1]["failure_mode"] == "PWF"


def test_daily_lead_time_requires_alarm_before_first_failure(spark):
    early_alarm_rows = [
        make_reading(0, is_pre_failure=1),
        make_reading(60),
        make_reading(90, failure_type="HDF"),
    ]
    late_alarm_rows = [
        make_reading(0, "B", failure_type="HDF"),
        make_reading(10, "B", is_pre_failure=1),
    ]
    (daily_quality,) = records(
        alarm_quality.compute_daily_quality(
            make_metrics_df(spark, early_alarm_rows + late_alarm_rows)
        )
    )
    assert list(daily_quality.values())[1:] == [1, 1, 1, 0.5, 0.5, 1 / 24, 1.5]


def test_alarm_sweep_runs_span_sessions_and_reset_on_null(spark):
    scores = [0.9, 0.9, None, 0.9, 0.45]
    rows = [
        make_reading(n, fail_probability=score, session_id=str(n))
        for n, score in enumerate(scores)
    ]
    sweep_df = alarm_quality.sweep_alarm_settings(
        make_metrics_df(spark, rows), (0.4, 0.5)
    )
    assert values(sweep_df, "fp", "threshold", "min_run") == [4, 2, 0, 3, 1, 0]


def test_session_lead_time_requires_alarm_before_first_failure(spark):
    alarm = {"is_pre_failure": 1}
    failure = {"failure_type": "HDF"}
    rows = [
        make_reading(-400, **alarm),
        make_reading(-300),
        make_reading(-100, **failure),
        make_reading(5, **alarm),
    ]
    rows += [
        make_reading(-50, "B", **failure),
        make_reading(-50, "B", **alarm),
        make_reading(-9, "C"),
    ]
    metrics_df = make_metrics_df(spark, rows)
    assert values(
        alarm_quality.compute_session_lead_times(metrics_df),
        "lead_minutes",
        "device_id",
    ) == [5.0, None]
    (quality,) = records(alarm_quality.compute_recent_quality(metrics_df, at()))
    assert (quality["tp"], quality["fp"], quality["fn"], quality["lead_minutes"]) == (
        1,
        1,
        1,
        5.0,
    )


def test_alarm_is_true_positive_when_failure_is_just_after_time_range(spark):
    rows = [
        make_reading(-100, is_pre_failure=1),
        make_reading(50, is_pre_failure=1),
        make_reading(100, failure_type="HDF"),
    ]
    rows += [
        make_reading(-3 * 3600, "B", is_pre_failure=1),
        make_reading(-900, "B", is_pre_failure=1),
    ]
    rows += [make_reading(-60, "B", failure_type="HDF")]
    quality_df = alarm_quality.compute_recent_quality(
        make_metrics_df(spark, rows), at()
    )
    assert collect_sorted_tuples(quality_df, "tp", "fp", "fn", "lead_minutes") == [
        (1, 1, 0, 200 / 60)
    ]


def test_recall_groups_by_first_listed_mode_of_next_failure(spark):
    rows = [
        make_reading(0, fail_probability=0.5),
        make_reading(1, fail_probability=0.49),
        make_reading(2, failure_type="PWF,HDF"),
    ]
    rows += [
        make_reading(3),
        make_reading(4, failure_type="CLOG"),
        make_reading(5),
        make_reading(6, failure_type="odd"),
    ]
    recall_df = alarm_quality.compute_recall_by_failure_mode(
        make_metrics_df(spark, rows)
    )
    assert collect_sorted_tuples(recall_df) == [("CLOG", 0, 1, 0.0), ("PWF", 1, 1, 0.5)]


@pytest.mark.parametrize("others", [0, 300])
def test_device_tower_finds_latest_reading_even_if_days_old(spark, others):
    device_ids = ["A", "B", *map(str, range(others))]
    status_df = make_df(
        spark,
        "hvac_device_status",
        ({"device_id": device_id, "last_seen": at()} for device_id in device_ids),
    )
    scores = [
        ("A", -9e5, 0.1),
        ("A", -5e5, 0.2),
        ("B", -5e5, 0.9),
        ("B", -5, 0.3),
        ("unseen", 0, 0.9),
    ]
    metrics_df = make_metrics_df(
        spark,
        [
            make_reading(second, device_id, fail_probability=score)
            for device_id, second, score in scores
        ],
    )
    tower = collect_sorted_tuples(
        fleet.device_tower(status_df, metrics_df, at()),
        "place",
        "device_id",
        "fail_prob",
    )
    assert tower[:2] == [(1, "B", 0.3), (2, "A", 0.2)] and len(tower) == len(device_ids)


def test_device_map_prioritizes_failure_over_severity(spark):
    states = [
        (0, "HDF", "OK"),
        (0, "None", "CRITICAL"),
        (9, None, "WARNING"),
        (-59, None, None),
        (-60, "HDF", "OK"),
    ]
    rows = (
        {
            "device_id": str(index),
            "last_seen": at(seconds=second),
            "last_failure_type": label,
            "last_severity": severity,
        }
        for index, (second, label, severity) in enumerate(states)
    )
    map_df = fleet.build_device_map(make_df(spark, "hvac_device_status", rows), at())
    assert values(map_df, "score", "device_id") == [0.95, 0.85, 0.55, 0.2]


def test_alert_panels_differ_in_time_bounds_and_unknown_device_handling(spark):
    rows = [
        make_reading(second, ml_score=0.5)
        for second in (-3 * 3600 - 1, -3 * 3600, -3600, 99, 99)
    ]
    rows += [
        make_reading(0, is_pre_failure=1),
        make_reading(0, ml_score=0.49, is_pre_failure=None),
    ]
    rows += [make_reading(1, "C", ml_score=1.0)]
    alerts_df = make_metrics_df(spark, rows).where(fleet.is_alert())
    status_df = make_df(
        spark, "hvac_device_status", [{"device_id": "A"}, {"device_id": "B"}]
    )
    assert collect_sorted_tuples(
        fleet.count_alerts_per_device(status_df, alerts_df, at())
    ) == [("A", 3), ("B", 0)]
    assert values(fleet.recent_alerts(alerts_df, at()), "id", "place") == [
        5,
        4,
        8,
        6,
        3,
        2,
    ]


def test_timeline_marks_minute_working_only_if_all_readings_are_healthy(spark):
    rows = [
        make_reading(-3 * 3600 - 1),
        make_reading(-3 * 3600),
        make_reading(0),
        make_reading(59, failure_type=None),
    ]
    rows += [make_reading(60, failure_type="none")]
    timeline = collect_sorted_tuples(
        fleet.build_state_timeline(make_metrics_df(spark, rows), at()),
        "minute_start",
        "working",
    )
    assert timeline == [(at(hours=-3), 1), (at(), 0), (at(minutes=1), 0)]

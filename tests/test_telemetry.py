import pytest
from gaugeline.ml import features
from gaugeline.operators import telemetry
from tests.builders import message, numbered, service
from tests.support import at, make_df, records, collect_sorted_tuples, values


def make_duplicated_telemetry_df(spark, rows):
    return make_df(spark, "hvac_telemetry", numbered(rows, "msg_id")[::-1] * 2)


def test_uptime_accumulates_from_last_reported_value_or_service(spark, either_plan):
    rows = [
        message(0),
        message(1.5),
        message(10, uptime_seconds=100.0),
        message(20),
        message(30, uptime_seconds=5.0),
    ]
    rows += [
        service(40, uptime_seconds=77.0),
        message(1000),
        service(0, "B"),
        message(3, "B"),
    ]
    uptime_df = telemetry.compute_device_uptime(
        make_duplicated_telemetry_df(spark, rows)
    )
    assert values(uptime_df, "uptime_seconds", "msg_id") == [
        0,
        1.5,
        100,
        110,
        5,
        960,
        3,
    ]


def test_streak_resets_on_low_score_null_or_service(spark, either_plan):
    scores = [0.5, 0.9, 0.49, 0.9, 0.9, 0.9, 0.9, None, 0.9]
    rows = [message(0, ml_score=score) for score in scores]
    rows += [
        service(1, ml_score=0.9),
        message(2, ml_score=0.9),
        message(0, "a", ml_score=0.9),
    ]
    actual = records(
        telemetry.streak_alarms(make_duplicated_telemetry_df(spark, rows)), "msg_id"
    )
    assert [row["streak"] for row in actual] == [1, 2, 0, 1, 2, 3, 4, 0, 1, 1, 1]
    assert [row["msg_id"] for row in actual if row["alarm"]] == [6, 7]


def test_service_resets_velocities_and_rolling_windows(spark, either_plan):
    rows = [
        message(0, rpm=1500),
        message(1, rpm=None),
        service(2, rpm=9),
        message(3, rpm=2000),
        message(4, rpm=2010),
    ]
    actual = records(
        features.model_feature_vectors(make_duplicated_telemetry_df(spark, rows)),
        "msg_id",
    )
    assert [row["rpm_velocity"] for row in actual] == [0, 38, 0, 10]
    assert [row["rpm_ma_long"] for row in actual] == [1500, 1519, 2000, 2005]
    assert [row["rpm_std_mid"] for row in actual] == [0, 19, 0, 5]
    assert [row["buffer_fill_short"] for row in actual] == [0.2, 0.4, 0.2, 0.4]
    assert len(actual[0]) == 2 + 93


def test_episode_ends_at_first_service(spark, either_plan):
    rows = [
        message(0),
        message(1, failure_type="none"),
        service(2, resolved_failure="HDF"),
        service(3),
        message(4),
    ]
    episodes = records(
        telemetry.service_episodes(make_duplicated_telemetry_df(spark, rows)),
        "episode_no",
    )
    assert [tuple(row.values())[1:] for row in episodes] == [
        (0, 2, at(), at(seconds=1), at(seconds=1), at(seconds=2), "HDF"),
        (2, 1, at(seconds=4), at(seconds=4), None, None, None),
    ]


def test_unknown_failure_labels_use_exact_token_matching(spark):
    labels = ["HDF, PWF", "TWF,TWF", "PWF,", "", None, "None", "HDF,RESET"]
    unknown_df = telemetry.find_unknown_failure_labels(
        make_duplicated_telemetry_df(
            spark, [message(0, failure_type=label) for label in labels]
        )
    )
    assert {row["failure_label"]: row["messages"] for row in records(unknown_df)} == {
        " PWF": 1,
        "TWF": 1,
        "": 2,
    }


def test_instability_is_product_of_two_population_stddevs(spark):
    rows = [
        message(0),
        message(1, air_temp=302.0, proc_temp=316.0, torque=48.0, vibration=0.25),
    ]
    features_df = features.model_feature_vectors(
        make_duplicated_telemetry_df(spark, rows)
    )
    assert values(features_df, "thermal_instability", "msg_id") == pytest.approx(
        [0, 3 * 2]
    )
    assert values(features_df, "mechanical_instability", "msg_id") == pytest.approx(
        [0, 0.1 * 4]
    )


def test_episodes_group_interleaved_sessions_and_split_only_sessionless_rows_on_service(
    spark, either_plan
):
    rows = [
        service(0),
        message(1, session_id="s"),
        message(2, session_id="t"),
        service(3, session_id="t"),
        message(4),
    ]
    rows += [
        message(5, session_id="s", failure_type="HDF"),
        message(6),
        service(7),
        service(8),
        message(9),
    ]
    columns = (
        "episode_no",
        "session_id",
        "readings",
        "ended_at",
        "first_failure_at",
        "repaired_by",
        "repaired_at",
    )
    assert collect_sorted_tuples(
        telemetry.session_episodes(
            make_duplicated_telemetry_df(spark, [*rows, service(0, "B")])
        ),
        *columns
    ) == [
        (0, "s", 2, at(seconds=5), at(seconds=5), "new_session", at(seconds=2)),
        (1, "t", 1, at(seconds=2), None, "service", at(seconds=3)),
        (2, None, 2, at(seconds=6), None, "service", at(seconds=7)),
        (3, None, 1, at(seconds=9), None, None, None),
    ]

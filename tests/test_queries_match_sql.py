"""Check that every query expressible in SQL returns the same rows as its DuckDB reference statement."""

import os

import pytest

from gaugeline.plans.catalog import discover_queries
from gaugeline.plans.statements import render_statement, list_statement_names
from tests.support import (
    assert_same_rows,
    get_data_dir,
    records,
    run_sql,
    settings,
    tiny_slices,
)

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(list_statement_names() & QUERIES.keys())
SLICEABLE_QUERIES = [
    "alarm_roc_auc",
    "alarm_setting_sweep",
    "commute_alert_rule",
    "device_sensor_series",
    "device_tower",
    "live_telemetry_table",
    "model_feature_vectors",
    "revenue_moving_average",
    "rul_features",
    "rul_summary",
    "sensor_drift_report",
    "service_episodes",
    "session_episodes",
    "short_horizon_features",
    "streak_alarms",
]
CALENDAR_DEPENDENT_QUERIES = [
    "commute_day_review",
    "congestion_stream",
    "operational_quality",
    "shop_events_typed",
    "weekly_commute_profile",
]


def check(spark, name, scale):
    data_dir = get_data_dir(scale)
    expected = run_sql(render_statement(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name):
    check(spark, name, "sf0.01")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_with_nulls_and_duplicates(spark, name):
    if not os.path.isdir(data_dir := get_data_dir("odd")):
        pytest.skip("The test data has no folder of odd tables.")
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(render_statement(name), data_dir)
    )


@pytest.mark.parametrize("name", SLICEABLE_QUERIES)
def test_results_are_independent_of_key_slicing(spark, name):
    with tiny_slices(spark):
        check(spark, name, "sf0.001")


@pytest.mark.parametrize("name", CALENDAR_DEPENDENT_QUERIES)
def test_results_are_independent_of_session_time_zone(spark, name):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        check(spark, name, "sf0.001")


def test_latest_reports_include_every_profile_hour(spark):
    data_dir = get_data_dir("sf0.01")
    latest_reports_sql = f"""
        SELECT report_date, commute_id, count(*) AS lines FROM ({render_statement("daily_commute_report")})
        GROUP BY ALL ORDER BY report_date DESC, commute_id DESC LIMIT 3"""
    reports = records(QUERIES["newest_commute_reports"](spark, data_dir), "place")
    actual = [
        (row["report_date"], row["commute_id"], len(row["report"].splitlines()))
        for row in reports
    ]
    assert actual == [
        tuple(row.values()) for row in run_sql(latest_reports_sql, data_dir).to_pylist()
    ]


def test_approx_active_users_are_within_tolerance_of_exact_count(spark):
    data_dir = get_data_dir("sf0.1")
    exact_by_window = {
        row["window_end"]: row
        for row in run_sql(render_statement("exact_active_users"), data_dir).to_pylist()
    }
    estimates = records(QUERIES["active_users_approx_stream"](spark, data_dir))
    assert len(estimates) == len(exact_by_window)
    for row in estimates:
        exact = exact_by_window[row["window_end"]]
        assert row["clicks"] == exact["clicks"]
        assert row["active_users"] == pytest.approx(
            exact["active_users"], rel=0.05, abs=2
        )

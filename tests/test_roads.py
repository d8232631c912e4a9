import json
from datetime import UTC, date, datetime, timedelta

from gaugeline.jobs import commute_jobs, ingest
from gaugeline.operators import commute, road_feeds, traffic
from gaugeline.operators.commute_alerts import AlertRule, find_breaches
from gaugeline.operators.narration import LanguageModel
from gaugeline.plans.roads import queries
from gaugeline.sources.table import Table
from tests.builders import numbered, make_trip
from tests.support import (
    at,
    make_df,
    records,
    collect_sorted_tuples,
    values,
    write_input,
)


def make_responses_df(spark, api, bodies, status=200):
    base_row = {"api": api, "nazwa": "Bridge", "http_status": status, "polled_at": at()}
    payloads = (body if isinstance(body, str) else json.dumps(body) for body in bodies)
    return make_df(
        spark,
        "road_responses",
        numbered(
            ({**base_row, "body": payload} for payload in payloads), "response_id"
        ),
    )


def make_trips_df(spark, rows):
    return commute.parse_trips(make_df(spark, "commute_events", numbered(rows)))


def make_march_timestamp(day, local_hour):
    """Return the UTC timestamp for a Warsaw local hour in March 2025, valid until DST starts on the 30th."""
    return datetime(2025, 3, day, tzinfo=UTC) + timedelta(hours=local_hour - 1)


def test_flow_events_default_missing_fields_and_reject_invalid_rows(spark):
    segments = [
        {"currentSpeed": 35, "freeFlowSpeed": 40, "currentTravelTime": None},
        {"freeFlowSpeed": 50},
        {"currentSpeed": 3, "freeFlowSpeed": 0, "currentTravelTime": 9},
        {"currentSpeed": None},
        {"freeFlowSpeed": "40"},
        None,
    ]
    bodies = [{}, *({"flowSegmentData": segment} for segment in segments), "<html>", []]
    rows = records(
        road_feeds.flow_events(make_responses_df(spark, "flow", bodies)), "response_id"
    )
    metric_columns = ("predkosc_kmh", "predkosc_free", "zatrzymania", "poziom_korkow")
    assert [
        row["problem"] or tuple(row[name] for name in metric_columns) for row in rows
    ] == [
        *[(0, 0, 0, 0), (35, 40, None, 0.12), (0, 50, 0, 0.98), (3, 0, 9, -2)],
        *["bad_field"] * 3,
        *["not_an_object"] * 2,
    ]


def test_commute_events_require_successful_status_and_numeric_fields(spark):
    summary = {"travelTimeInSeconds": 600, "lengthInMeters": 12345}
    overrides = [
        {},
        {"noTrafficTravelTimeInSeconds": 630},
        {"noTrafficTravelTimeInSeconds": None},
    ]
    overrides += [{"lengthInMeters": "1"}]
    bodies = [{"routes": [{"summary": summary | override}]} for override in overrides]
    rows = records(
        road_feeds.commute_events(make_responses_df(spark, "commute", bodies)),
        "response_id",
    )
    actual = [
        row["problem"] or (row["opoznienie_min"], row["dystans_km"]) for row in rows
    ]
    assert actual == [(0.0, 12.34), (-0.5, 12.34), "bad_field", "bad_field"]
    for status in (400, None):
        failed_df = road_feeds.commute_events(
            make_responses_df(spark, "commute", bodies[:1], status)
        )
        assert values(failed_df, "problem") == ["failed_request"]


def test_ingest_writes_events_and_skipped_responses_idempotently(spark, tmp_path):
    responses_df = make_responses_df(
        spark,
        "route",
        [{"routes": [{"duration": 75, "distance": 350}]}, {"routes": []}],
    )
    for _ in range(2):
        ingest.ingest_road_responses(responses_df, "route", str(tmp_path))
    (published,) = records(Table(spark, str(tmp_path / "route_events")).read())
    expected_event = {
        "nazwa": "Bridge",
        "czas_min": 1.2,
        "dystans_km": 0.4,
        "timestamp": "2025-04-03 14:00:00.000000",
    }
    assert (published["topic"], json.loads(published["value"])) == (
        "route_events",
        expected_event,
    )
    assert values(Table(spark, str(tmp_path / "skipped")).read(), "response_id") == [2]


def test_congestion_rounds_half_away_from_zero(spark):
    measurements = [
        ("a", 0.28, 0),
        ("a", "0.29", -9),
        ("a", 1, -10),
        ("a", 1, 1),
        ("b", -0.005, 0),
        ("c", "n/a", 0),
    ]
    rows = (
        {
            "created_at": at(minutes=minute),
            "payload": json.dumps({"nazwa": name, "poziom_korkow": level}),
        }
        for name, level, minute in measurements
    )
    points = records(
        traffic.congestion_map(make_df(spark, "traffic_events", numbered(rows)), at()),
        "point_name",
    )
    actual = [(row["samples"], row["congestion_pct"], row["band"]) for row in points]
    assert actual == [(2, 29, "yellow"), (1, -1, "green"), (1, None, None)]


def test_weekdays_and_hours_use_local_time(spark):
    rows = [
        make_trip(make_march_timestamp(24, 0), 10),
        make_trip(make_march_timestamp(29, 0), 20),
        make_trip(at(), 30),
        make_trip(at(), 99, direction="Dojazd"),
    ]
    hourly = records(
        commute.hourly_travel_time(make_trips_df(spark, rows)), "local_hour"
    )
    assert [(row["local_hour"], row["avg_minutes"]) for row in hourly] == [
        (0, 10.0),
        (14, 30.0),
    ]


def test_best_hours_break_delay_ties_by_earliest_hour(spark):
    delays = [(6, None), (7, 0.1), (7, 0.2), (8, 0.15)]
    (best,) = records(
        commute.find_best_hours(
            make_trips_df(
                spark,
                [
                    make_trip(make_march_timestamp(24, hour), 20, delay)
                    for hour, delay in delays
                ],
            )
        )
    )
    assert (best["out_hour"], best["back_hour"], best["report_date"]) == (
        7,
        None,
        date(2025, 3, 28),
    )


def test_digest_rounds_half_to_even_and_normalizes_negative_zero(spark):
    rows = [
        make_trip(make_march_timestamp(24, 10), 22.35, 0.25),
        make_trip(make_march_timestamp(24, 7), 22.25, -0.04),
        make_trip(make_march_timestamp(24, 8), 20, None),
    ]
    assert values(
        commute.format_daily_digest(make_trips_df(spark, rows)), "digest"
    ) == [
        "07:00 — 22.2 min, opóźnienie: 0.0 min\n10:00 — 22.4 min, opóźnienie: 0.2 min"
    ]


def test_commute_plan_prioritizes_outbound_trip_and_requires_return_trip(spark):
    monday_trips = [
        make_trip(make_march_timestamp(24, 6), 20, 1),
        make_trip(make_march_timestamp(24, 7), 50, 2),
        make_trip(make_march_timestamp(24, 15), 30, 9, "powrot"),
    ]
    other_trips = [
        make_trip(make_march_timestamp(24, 16), 25, 0, "powrot"),
        make_trip(make_march_timestamp(25, 7), 20, 0),
    ]
    (plan,) = records(
        commute.commute_plan(make_trips_df(spark, monday_trips + other_trips), at())
    )
    assert list(plan.values()) == [1, 1, 400, 420.0, 480, 900.0, 930.0]


def test_alert_fires_only_after_pending_period(spark, either_plan, tmp_path):
    series = [
        (0, 25),
        (10, 25.1),
        (69, 20),
        (100, 30),
        (130, 40),
        (160, None),
        (200, 26),
    ]
    trips_df = make_trips_df(
        spark, [make_trip(at(seconds=second), minutes) for second, minutes in series]
    )
    notifications = commute_jobs.notifications_table(spark, str(tmp_path))
    breaches = records(
        commute_jobs.notify_breaches(trips_df, notifications, at(seconds=259)),
        "first_id",
    )
    assert [
        (row["fired_at"], row["end_state"], row["samples"], row["peak_minutes"])
        for row in breaches
    ] == [
        (None, "Normal", 1, 25.1),
        (at(seconds=160), "NoData", 2, 40.0),
        (None, None, 1, 26.0),
    ]
    commute_jobs.notify_breaches(trips_df, notifications, at(seconds=260))
    assert values(notifications.read(), "first_id") == [4, 7]
    assert values(
        find_breaches(trips_df, at(hours=1), AlertRule(35, timedelta(0))), "fired_at"
    ) == [at(seconds=130)]


def test_daily_reports_skip_weekends_and_are_idempotent(spark, tmp_path):
    base_time = datetime(2025, 3, 27, 2, tzinfo=UTC)
    trips_df = make_trips_df(
        spark,
        [
            make_trip(make_march_timestamp(21, 16), 31, 4, "powrot"),
            make_trip(make_march_timestamp(21, 10), None),
            make_trip(make_march_timestamp(21, 7), 22.04),
        ],
    )
    reports = commute_jobs.reports_table(spark, str(tmp_path))
    for run_time in (
        base_time,
        base_time + timedelta(hours=3),
        base_time + timedelta(days=1),
        base_time - timedelta(days=1),
    ):
        commute_jobs.run_daily_reports(trips_df, reports, [run_time])
    (report_row,) = records(reports.read())
    assert report_row["report_date"] == date(2025, 3, 28)
    assert report_row["report"].splitlines() == [
        "to work 07:00  22.0 min, delay 0.0 min, 1 samples",
        "to work 10:00  -, delay 0.0 min, 1 samples",
        "home 16:00  31.0 min, delay 4.0 min, 1 samples",
    ]


def test_weekly_reports_cover_previous_week_and_backfill(spark, tmp_path):
    trips_df = make_trips_df(
        spark,
        [
            make_trip(make_march_timestamp(day, 0), 20)
            for day in (3, 10, 17, 21, 22, 24)
        ],
    )
    reports = commute_jobs.reports_table(spark, str(tmp_path))
    commute_jobs.run_weekly_reports(trips_df, reports, date(2025, 3, 29))
    (report_row,) = records(reports.read())
    lines = report_row["report"].splitlines()[2:]
    assert lines == [
        f"| {day} | 00:00 | 20.0 min | - | - |" for day in ("Monday", "Friday")
    ]

    commute_jobs.run_weekly_reports(trips_df, reports)
    assert [day.day for day in values(reports.read(), "report_date")] == [7, 14, 21, 28]
    assert [
        day.day
        for day in values(
            commute_jobs.get_latest_reports(reports), "report_date", "place"
        )
    ] == [28, 14, 7]


def test_prose_reports_use_model_and_fall_back_to_draft_on_failure(spark, tmp_path):
    # Stub the model with a synthetic response.
    def fake_complete(prompt):
        if "leave home at 07:00" not in prompt:
            raise ConnectionError
        return "Leave at seven."

    trips_df = make_trips_df(
        spark,
        [
            make_trip(make_march_timestamp(28, 7), 20),
            make_trip(make_march_timestamp(28, 15), 25, direction="powrot"),
        ],
    )
    reports = commute_jobs.reports_table(spark, str(tmp_path))
    commute_jobs.run_prose_reports(
        trips_df, reports, at(), LanguageModel(fake_complete, pause_seconds=0)
    )
    commute_jobs.run_prose_reports(trips_df, reports, at())
    weekly, daily = records(reports.read(), "report_date")
    assert (daily["report"], daily["source"]) == ("Leave at seven.", "model")
    assert weekly["source"] == "fallback" and weekly["report"].startswith(
        "The smoothest trip to work was on Friday"
    )


def test_preserves_values_outside_decimal_range(spark):
    route_df = road_feeds.route_events(
        make_responses_df(
            spark, "route", [{"routes": [{"duration": 60, "distance": 1e16}]}]
        )
    )
    assert collect_sorted_tuples(route_df, "problem", "dystans_km") == [(None, 1e13)]
    trips_df = make_trips_df(
        spark,
        [
            make_trip(make_march_timestamp(24, 7), 10**16, 10**20),
            make_trip(make_march_timestamp(24, 7), 6, 10**20),
        ],
    )
    assert collect_sorted_tuples(
        commute.find_best_hours(trips_df), "out_hour", "out_minutes"
    ) == [(7, 5e15 + 3)]
    assert values(commute.format_daily_digest(trips_df), "digest")[0].endswith(
        f"opóźnienie: {10**20}.0 min"
    )


def test_recent_measurements_break_ties_by_id_and_preserve_raw_names(spark):
    # The last payload is synthetic and deliberately malformed.
    payloads = [
        "{}",
        '{"nazwa": "15", "poziom_korkow": "0.285"}',
        '{"nazwa": 15.0, "poziom_korkow": -0.125}',
        '{"naz',
    ]
    raw_df = make_df(
        spark,
        "traffic_events",
        numbered({"created_at": at(), "payload": payload} for payload in payloads),
    )
    actual = collect_sorted_tuples(
        traffic.get_recent_measurements(raw_df, 3),
        "place",
        "point_name",
        "congestion_pct",
    )
    assert actual == [(1, None, None), (2, "15.0", -13), (3, "15", 29)]


def test_current_travel_time_uses_latest_record_even_if_unparseable(spark):
    rows = [
        make_trip(at(), 10),
        make_trip(at(), 35),
        make_trip(at(minutes=-1), 9),
        make_trip(at(minutes=1), 9, direction="other"),
    ]
    rows += [
        make_trip(at(minutes=-1), 20, direction="powrot"),
        make_trip(at(), "12,5", direction="powrot"),
    ]
    actual = collect_sorted_tuples(
        commute.get_current_travel_time(make_trips_df(spark, rows)),
        "direction",
        "travel_minutes",
        "band",
    )
    assert actual == [("dojazd", 35.0, "red"), ("powrot", None, None)]


def test_weekly_profile_starts_at_local_midnight_and_ignores_nulls(spark):
    rows = [
        make_trip(make_march_timestamp(21, 23), 30, 3),
        make_trip(make_march_timestamp(23, 23), 99),
    ]
    rows += [
        make_trip(make_march_timestamp(24, 0), 10, None),
        make_trip(make_march_timestamp(24, 0), "21", 4),
    ]
    profile = collect_sorted_tuples(
        commute.compute_weekly_profile(make_trips_df(spark, rows)).drop(
            "commute_id", "direction"
        )
    )
    assert profile == [
        (date(2025, 3, 17), 5, 23, 30.0, 3.0),
        (date(2025, 3, 24), 1, 0, 15.5, 4.0),
    ]


def test_congestion_counts_each_poll_in_five_windows_and_skips_failed_polls(
    spark, tmp_path
):
    def make_poll(minute, speed):
        body = json.dumps(
            {"flowSegmentData": {"currentSpeed": speed, "freeFlowSpeed": 100}}
        )
        return {
            "api": "flow",
            "nazwa": "Bridge",
            "polled_at": at(minutes=minute),
            "body": body,
        }

    data_dir = write_input(
        tmp_path,
        "road_responses",
        numbered(
            [make_poll(0, 80), make_poll(7, 49), make_poll(7, None)], "response_id"
        ),
    )
    windows = collect_sorted_tuples(
        queries.polls_to_congestion(spark, data_dir),
        "window_end",
        "samples",
        "congestion_pct",
    )
    expected = [(1, 20)] * 4 + [(2, 36)] + [(1, 51)] * 4
    assert windows == [
        (at(minutes=2 * index), *metrics) for index, metrics in enumerate(expected)
    ]


def test_day_review_uses_eight_week_hourly_baseline_and_is_idempotent(spark, tmp_path):
    sunday = make_march_timestamp(23, 7)
    rows = [
        make_trip(sunday - timedelta(days=days), minutes)
        for days, minutes in ((63, 99), (56, 10), (7, 20), (1, 99))
    ]
    rows += [
        make_trip(sunday, 30, 1),
        make_trip(sunday, 10, 2),
        make_trip(make_march_timestamp(23, 8), 30, None),
        make_trip(make_march_timestamp(23, 8), 10, 6),
    ]
    rows += [
        make_trip(make_march_timestamp(23, 9), None, 99),
        make_trip(make_march_timestamp(24, 0), 99),
    ]
    reports = commute_jobs.reports_table(spark, str(tmp_path))
    for _ in range(2):
        reviews = commute_jobs.run_day_reviews(
            make_trips_df(spark, rows), reports, date(2025, 3, 24)
        )
    assert collect_sorted_tuples(reviews) == [
        (1, date(2025, 3, 23), "dojazd", 4, 3.0, 7, 30.0, sunday, 5.0)
    ]
    assert values(reports.read(), "report") == [
        "to work: 4 samples, delay 3.0 min, rush hour 07:00, worst 30.0 min, over the usual 5.0 min"
    ]

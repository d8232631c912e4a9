import json

from gaugeline.jobs.ingest import ingest_device_posts
from gaugeline.operators import gateway
from gaugeline.sources.table import Table
from tests.builders import numbered, make_post, make_posted_event
from tests.support import at, make_df, records, values


def make_posts_df(spark, rows):
    return make_df(spark, "telemetry_posts", numbered(rows, "post_id"))


def problems(spark, rows):
    errors_per_post = values(
        gateway.validate_posts(make_posts_df(spark, rows)), "problems", "post_id"
    )
    return [[tuple(error.values()) for error in errors] for errors in errors_per_post]


def test_range_bounds_are_inclusive(spark):
    bounds = {
        "lat": (-90, 90),
        "lng": (-180, 180),
        "air_temp": (290, 310),
        "proc_temp": (300, 320),
    }
    bounds |= {
        "rpm": (1000, 3000),
        "torque": (0, 100),
        "vibration": (0, 2),
        "ml_score": (0, 1),
    }
    rows, expected = [], []
    for name, (low, high) in bounds.items():
        step = 1 if name == "rpm" else 0.001
        rows += [
            make_post(make_posted_event(**{name: value}))
            for value in (low, high, low - step, high + step)
        ]
        expected += [[], [], [(0, name, "range")], [(0, name, "range")]]
    assert problems(spark, rows) == expected


def test_reports_first_validation_error_per_field(spark):
    cases = [
        ("rpm", 1500.0, None),
        ("rpm", "1500", None),
        ("rpm", 10.5, "type"),
        ("rpm", 10**30, "range"),
        ("rpm", None, "missing"),
        ("torque", True, "type"),
        ("torque", "high", "type"),
        ("device_id", "\U0001f600" * 50, None),
        ("device_id", "x" * 51, "range"),
        ("device_id", "", "range"),
        ("device_id", 7, "type"),
        ("failure_type", "HDF,XYZ", None),
        ("failure_type", "", None),
        ("severity", "ok", "range"),
        ("ts", "whenever", None),
        ("event_type", None, "type"),
        ("uptime_seconds", None, None),
        ("uptime_seconds", "n/a", "type"),
        ("session_id", 5, "type"),
        ("firmware", [1], None),
    ]
    actual = problems(
        spark,
        [make_post(make_posted_event(**{name: value})) for name, value, _ in cases],
    )
    assert actual == [
        [(0, name, reason)] if reason else [] for name, _, reason in cases
    ]


def test_malformed_body_reports_single_shape_error(spark):
    event = make_posted_event()
    # Synthetic request bodies, deliberately malformed for this test.
    rows = [
        {**make_post(event), "body": body}
        for body in (None, "", "null", json.dumps(event)[:-1], json.dumps([event]))
    ]
    rows += [make_post([event, 3]), make_post([None]), make_post([[event]])]
    rows += [
        {**make_post(event), "endpoint": endpoint}
        for endpoint in ("/events/batch", "/other")
    ]
    assert problems(spark, rows) == [[(-1, "body", "shape")]] * len(rows)


def test_ingest_rejects_post_with_invalid_event_and_publishes_valid_posts_once(
    spark, tmp_path
):
    valid_events = [
        make_posted_event(),
        make_posted_event(device_id="B", rpm="1600", event_type="service"),
    ]
    posts_df = make_posts_df(
        spark,
        [
            make_post(valid_events, 5),
            make_post([make_posted_event(), make_posted_event("ts", lat=91)]),
            make_post([]),
        ],
    )
    ingest_device_posts(posts_df, str(tmp_path))
    accepted = records(ingest_device_posts(posts_df, str(tmp_path)), "event_index")
    actual = [
        (row["post_id"], row["rpm"], row["event_type"], row["server_ts"])
        for row in accepted
    ]
    assert actual == [
        (1, 1500, "telemetry", at(seconds=5)),
        (1, 1600, "service", at(seconds=5)),
    ]

    messages = records(
        Table(spark, str(tmp_path / "hvac_telemetry")).read(), "event_index"
    )
    assert [row["key"] for row in messages] == ["A", "B"]
    assert (
        json.loads(messages[0]["value"]).items()
        >= (valid_events[0] | {"server_ts": at(seconds=5).timestamp()}).items()
    )
    (rejected,) = records(Table(spark, str(tmp_path / "rejected")).read())
    assert [tuple(error.values()) for error in rejected["problems"]] == [
        (1, "lat", "range"),
        (1, "ts", "missing"),
    ]

import json
import random
from datetime import UTC, datetime, timedelta

import pytest

from gaugeline.jobs import ingest
from gaugeline.operators import conversion, shop
from gaugeline.operators.ticks import Ticks
from tests.builders import click, numbered, purchase
from tests.support import at, make_df, records, collect_sorted_tuples, values

MINUTE = timedelta(minutes=1)


def typed(spark, rows):
    return shop.typed_events(make_df(spark, "shop_events", numbered(rows)))


def generate_boundary_events(seed):
    """Generate clicks and purchases within a microsecond of whole minutes to exercise window boundaries."""
    rng = random.Random(seed)

    def make_event():
        event_time = at(
            minutes=rng.choice([5, 1]) * rng.randrange(80),
            microseconds=rng.choice([0, 0, 1, -1]),
        )
        return rng.choice([click, purchase])(
            event_time, rng.choice([1, "1", None, *range(2, 14)])
        )

    return [make_event() for _ in range(250)]


def test_parsing_preserves_all_rows_and_nulls_only_invalid_fields(spark, tmp_path):
    valid_payload = {
        "user_id": 7,
        "amount": "-12.50",
        "gps": {"lat": 1, "lon": "2.5"},
        "timestamp": "2025-03-30 02:30:00.5",
    }
    invalid_payload = {
        "user_id": " 7",
        "Amount": 3,
        "price_factor": "12,50",
        "gps": [1],
        "timestamp": "2025-02-30 10:00:00",
    }
    payloads = [
        json.dumps(valid_payload),
        json.dumps(invalid_payload),
        json.dumps([valid_payload]),
        None,
    ]
    raw_df = make_df(
        spark,
        "shop_events",
        numbered({**click(at()), "payload": payload} for payload in payloads),
    )
    rows = records(
        ingest.store_typed_shop_events(raw_df, str(tmp_path / "typed")), "id"
    )
    fields = ("user_id", "amount", "price_factor", "lat", "lon", "produced_at")
    assert [tuple(row[name] for name in fields) for row in rows] == [
        ("7", -12.5, None, 1.0, 2.5, datetime(2025, 3, 30, 2, 30, 0, 500000)),
        (" 7", None, None, None, None, None),
        (None,) * 6,
        (None,) * 6,
    ]
    assert (
        tmp_path / "typed" / "topic=click_events" / "event_date=2025-04-03"
    ).is_dir()


def test_kpis_exclude_window_start_and_include_empty_ticks(spark):
    events = typed(
        spark,
        [
            purchase(at(), amount=4),
            purchase(at(), amount="n/a"),
            click(at(minutes=61), 7),
        ],
    )
    rows = records(shop.compute_headline_kpis(events), "tick")
    assert [row["tick"] for row in rows] == [
        at(minutes=minute) for minute in range(0, 70, 5)
    ]
    actual = [
        (row["orders"], row["revenue"], row["avg_order_value"], row["active_users"])
        for row in rows
    ]
    assert actual == [(2, 4.0, 4.0, 0)] * 12 + [(0, None, None, 0), (0, None, None, 1)]


def test_funnel_ratio_rounds_half_up_and_is_null_without_purchases(spark):
    events = typed(spark, [click(at()), *[purchase(at(minutes=5))] * 4])
    assert values(shop.compute_funnel(events), "click_purchase_ratio", "tick") == [
        None,
        0.3,
    ]


def test_moving_average_uses_row_based_window(spark, either_plan):
    amounts = {0: 10, 1: None, 30: 20, 31: 30, 900: 40, 901: 50}
    events = typed(
        spark,
        [
            purchase(at(minutes=minute), amount=amount)
            for minute, amount in amounts.items()
        ],
    )
    trend = values(
        shop.revenue_moving_average(events, at(), at(days=1)),
        "revenue_trend",
        "minute_start",
    )
    assert trend == [10.0, 10.0, 15.0, 20.0, 25.0, 35.0]


@pytest.mark.parametrize(
    "every, span, tolerance", [(5, 60, 30), (15, 50, 7), (60, 10, 2)]
)
def test_conversion_rate_matches_brute_force(spark, every, span, tolerance):
    events = typed(spark, generate_boundary_events(every))
    clicks, purchases = (
        records(shop.filter_topics(events, topic))
        for topic in (shop.CLICKS, shop.PURCHASES)
    )
    rates = records(
        conversion.conversion_rate(
            events, Ticks(every * MINUTE), span * MINUTE, tolerance * MINUTE
        )
    )
    assert rates
    for row in rates:
        window_clicks = [
            c
            for c in clicks
            if row["tick"] - span * MINUTE < c["created_at"] <= row["tick"]
        ]
        matched = [
            p
            for p in purchases
            if p["created_at"] <= row["tick"]
            and any(near(c, p, tolerance) for c in window_clicks)
        ]
        assert (row["clicks"], row["matched_purchases"]) == (
            len(window_clicks),
            len(matched),
        )


def test_click_outcomes_match_brute_force(spark, either_plan):
    events = typed(spark, generate_boundary_events(1))
    clicks, purchases = (
        shop.filter_topics(events, topic) for topic in (shop.CLICKS, shop.PURCHASES)
    )
    purchase_rows = records(purchases)
    expected = [
        sum(near(c, p, 30) for p in purchase_rows) for c in records(clicks, "id")
    ]
    assert (
        values(
            conversion.compute_click_outcomes(clicks, purchases), "matches", "click_id"
        )
        == expected
    )


def near(left, right, tolerance_minutes):
    same_user = left["user_id"] is not None and left["user_id"] == right["user_id"]
    return (
        same_user
        and abs(left["created_at"] - right["created_at"]) <= tolerance_minutes * MINUTE
    )


def test_user_ids_are_parsed_as_strings_without_normalization(spark):
    user_ids = [7, "7", 7.0, "7 ", 2**63 - 1, None]
    events = shop.typed_events(
        make_df(
            spark, "shop_events", numbered(click(at(), user_id) for user_id in user_ids)
        )
    )
    assert values(events, "user_id", "id") == [
        "7",
        "7",
        "7.0",
        "7 ",
        "9223372036854775807",
        None,
    ]


def test_revenue_includes_amounts_outside_decimal_range(spark):
    events = typed(
        spark, [purchase(at(), amount=amount) for amount in (10**16, 6, "n/a")]
    )
    assert collect_sorted_tuples(
        shop.compute_headline_kpis(events), "orders", "revenue", "avg_order_value"
    ) == [(3, 1e16 + 6, 5e15 + 3)]
    assert values(
        shop.compute_revenue_per_minute(events, at(), at(minutes=1)), "revenue"
    ) == [1e16 + 6]


def test_activity_range_includes_start_and_excludes_end(spark):
    rows = [
        click(at(microseconds=offset))
        for offset in (-1, 0, 59_999_999, 60_000_000, 120_000_000)
    ]
    rows += [{**click(at()), "topic": "login_events", "payload": None}, purchase(at())]
    activity_df = shop.activity_per_minute(typed(spark, rows), at(), at(minutes=2))
    assert collect_sorted_tuples(activity_df) == [
        (at(), "Clicks", 2),
        (at(), "Logins", 1),
        (at(minutes=1), "Clicks", 1),
    ]


def test_latest_purchases_break_ties_by_id_and_allow_null_coordinates(spark):
    rows = [
        purchase(at()),
        purchase(at(minutes=1), gps={"lat": "50.5", "lon": 20}),
        purchase(at(minutes=1)),
    ]
    rows += [purchase(at(minutes=2)), click(at(minutes=1))]
    latest_df = shop.get_latest_purchases(
        typed(spark, rows), at(), at(minutes=2), count=2
    )
    assert collect_sorted_tuples(latest_df, "place", "id", "lat", "lon") == [
        (1, 3, None, None),
        (2, 2, 50.5, 20.0),
    ]


def test_old_outlier_timestamp_generates_each_subsequent_tick_once(spark):
    outlier_time = datetime(2020, 1, 1, tzinfo=UTC)
    funnel_df = shop.compute_funnel(typed(spark, [click(outlier_time), click(at())]))
    assert funnel_df.count() == (at() - outlier_time) // (5 * MINUTE) + 1

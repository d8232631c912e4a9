import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from gaugeline.functions import bands, clock, sensors
from gaugeline.functions.exact import round_ratio
from gaugeline.functions.json_fields import (
    document,
    field,
    is_json,
    get_raw_text,
    with_parsed_json,
)
from gaugeline.functions.search import SortedValues
from tests.builders import HEALTHY_SENSOR_VALUES, numbered
from tests.support import at, make_df, values


def evaluate_expression(spark, data_type, inputs, expression):
    df = make_df(
        spark, f"id int, x {data_type}", numbered({"x": value} for value in inputs)
    )
    return values(df.withColumn("y", expression), "y", "id")


def evaluate_parser(spark, texts, expression):
    df = with_parsed_json(
        make_df(spark, "id int, x string", numbered({"x": text} for text in texts)), "x"
    )
    return values(df.select("id", expression.alias("y")), "y", "id")


def test_is_json_requires_exactly_one_valid_value(spark):
    valid = ["{}", "42", "null", '"text"', "[]", ' {"a": [1, {"b": null}]}\n', "-0.5e3"]
    # Synthetic input, deliberately malformed for this test.
    malformed = [
        None,
        "",
        " ",
        "{'a': 1}",
        '{"a": 1',
        '{"a": 1,}',
        '{"a": 01}',
        "NaN",
        "ping",
        '"a\tb"',
        "[1",
        '"open',
    ]
    trailing = [
        '{"a": 1} x',
        '{"a": 1}{"b": 2}',
        '{"a": 1},',
        '{"a": 1}]',
        '{"a": 1}}',
        "1,2",
        "1],[2",
        "42 43",
    ]
    actual = evaluate_parser(spark, valid + malformed + trailing, is_json())
    assert actual == [True] * len(valid) + [False] * len(malformed + trailing)


def test_is_object_matches_only_json_objects(spark):
    texts = ["{}", '{"a": 1}', "[]", "[{}]", '"{}"', "null", "1", None]
    assert (
        evaluate_parser(spark, texts, document().is_object())
        == [True, True] + [False] * 6
    )


def test_field_accessors_respect_json_types(spark):
    expected = {
        "7": ("7", None, 7.0, 7.0),
        '"7"': ("7", "7", None, 7.0),
        '"-12.50"': ("-12.50", "-12.50", None, -12.5),
        '"12,50"': ("12,50", "12,50", None, None),
        '"1e3"': ("1e3", "1e3", None, None),
        '" 5"': (" 5", " 5", None, None),
        '"5\\n"': ("5\n", "5\n", None, None),
        '"\\u0142"': ("ł", "ł", None, None),
        "2.5e2": ("250.0", None, 250.0, 250.0),
        "9007199254740993": (
            "9007199254740993",
            None,
            9007199254740992.0,
            9007199254740992.0,
        ),
        "true": ("true", None, None, None),
        "[1]": ("[1]", None, None, None),
        "null": (None, None, None, None),
    }
    value = field("a")
    accessors = struct(
        value.text(), value.string(), value.number(), value.lenient_number()
    )
    actual = evaluate_parser(
        spark, [f'{{"A": 0, "a": {text}}}' for text in expected], accessors
    )
    assert [tuple(row.values()) for row in actual] == list(expected.values())


@pytest.mark.parametrize("half_even", [True, False])
@pytest.mark.parametrize("digits, percent", [(0, False), (2, False), (2, True)])
def test_round_ratio_matches_exact_fraction_rounding(spark, half_even, digits, percent):
    rng = random.Random(digits)
    divisors = [1, 2, 3, 8, -40, 60]
    pairs = [
        (Decimal(rng.randint(-9999, 9999)) / 1000, Decimal(rng.choice(divisors)))
        for _ in range(500)
    ]
    pairs += [
        (Decimal(text), Decimal(1))
        for text in ("0.5", "-2.5", "0.005000000000000001", "0.004999999999999999")
    ]
    pairs += [
        (Decimal("3e-18"), Decimal("2e-18")),
        (Decimal("123456789.125"), Decimal(1)),
    ]
    df = make_df(
        spark,
        "id int, n decimal(34,18), d decimal(34,18)",
        numbered({"n": n, "d": d} for n, d in pairs),
    )
    rounded_df = df.withColumn(
        "y",
        round_ratio(col("n"), col("d"), digits, half_even=half_even, percent=percent),
    )

    def round_with_fractions(numerator, denominator):
        scaled = (
            Fraction(numerator)
            / Fraction(denominator)
            * 10**digits
            * (100 if percent else 1)
        )
        half_up = math.copysign(math.floor(abs(scaled) + Fraction(1, 2)), scaled)
        return (round(scaled) if half_even else half_up) / 10**digits

    assert values(rounded_df, "y", "id") == [
        round_with_fractions(*pair) for pair in pairs
    ]


def test_round_ratio_handles_zero_null_and_large_operands(spark):
    quotient = round_ratio(lit(1e20), col("x"), 1, half_even=True)
    assert evaluate_expression(spark, "double", [0.0, None, 4e19], quotient) == [
        None,
        None,
        2.5,
    ]


def test_timestamps_round_to_intervals_including_before_epoch(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 30, tzinfo=UTC)
    times = [at(), at(microseconds=1), pre_epoch]
    assert evaluate_expression(
        spark, "timestamp", times, clock.ceil_to("x", clock.MINUTE)
    ) == [at(), at(minutes=1), clock.EPOCH]
    floors = evaluate_expression(
        spark, "timestamp", times, clock.floor_to("x", clock.MINUTE)
    )
    assert floors == [at(), at(), pre_epoch.replace(second=0)]
    assert evaluate_expression(
        spark, "timestamp", [pre_epoch], clock.utc_date("x")
    ) == [date(1969, 12, 31)]


def test_local_time_handles_both_dst_transitions(spark):
    times = [
        datetime(*day, hour, 30, tzinfo=UTC)
        for day in ((2025, 3, 30), (2024, 10, 27))
        for hour in (0, 1)
    ]
    assert evaluate_expression(
        spark, "timestamp", times, F.hour(clock.to_local_time("x", "Europe/Warsaw"))
    ) == [1, 3, 2, 2]


def test_parse_instant_requires_timezone_and_valid_date(spark):
    valid = [
        "2025-04-03T12:00:00Z",
        "2025-04-03T14:00:00.000+02:00",
        "2025-04-03T12:00Z",
        "2025-04-03T06:30:00-0530",
    ]
    invalid = [
        "2025-04-03T12:00:00",
        "2025-02-30T12:00:00Z",
        "2025-04-03T25:00:00Z",
        "2025-04-03",
        "now",
        "",
        None,
    ]
    assert (
        evaluate_expression(
            spark, "string", valid + invalid, clock.parse_instant(col("x"))
        )
        == [at()] * 4 + [None] * 7
    )


def test_parse_instant_accepts_iso_basic_format_and_decimal_comma(spark):
    texts = [
        "20250403T120000Z",
        "20250403T1400+0200",
        "2025-04-03T12Z",
        "2025-04-03T12:00:00,25Z",
    ]
    assert evaluate_expression(
        spark, "string", texts, clock.parse_instant(col("x"))
    ) == [at(), at(), at(), at(seconds=0.25)]


def test_get_raw_text_preserves_number_formatting(spark):
    literals = ["15", "15.0", "-0", "1.50E+1", "true"]
    texts = [
        f'{{"b": {{"a": 15.00}}, "c": "\\" 7.0", "a": {value}}}'
        for value in [*literals, '"15.0"', "null"]
    ]
    assert evaluate_parser(spark, texts, get_raw_text("x", "a")) == [
        *literals,
        "15.0",
        None,
    ]


def test_band_lower_bounds_are_inclusive(spark):
    severities = evaluate_expression(
        spark, "double", [0.39, 0.4, 0.69, 0.7, None], bands.severity(col("x"))
    )
    assert severities == ["OK", "WARNING", "WARNING", "CRITICAL", "OK"]
    colour = bands.band(col("x"), "green", bands.TRAVEL_MINUTES_THRESHOLDS)
    assert evaluate_expression(spark, "double", [24.9, 25.0, 35.0, None], colour) == [
        "green",
        "yellow",
        "red",
        None,
    ]


def test_fault_thresholds_are_exclusive_and_faults_are_listed_in_order(spark):
    cases = [
        ({"proc_temp": 308.0, "rpm": 1380}, "None"),
        ({"proc_temp": 308.0, "rpm": 1379}, "HDF"),
        ({"torque": 60.0, "rpm": 1400}, "None"),
        ({"torque": 60.1, "rpm": 1400}, "CLOG"),
        ({"vibration": 0.8, "proc_temp": 313.5}, "None"),
        (
            {"proc_temp": 305.0, "rpm": 1200, "torque": 80.0, "vibration": 0.9},
            "HDF,PWF,CLOG,BEARING",
        ),
    ]
    df = make_df(
        spark,
        "hvac_metrics",
        numbered(HEALTHY_SENSOR_VALUES | overrides for overrides, _ in cases),
    )
    actual = values(
        df.withColumn("y", sensors.format_fault_label(sensors.ventilation_rules())),
        "y",
        "id",
    )
    assert actual == [faults for _, faults in cases]


@pytest.mark.parametrize("size", [0, 1, 7, 8])
def test_binary_search_count_matches_linear_scan(spark, size):
    evens = SortedValues.collect(
        spark.range(size).select((col("id") * 2).alias("value"))
    )
    probes = list(range(-1, 17))
    expected = [sum(2 * index <= probe for index in range(size)) for probe in probes]
    assert (
        evaluate_expression(spark, "bigint", probes, evens.count_up_to(col("x")))
        == expected
    )

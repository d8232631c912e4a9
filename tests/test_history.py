"""Tests that sliced windows match standard windows and distribute skewed keys across slices."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    first,
    last,
    lit,
    row_number,
    when,
)

from gaugeline.operators.asof import asof_join
from gaugeline.operators.history import (
    MAX_UNSPLIT_ROWS_SETTING,
    WindowFrames,
    History,
    earliest,
    latest,
    total,
)
from gaugeline.operators.ranking import newest, get_latest_per_key, with_row_number
from gaugeline.operators.rolling import with_moments
from tests.builders import numbered
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    records,
    settings,
    tiny_slices,
    values,
)


def make_reference_window():
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.fixture(scope="module")
def rows(spark):
    """Build a DataFrame with a skewed key, a null key, low-frequency keys and many tied timestamps."""
    rng = random.Random(7)
    data = (
        {
            "key": rng.choice(["heavy", "heavy", None, f"light {rng.randrange(60)}"]),
            "time": at(microseconds=rng.choice([0, 0, rng.randrange(50)])),
            "value": rng.choice([None, *range(9)]),
        }
        for _ in range(1500)
    )
    return make_df(
        spark, "id int, key string, time timestamp, value int", numbered(data)
    )


@pytest.fixture(scope="module")
def history(spark, rows):
    with tiny_slices(spark):
        sliced_history = History(rows, ["key"], ["time", "id"])
    assert sliced_history.is_split
    return sliced_history


def test_running_aggregates_span_slices(rows, history):
    sparse_id = when(col("id") % 97 == 0, col("id"))
    actual_df = history.running(
        rows, summed=total(col("id")), first=earliest(sparse_id), last=latest(sparse_id)
    )
    expected_df = rows.select(
        "id",
        F.sum("id").over(make_reference_window()).alias("summed"),
        first(sparse_id, ignorenulls=True).over(make_reference_window()).alias("first"),
        last(sparse_id, ignorenulls=True).over(make_reference_window()).alias("last"),
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_run_lengths_span_slices(rows, history):
    run_lengths, expected = {}, {}
    for row in records(rows, "time", "id"):
        run_lengths[row["key"]] = expected[row["id"]] = (
            0 if row["value"] is None else run_lengths.get(row["key"], 0) + 1
        )
    actual_df = history.run_length(rows, "run", col("value") >= 0)
    assert {row["id"]: row["run"] for row in records(actual_df)} == expected


@pytest.mark.parametrize("lookback", [1, 25])
def test_trailing_frames_span_short_and_empty_slices(rows, history, lookback):
    def add_trailing_ids(df, frames):
        return df.withColumn("seen", collect_list("id").over(frames.last(lookback + 1)))

    filtered_df = rows.where(col("value") < 4)
    expected_df = filtered_df.select(
        "id",
        collect_list("id")
        .over(make_reference_window().rowsBetween(-lookback, 0))
        .alias("seen"),
    )
    assert_same_rows(
        history.trailing(filtered_df, lookback, add_trailing_ids).select("id", "seen"),
        expected_df,
    )


def test_latest_rows_per_key_span_slices(rows, history):
    desc_window = Window.partitionBy("key").orderBy(desc("time"), desc("id"))
    expected_df = rows.withColumn("place", row_number().over(desc_window)).where(
        "place <= 20"
    )
    assert_same_rows(history.newest(rows, 20), expected_df)
    assert_same_rows(
        get_latest_per_key(rows, ["key"], ["time", "id"]),
        expected_df.where("place = 1").drop("place"),
    )


def test_splits_skewed_key_with_tied_timestamps_but_not_small_keys(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    skewed_df = spark.range(60_000).select(
        "id", key.alias("key"), lit(at()).alias("time")
    )

    def add_partition_size(df, frames):
        return df.withColumn(
            "group_rows", count("*").over(Window.partitionBy(*frames.partition))
        )

    with settings(spark, {MAX_UNSPLIT_ROWS_SETTING: 1000}):
        sizes_df = History(skewed_df, ["key"], ["time", "id"]).trailing(
            skewed_df, 1, add_partition_size
        )
    is_skewed_key = col("key") == -1
    max_size, min_unskewed_size = sizes_df.agg(
        F.max("group_rows"), F.min(when(~is_skewed_key, col("group_rows")))
    ).first()
    assert max_size < 60_000 / 16
    assert min_unskewed_size == 40


def test_row_numbers_follow_code_point_order(spark, either_plan):
    names = [
        f"{prefix}{number}"
        for prefix in ("a", "B", "ż", " ", "\U0001f600", "￮")
        for number in range(20)
    ]
    ranked_df = with_row_number(
        make_df(spark, "name string", ({"name": name} for name in names)), ["name"]
    )
    assert values(ranked_df, "name", "place") == sorted(names)
    assert values(ranked_df, "place") == list(range(1, len(names) + 1))


def test_newest_breaks_ties_by_secondary_sort_columns(rows):
    expected = [row["id"] for row in reversed(records(rows, "time", "id"))][:40]
    assert values(newest(rows, ["time", "id"], 40), "id", "place") == expected
    assert newest(rows.limit(0), ["time", "id"], 40).count() == 0


def test_block_moments_match_direct_computation_for_large_values(spark):
    rng = random.Random(3)
    series = [1e9 + rng.random() for _ in range(70)] + [5.0] * 25
    df = make_df(
        spark, "id int, key int, x double", numbered({"key": 1, "x": x} for x in series)
    )
    actual = records(
        with_moments(df, WindowFrames(("key",), (col("id"),)), ["x"], (5, 20, 60), 20),
        "id",
    )
    for end, row in enumerate(actual, 1):
        for length in (5, 20, 60):
            window = series[max(0, end - length) : end]
            assert row[f"rows_{length}"] == len(window)
            assert row[f"moments_{length}"]["x_mean"] == pytest.approx(
                statistics.fmean(window), rel=1e-14
            )
        variance = row["moments_20"]["x_m2"] / row["rows_20"]
        assert variance == pytest.approx(
            statistics.pvariance(series[max(0, end - 20) : end]), rel=1e-5
        )
    assert actual[-1]["moments_20"]["x_m2"] == 0


@pytest.mark.parametrize("max_searched", [100, 0])
def test_asof_join_matches_latest_change_with_either_strategy(spark, max_searched):
    events_df = make_df(
        spark,
        "id int, time timestamp",
        numbered({"time": at(seconds=s)} for s in (-1, 0, 5, 10, 10, 99)),
    )
    changes = [
        {"since": at(), "factor": 2},
        {"since": at(seconds=10)},
        {"since": at(seconds=20), "factor": 3},
    ]
    with tiny_slices(spark):
        changes_df = make_df(spark, "since timestamp, factor int", changes)
        joined_df = asof_join(
            events_df, "time", "id", changes_df, "since", max_searched
        )
        assert values(joined_df, "factor", "id") == [None, 2, 2, None, None, 3]

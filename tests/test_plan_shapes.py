"""Tests for physical plan properties that query results on small datasets cannot verify."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gaugeline.operators import fleet
from gaugeline.operators.lookup import lookup_join
from gaugeline.plans.catalog import discover_queries
from tests.support import get_data_dir, settings


@pytest.fixture
def plan(spark, capsys):
    def get_physical_plan(query):
        if isinstance(query, str):
            query = discover_queries()[query](spark, get_data_dir("sf0.001"))
        with settings(
            spark,
            {
                "spark.sql.maxMetadataStringLength": 9999,
                "spark.sql.debug.maxToStringFields": 999,
            },
        ):
            query.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "name, parses",
    [
        ("conversion_funnel", 0),
        ("activity_per_minute", 0),
        ("price_in_force", 1),
        ("price_decision_impact", 1),
        ("hourly_travel_time", 1),
        ("commute_plan", 1),
        ("congestion_map", 1),
        ("telemetry_rejections", 1),
        ("conversion_rate", 2),
        ("shop_dashboard_refresh", 2),
    ],
)
def test_json_is_parsed_once_for_each_topic_that_needs_it(plan, name, parses):
    plan_text = plan(name)
    assert plan_text.count("parseJson") == parses
    assert not re.search("Cartesian|NestedLoop|Python", plan_text)


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("congestion_map", "GreaterThan(created_at"),
        ("purchase_locations", "EqualTo(topic,purchase_events)"),
        ("commute_plan", "GreaterThanOrEqual(created_at"),
        ("recent_alerts", "GreaterThanOrEqual(ts"),
        ("live_telemetry_table", "GreaterThanOrEqual(ts"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, pushed):
    assert pushed in plan(name).partition("PushedFilters")[2]


def test_device_tower_pushes_time_and_device_filters_to_initial_scan(plan, monkeypatch):
    monkeypatch.setattr(fleet, "checkpointed", lambda df: df)
    (pushed_filters,) = set(
        re.findall(
            r"PushedFilters: \[[^\n]*GreaterThanOrEqual\(ts[^\n]*", plan("device_tower")
        )
    )
    assert re.search(r"(In|EqualTo)\(device_id", pushed_filters)


def test_rolling_features_share_one_shuffle_after_deduplication(plan):
    plan_text = plan("model_feature_vectors")
    assert plan_text.count("Exchange") == 2
    assert "session_id" not in plan_text.partition("ReadSchema")[2]


def test_validation_needs_no_shuffle(plan):
    assert "Exchange" not in plan("telemetry_rejections")


def test_lookup_join_splits_skewed_partition_when_broadcast_is_disabled(spark, plan):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": 64,
    }
    skewed_df = spark.range(90_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(
            skewed_df,
            skewed_df.groupBy("key").agg(F.min("id").alias("first")),
            ["key"],
            "left",
        )
        sum_df = joined_df.agg(F.sum(col("id") - col("first")))
        assert sum_df.collect()[0][0] == sum(range(0, 90_000, 3))
        assert "skew=true" in plan(sum_df)

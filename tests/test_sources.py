from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from gaugeline.session import (
    SHARED_FOLDER_SETTING,
    create_run_path,
    get_shared_folder,
    run_concurrently,
    ensure_min_partitions,
)
from gaugeline.sources.broker import to_topic_records
from tests.builders import numbered, make_record
from tests.support import assert_same_rows, at, make_df


def test_kafka_rows_are_converted_to_topic_record_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    row = {
        "value": '{"a": "ż"}'.encode(),
        "topic": "click_events",
        "partition": 0,
        "offset": 0,
        "timestamp": at(),
    }
    actual_df = to_topic_records(make_df(spark, schema, [row]))
    expected_df = make_df(spark, "topic_messages", [make_record(0, '{"a": "ż"}')])
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


def test_run_paths_are_unique_and_under_shared_folder(spark):
    run_paths = {create_run_path(spark, "job") for _ in range(2)}
    assert len(run_paths) == 2 and all("/gaugeline/job-" in path for path in run_paths)
    assert create_run_path(spark, "job").startswith(get_shared_folder(spark))


def test_checkpoint_dir_uses_configured_shared_folder():
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf={SHARED_FOLDER_SETTING: "hdfs:///shared"}, sparkContext=spark_context
    )
    assert create_run_path(cluster_session, "job").startswith("hdfs:///shared/")
    spark_context.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100, numPartitions=parallelism)
    assert (
        ensure_min_partitions(df) is df
        and ensure_min_partitions(df.coalesce(1)).rdd.getNumPartitions() == parallelism
    )


def test_missing_shared_folder_raises_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]

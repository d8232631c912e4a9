"""Test streaming jobs over multiple batches, using new job instances to simulate restarts."""

import json
import time
from contextlib import contextmanager
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gaugeline.plans.moments import STREAM_ENDS_AT
from gaugeline.plans.statements import render_statement
from gaugeline.sources.files import Folder
from gaugeline.sources.table import Table
from gaugeline.streaming.aggregates import (
    ActiveUsersJob,
    CongestionJob,
    DeviceStateJob,
    ShopKpiJob,
)
from gaugeline.streaming.conversions import ConversionJob
from gaugeline.streaming.silences import DeviceOfflineJob
from gaugeline.streaming.topics import QuarantineJob, SubscriptionJob, TopicLandingJob
from tests.builders import click, message, numbered, make_record, service
from tests.support import (
    FileStreamSource,
    assert_same_rows,
    at,
    get_data_dir,
    records,
    run_sql,
    collect_sorted_tuples,
    values,
)


def stored(table_name, *sort_columns):
    rows = pq.read_table(f"{get_data_dir('sf0.001')}/{table_name}.parquet").to_pylist()
    return sorted(rows, key=lambda row: [row[column] for column in sort_columns])


def split_into_three_batches(rows, overlap=0):
    """Split rows into three consecutive batches, each repeating the previous batch's last ``overlap`` rows."""
    batch_size = len(rows) // 3 + 1
    return [
        rows[max(0, start - overlap) : start + batch_size]
        for start in range(0, len(rows), batch_size)
    ]


def assert_matches_expected(df, query_name):
    expected = run_sql(render_statement(query_name), get_data_dir("sf0.001"))
    assert_same_rows(df.select(*expected.column_names), expected)


@contextmanager
def stop_when_committing(monkeypatch, table_name):
    """Inject a failure just before the job commits a micro-batch to ``table_name``."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder, name, text):
        if folder.path.endswith(f"/{table_name}"):
            raise InterruptedError("stopped by the test")
        return original_publish(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield


def test_landing_handles_duplicates_late_data_and_commit_failure(
    spark, tmp_path, monkeypatch
):
    stream = FileStreamSource(spark, tmp_path, "topic_messages")
    first, second, third = split_into_three_batches(
        stored("topic_messages", "broker_ts"), overlap=20
    )
    job = TopicLandingJob(spark, stream.output).run(stream.add(third))
    with stop_when_committing(monkeypatch, "click_events"):
        job.run(stream.add(first))
    assert_matches_expected(
        TopicLandingJob(spark, stream.output).run(stream.add(second)).landed(),
        "land_topic_events",
    )


def test_every_record_is_either_valid_or_quarantined(spark, tmp_path):
    # Synthetic payloads; all but the first are deliberately invalid.
    payloads = ["{}", None, "", '{"a": 1} trailing', "null", "[{}]"]
    rows = [
        *(make_record(offset, payload) for offset, payload in enumerate(payloads)),
        make_record(9, None, "Click_events"),
    ]
    stream = FileStreamSource(spark, tmp_path, "topic_messages")
    for batch in (rows[3:] * 2, rows):
        job = QuarantineJob(spark, stream.output).run(stream.add(batch))
    assert values(job.usable.read(), "msg_offset") == [0]
    reasons = values(job.quarantined.read(), "reason", "msg_offset")
    assert reasons == [
        "no_payload",
        "not_json",
        "not_json",
        "not_object",
        "not_object",
        "unknown_topic",
    ]


def test_restart_resumes_from_committed_offset_and_ignores_start_mode(spark, tmp_path):
    def make_status_record(offset, second):
        return make_record(offset, topic="hvac_status", second=second)

    stream = FileStreamSource(spark, tmp_path, "topic_messages")
    before_restart = [
        make_record(0),
        make_status_record(1, 11),
        make_status_record(2, 9),
        make_status_record(3, 10),
    ]
    after_restart = [
        make_status_record(3, 10),
        make_status_record(7, 20),
        make_record(0, "{}", "x"),
    ]
    SubscriptionJob(spark, stream.output, at(seconds=10)).run(
        stream.add(before_restart)
    )
    job = SubscriptionJob(spark, stream.output, at(hours=1)).run(
        stream.add(after_restart)
    )
    assert [tuple(row.values()) for row in records(job.report(), "topic")] == [
        ("click_events", 0, "earliest", 1, 0, 0, 1),
        ("hvac_status", 0, "latest", 2, 2, 3, 8),
    ]
    assert values(job.consumed(), "msg_offset") == [0, 3, 7]


@pytest.mark.parametrize(
    "job_type, source, order, query",
    [
        (ShopKpiJob, "shop_events", "created_at", "shop_kpi_stream"),
        (CongestionJob, "traffic_events", "created_at", "congestion_stream"),
        (DeviceStateJob, "hvac_telemetry", "server_ts", "device_status_stream"),
    ],
)
def test_aggregates_handle_out_of_order_data_and_commit_failure(
    spark, tmp_path, monkeypatch, job_type, source, order, query
):
    stream, (first, second, third) = FileStreamSource(
        spark, tmp_path, source
    ), split_into_three_batches(stored(source, order))
    job = job_type(spark, stream.output).run(stream.add(third))
    with stop_when_committing(monkeypatch, "current"):
        job.run(stream.add(first))
    assert_matches_expected(
        job_type(spark, stream.output).run(stream.add(second)).result(), query
    )


def test_closed_windows_ignore_events_beyond_allowed_lateness(spark, tmp_path):
    stream = FileStreamSource(spark, tmp_path, "shop_events")
    for batch in (
        [click(at()), click(at(hours=1))],
        [click(at(), 2), click(at(hours=1), 2)],
    ):
        job = ActiveUsersJob(spark, stream.output, lateness=timedelta(minutes=10)).run(
            stream.add(batch)
        )
    assert values(job.result(), "active_users", "window_end") == [1, 2]


def test_active_user_estimate_ignores_duplicate_and_null_user_ids(spark, tmp_path):
    clicks = [click(at(), user_id) for user_id in range(30_000)]
    stream = FileStreamSource(spark, tmp_path, "shop_events")
    job = ActiveUsersJob(spark, stream.output).run(
        stream.add([*clicks, click(at(minutes=5), None), click(at(minutes=10), "")])
    )
    initial_estimates = values(job.result(), "active_users", "window_end")
    assert initial_estimates == [pytest.approx(30_000, rel=0.05), 0, 1]
    updated_rows = records(
        ActiveUsersJob(spark, stream.output).run(stream.add(clicks[::7])).result(),
        "window_end",
    )
    assert [
        row["active_users"] for row in updated_rows
    ] == initial_estimates and updated_rows[0]["clicks"] == 30_000 + len(clicks[::7])


def test_conversions_ignore_batch_boundaries_and_evict_old_events(spark, tmp_path):
    stream = FileStreamSource(spark, tmp_path, "shop_events")
    batches = split_into_three_batches(stored("shop_events", "created_at", "id"))
    for batch in batches:
        job = ConversionJob(spark, stream.output).run(stream.add(batch))
    assert_matches_expected(job.finish().outcomes.read(), "conversion_stream")
    assert (
        values(job.inbox.table.read(), "created_at")[0] >= batches[2][0]["created_at"]
    )


def test_congestion_job_rewrites_only_affected_hour_partitions(spark, tmp_path):
    polls = numbered(
        {"created_at": at(hours=hour), "payload": '{"nazwa": "Bridge"}'}
        for hour in (0, 1, 2, 0, 2)
    )
    stream = FileStreamSource(spark, tmp_path, "traffic_events")
    job = CongestionJob(spark, stream.output).run(stream.add(polls[:3]))
    initial_files = set(job.result().inputFiles())
    (unchanged_file,) = initial_files & set(
        job.run(stream.add(polls[3:])).result().inputFiles()
    )
    assert "hour=2025-04-03T13" in unchanged_file
    assert values(job.result(), "samples", "window_end") == [2] * 5 + [1] * 5 + [2] * 5


def test_offline_period_is_reported_while_open_and_retracted_by_late_message(
    spark, tmp_path
):
    rows = numbered(
        [message(0), message(60, failure_type="HDF"), service(121), message(90)],
        "msg_id",
    )
    stream = FileStreamSource(spark, tmp_path, "hvac_telemetry")
    columns = ("last_msg_id", "back_at", "was_failing")
    job = DeviceOfflineJob(spark, stream.output).run(stream.add(rows[:2]))
    assert job.silences(at(seconds=119)).isEmpty()
    assert collect_sorted_tuples(job.silences(at(seconds=120)), *columns) == [
        (2, None, True)
    ]
    job.run(stream.add(rows[1:3]))
    assert collect_sorted_tuples(job.silences(at(hours=1)), *columns) == [
        (2, at(seconds=121), True),
        (3, None, False),
    ]
    assert collect_sorted_tuples(
        job.run(stream.add(rows[3:])).silences(at(hours=1)), *columns
    ) == [(3, None, False)]


def test_offline_job_handles_out_of_order_data_duplicates_and_commit_failure(
    spark, tmp_path, monkeypatch
):
    stream = FileStreamSource(spark, tmp_path, "hvac_telemetry")
    first, second, third = split_into_three_batches(
        stored("hvac_telemetry", "server_ts"), overlap=30
    )
    job = DeviceOfflineJob(spark, stream.output).run(stream.add(third))
    with stop_when_committing(monkeypatch, "silences"):
        job.run(stream.add(first))
    job = DeviceOfflineJob(spark, stream.output).run(stream.add(second))
    assert_matches_expected(job.silences(STREAM_ENDS_AT), "device_silence_stream")

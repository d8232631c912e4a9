"""Streaming queries on broker records: landing tables, quarantine and consumer starting offsets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.plans.moments import SUBSCRIBED_AT
from gaugeline.session import create_run_path
from gaugeline.sources.broker import RECORD_KEY
from gaugeline.sources.inputs import stream_table
from gaugeline.streaming.topics import QuarantineJob, SubscriptionJob, TopicLandingJob


def land_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each of the six event topics into its own landing table and return the ingested events."""
    return (
        TopicLandingJob(spark, create_run_path(spark, "landing"))
        .run(_stream_records(spark, data_dir))
        .landed()
        .drop("id")
    )


def poison_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that contain no valid event and return them with the rejection reason."""
    job = QuarantineJob(spark, create_run_path(spark, "quarantine")).run(
        _stream_records(spark, data_dir)
    )
    return job.quarantined.read().select(*RECORD_KEY, "reason", "payload", "broker_ts")


def topic_start_positions(
    spark: SparkSession, data_dir: str, subscribed_at: datetime = SUBSCRIBED_AT
) -> DataFrame:
    """Report consumed and skipped records if event topics start at the earliest offset and device topics at ``subscribed_at``."""
    return (
        SubscriptionJob(spark, create_run_path(spark, "subscription"), subscribed_at)
        .run(_stream_records(spark, data_dir))
        .report()
    )


def _stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")

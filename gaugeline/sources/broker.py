"""Kafka source and sink. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

RECORD_KEY = ("topic", "partition_no", "msg_offset")


def stream_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    starting_offsets: Literal["earliest", "latest"] = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to Kafka topics. ``starting_offsets`` applies only to the first run; restarts resume from the checkpoint."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return to_topic_records(spark.readStream.format("kafka").options(**options).load())


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate a bounded stream by record key. There is no watermark, so Spark keeps every key in state.

    Intended for replaying record dumps. Spark's Kafka source reads each offset once and needs no deduplication.
    """
    return records.dropDuplicates(list(RECORD_KEY))


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka connector rows to the ``topic_messages`` schema expected by all record-processing jobs."""
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        "topic",
        col("partition").alias("partition_no"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("broker_ts"),
    )


def publish(messages: DataFrame, bootstrap_servers: str) -> None:
    """Write messages to their Kafka topics with at-least-once delivery."""
    messages.select("topic", "key", "value").write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).save()

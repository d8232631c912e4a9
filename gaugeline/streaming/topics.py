"""Streaming jobs for raw broker records: landing, quarantine and consumer offset tracking.

A redelivered record keeps its original broker timestamp, so it is deduplicated against the stored records
for that time. This catches duplicates however late they arrive and avoids unbounded streaming state.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from gaugeline.functions.bands import encode_label
from gaugeline.functions.clock import from_epoch_micros, to_micros
from gaugeline.functions.json_fields import DOCUMENT_COLUMN
from gaugeline.operators.lookup import lookup_join
from gaugeline.operators.records import (
    DEVICE_TOPICS,
    EVENT_TOPICS,
    landed_rows,
    with_poison_reason,
)
from gaugeline.session import cached, run_concurrently
from gaugeline.sources.broker import RECORD_KEY
from gaugeline.sources.schemas import SCHEMAS
from gaugeline.sources.table import WriteMarker
from gaugeline.streaming.job import StreamJob

RECORD_SCHEMA = SCHEMAS["topic_messages"]
LANDED_SCHEMA = """
    id bigint, topic string, partition_no int, msg_offset bigint, created_at timestamp,
    payload string, is_json boolean"""
POSITION_SCHEMA = (
    "topic string, partition_no int, start_after bigint, next_offset bigint"
)

EARLIEST, LATEST = "earliest", "latest"
START_MODES = {
    **dict.fromkeys(EVENT_TOPICS, EARLIEST),
    **dict.fromkeys(DEVICE_TOPICS, LATEST),
}
PARTITION_KEY = ("topic", "partition_no")


class TopicLandingJob(StreamJob):
    """Writes each listed topic to its own landing table, including malformed payloads. Other topics are skipped."""

    def __init__(
        self, spark: SparkSession, folder: str, topics: Sequence[str] = EVENT_TOPICS
    ):
        super().__init__(spark, folder)
        self.tables = {
            topic: self.table(topic, LANDED_SCHEMA, "created_at") for topic in topics
        }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(col("topic").isin(*self.tables))

    def process(self, batch: DataFrame, mark: WriteMarker) -> None:
        with cached(landed_rows(batch.distinct())) as landed_df:
            run_concurrently(
                self.spark,
                *(
                    partial(
                        table.append_new,
                        landed_df.where(col("topic") == topic),
                        RECORD_KEY,
                        mark,
                    )
                    for topic, table in self.tables.items()
                ),
            )

    def landed(self) -> DataFrame:
        """Return the union of all landing tables."""
        return reduce(
            DataFrame.unionByName, (table.read() for table in self.tables.values())
        )


class QuarantineJob(StreamJob):
    """Routes each distinct record to exactly one table: ``usable``, or ``quarantined`` with the rejection reason."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.usable = self.table("usable", RECORD_SCHEMA, "broker_ts")
        self.quarantined = self.table(
            "quarantined", f"{RECORD_SCHEMA}, reason string", "broker_ts"
        )

    def process(self, batch: DataFrame, mark: WriteMarker) -> None:
        with cached(
            with_poison_reason(batch.distinct()).drop(DOCUMENT_COLUMN)
        ) as records_df:
            run_concurrently(
                self.spark,
                partial(
                    self.usable.append_new,
                    records_df.where(col("reason").isNull()),
                    RECORD_KEY,
                    mark,
                ),
                partial(
                    self.quarantined.append_new,
                    records_df.where(col("reason").isNotNull()),
                    RECORD_KEY,
                    mark,
                ),
            )


class SubscriptionJob(StreamJob):
    """Consumes each topic from its earliest offsets, or from its partitions' latest offsets as of ``subscribed_at``.

    The initial subscription time is persisted, so a restart resumes from the stored offsets regardless of
    the ``subscribed_at`` it is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscribed_at: datetime,
        start_modes: Mapping[str, str] = START_MODES,
    ):
        super().__init__(spark, folder)
        self._start_mode = encode_label(col("topic"), start_modes, None)
        self.delivered = self.table("delivered", RECORD_SCHEMA, "broker_ts")
        self.positions = self.table("positions", POSITION_SCHEMA)
        self.subscribed_at = from_epoch_micros(
            self.delivered.notes.get("subscribed_at", to_micros(subscribed_at))
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_backlog = (self._start_mode == LATEST) & (
            col("broker_ts") < self.subscribed_at
        )
        return stream.where(self._start_mode.isNotNull()).withColumns(
            {
                "payload": when(~is_backlog, col("payload")),
                "start_after": when(is_backlog, col("msg_offset")),
            }
        )

    def process(self, batch: DataFrame, mark: WriteMarker) -> None:
        def merge_offsets(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            max_offsets = (
                F.max(name).alias(name) for name in ("start_after", "next_offset")
            )
            return (
                existing_df.unionByName(new_df)
                .groupBy(*PARTITION_KEY)
                .agg(*max_offsets)
            )

        with cached(batch.distinct()) as records_df:
            self.delivered.append_new(
                records_df,
                RECORD_KEY,
                mark,
                {"subscribed_at": to_micros(self.subscribed_at)},
            )
            offsets_df = records_df.select(
                *PARTITION_KEY,
                "start_after",
                (col("msg_offset") + 1).alias("next_offset"),
            )
            self.positions.merge(offsets_df, merge_offsets, mark)

    def consumed(self) -> DataFrame:
        """Return the records at or after each partition's starting offset."""
        return self._marked().where("is_read").select(*self.delivered.schema.names)

    def report(self) -> DataFrame:
        """Return the read and skipped record counts and the first and next offsets for each partition."""
        return (
            self._marked()
            .groupBy(*PARTITION_KEY, self._start_mode.alias("start_mode"))
            .agg(
                count_if("is_read").alias("records_read"),
                count_if(~col("is_read")).alias("records_skipped"),
                F.min(when(col("is_read"), col("msg_offset"))).alias("first_offset"),
                F.max("next_offset").alias("next_offset"),
            )
        )

    def _marked(self) -> DataFrame:
        is_read = col("start_after").isNull() | (col("msg_offset") > col("start_after"))
        return lookup_join(
            self.delivered.read(), self.positions.read(), PARTITION_KEY
        ).withColumn("is_read", is_read)

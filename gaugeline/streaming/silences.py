"""Offline detection for devices that stop sending messages."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, struct

from gaugeline.functions.clock import floor_to, add_duration
from gaugeline.functions.sensors import is_failure
from gaugeline.operators.fleet import ONLINE_SPAN
from gaugeline.operators.telemetry import is_service
from gaugeline.session import cached
from gaugeline.sources.table import WriteMarker
from gaugeline.streaming.job import StreamJob

OFFLINE_PERIOD_SCHEMA = """
    device_id string, last_msg_id bigint, last_seen timestamp, offline_at timestamp, back_at timestamp,
    was_failing boolean, online_since timestamp"""


class DeviceOfflineJob(StreamJob):
    """Sessionizes device messages into the ``silences`` table: one row per online period and the outage after it.

    A device's latest row is written with ``offline_at`` precomputed from the ``patience`` timeout, so the outage is
    reported on time even if the whole stream stalls. The device's next message postpones ``offline_at`` or sets
    ``back_at``. Merging periods is order-independent and idempotent, so late messages need no buffering and
    duplicates have no effect.
    """

    def __init__(
        self, spark: SparkSession, folder: str, patience: timedelta = ONLINE_SPAN
    ):
        super().__init__(spark, folder)
        self._patience = patience
        self.stored = self.table("silences", OFFLINE_PERIOD_SCHEMA, key="device_id")

    def process(self, batch: DataFrame, mark: WriteMarker) -> None:
        is_failing = (~is_service() & is_failure("failure_type")).eqNullSafe(True)
        server_ts = col("server_ts")
        messages_df = batch.withColumns(
            {
                "online_since": server_ts,
                "last_seen": server_ts,
                "last_msg_id": col("msg_id"),
                "was_failing": is_failing,
            }
        )
        # A timeout-sized bucket can't contain an outage, so pre-aggregate to one row per device and bucket.
        with cached(
            _merge_online_periods(
                messages_df.groupBy("device_id", floor_to("last_seen", self._patience))
            )
        ) as new_df:
            existing_df = self.stored.read_keys(new_df.select("device_id")).select(
                *new_df.columns
            )
            self.stored.append(
                self._with_silences(existing_df.unionByName(new_df)), mark
            )

    def silences(self, as_of: datetime) -> DataFrame:
        """Return the offline periods that have ended, plus those that have started by ``as_of``."""
        has_started = col("back_at").isNotNull() | (col("offline_at") <= as_of)
        return self.stored.read().where(has_started).drop("online_since")

    def _with_silences(self, periods_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("device_id").orderBy("online_since")
        prev_last_seen = F.max("last_seen").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = periods_df.withColumn(
            "is_return",
            col("online_since") > add_duration(prev_last_seen, self._patience),
        )
        sessionized_df = flagged_df.withColumn(
            "returns", count_if("is_return").over(window)
        )
        return _merge_online_periods(
            sessionized_df.groupBy("device_id", "returns")
        ).withColumns(
            {
                "offline_at": add_duration("last_seen", self._patience),
                "back_at": lead("online_since").over(window),
            }
        )


def _merge_online_periods(grouped_periods: GroupedData) -> DataFrame:
    last_message = F.max(struct("last_seen", "last_msg_id", "was_failing")).alias(
        "last"
    )
    online_since = F.min("online_since").alias("online_since")
    return grouped_periods.agg(online_since, last_message).select(
        "device_id", "online_since", "last.*"
    )

"""Streaming aggregations that maintain one up-to-date table row per window or device.

Windows are start-exclusive and end-inclusive, matching the dashboard refresh ticks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    max_by,
    struct,
    when,
    window,
    zeroifnull,
)

from gaugeline.functions.clock import MICROSECOND, MINUTE, to_micros, add_duration
from gaugeline.functions.exact import DECIMAL_SUM_TYPE, alias_columns
from gaugeline.operators import shop, traffic
from gaugeline.operators.device_status import state_after_message
from gaugeline.operators.pricing import conversion_percent
from gaugeline.session import cached
from gaugeline.sources.table import WriteMarker
from gaugeline.streaming.job import StreamJob

# 2^14 buckets give a standard error of 0.8% in at most 16 KB per window.
HLL_PRECISION_BITS = 14


class UpsertAggregationJob(StreamJob):
    """A streaming aggregation that upserts updated rows into the ``current`` table."""

    output_mode = "update"
    schema: str
    key: str
    time_column: str | None = None

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.current = self.table(
            "current",
            self.schema,
            self.time_column,
            period="day" if self.time_column else None,
        )

    def process(self, batch: DataFrame, mark: WriteMarker) -> None:
        # Don't skip replayed batches: Spark commits state only when the batch is consumed, and upserts are idempotent.
        # Repartition to drop the batch's sort order, which prevents Spark from using the cache twice in one plan.
        with cached(batch.repartition(self.key)) as updates_df:
            self.current.upsert(updates_df, [self.key])

    def result(self) -> DataFrame:
        return self.current.read()


class ShopWindowJob(UpsertAggregationJob):
    """Base class for aggregating shop events over windows that slide every five minutes.

    State is one small row per window, so by default there is no watermark and no late data is dropped.
    If ``lateness`` is set, windows are finalized that long after they end.
    """

    key = time_column = "window_end"

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta | None = None
    ):
        super().__init__(spark, folder)
        self._lateness = lateness

    def windows(self, events_df: DataFrame, span: timedelta) -> GroupedData:
        # Spark windows are start-inclusive; shifting event time back one microsecond makes them end-inclusive.
        shifted_df = events_df.withColumn(
            "window_time", add_duration("created_at", -MICROSECOND)
        )
        if self._lateness is not None:
            shifted_df = shifted_df.withWatermark(
                "window_time", _format_interval(self._lateness)
            )
        return shifted_df.groupBy(
            window(
                "window_time",
                _format_interval(span),
                _format_interval(shop.REFRESH_TICKS.every),
            )
        )


class ShopKpiJob(ShopWindowJob):
    """Computes clicks, purchases, revenue and conversion rate over a 15-minute sliding window."""

    schema = "window_end timestamp, clicks bigint, purchases bigint, revenue double, conversion_rate double"

    def prepare(self, stream: DataFrame) -> DataFrame:
        purchase_payload = when(col("topic") == shop.PURCHASES, col("payload"))
        raw_df = shop.filter_topics(stream, shop.CLICKS, shop.PURCHASES).withColumn(
            "payload", purchase_payload
        )
        return (
            self.windows(shop.typed_events(raw_df), 15 * MINUTE)
            .agg(
                shop.count_topic_events(shop.CLICKS).alias("clicks"),
                shop.count_topic_events(shop.PURCHASES).alias("purchases"),
                *alias_columns(shop.revenue_sums()),
            )
            .withColumn("revenue", zeroifnull(shop.revenue()))
            .select(
                _window_end(),
                "clicks",
                "purchases",
                "revenue",
                conversion_percent().alias("conversion_rate"),
            )
        )


class ActiveUsersJob(ShopWindowJob):
    """Counts clicks per five-minute window and estimates distinct users with a fixed-size HyperLogLog sketch."""

    schema = "window_end timestamp, clicks bigint, active_users bigint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Add a prefix because the sketch ignores empty strings, which are valid user IDs.
        sketch = hll_sketch_agg(concat(lit("#"), "user_id"), HLL_PRECISION_BITS)
        # Union the sketch with itself so that the estimate depends only on its buckets, not on input order.
        estimate = hll_sketch_estimate(hll_union(sketch, sketch))
        return (
            self.windows(
                shop.typed_events(shop.filter_topics(stream, shop.CLICKS)), 5 * MINUTE
            )
            .agg(count("*").alias("clicks"), estimate.alias("active_users"))
            .select(_window_end(), "clicks", "active_users")
        )


class DeviceStateJob(UpsertAggregationJob):
    """Tracks each device's state from its latest message. Out-of-order messages never overwrite newer state."""

    schema = "device_id string, last_msg_id bigint, last_seen timestamp, last_severity string, last_failure_type string"
    key = "device_id"

    def prepare(self, stream: DataFrame) -> DataFrame:
        state = struct(col("msg_id").alias("last_msg_id"), *state_after_message())
        latest_df = stream.groupBy("device_id").agg(
            max_by(state, struct("server_ts", "msg_id")).alias("state")
        )
        return latest_df.select("device_id", "state.*")


class CongestionJob(StreamJob):
    """Computes congestion per named point over ten-minute windows that slide every two minutes.

    Keeping every (window, point) pair open for late data would need too much streaming state. The table stores
    additive partial aggregates instead, and each micro-batch is merged into the hourly partitions it affects.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        sum_fields = (
            f"level_sum {DECIMAL_SUM_TYPE}, level_sum_excess double, levels bigint"
        )
        schema = f"window_end timestamp, point_name string, samples bigint, {sum_fields}, congestion_pct int"
        self.current = self.table("current", schema, "window_end", period="hour")
        self.current.add_columns(schema)

    def process(self, batch: DataFrame, mark: WriteMarker) -> None:
        def merge_sums(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return traffic.aggregate_congestion_windows(
                existing_df.drop("congestion_pct").unionByName(new_df)
            )

        with cached(traffic.compute_window_sums(batch)) as sums_df:
            self.current.merge(sums_df, merge_sums, mark)

    def result(self) -> DataFrame:
        return self.current.read().select(
            "window_end", "point_name", "samples", "congestion_pct"
        )


def _format_interval(span: timedelta) -> str:
    return f"{to_micros(span)} microseconds"


def _window_end() -> Column:
    return col("window.end").alias("window_end")

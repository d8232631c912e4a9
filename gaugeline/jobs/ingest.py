"""Parse raw input into events and publish them. Invalid records are quarantined and do not fail the job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format, lit, unix_micros

from gaugeline.functions.clock import to_local_time, utc_date
from gaugeline.operators import gateway, road_feeds, shop
from gaugeline.operators.commute import LOCAL_ZONE
from gaugeline.operators.records import TELEMETRY_TOPIC, with_message
from gaugeline.session import checkpointed, run_concurrently, ensure_min_partitions
from gaugeline.sources.table import Table

MESSAGE_COLUMNS = ("topic", "key", "value")


@dataclass(frozen=True)
class RoadFeed:
    """The response parser and destination topic for one road API."""

    to_events: Callable[[DataFrame], DataFrame]
    topic: str


ROAD_FEEDS = {
    "flow": RoadFeed(road_feeds.flow_events, "traffic_events"),
    "route": RoadFeed(road_feeds.route_events, "route_events"),
    "commute": RoadFeed(road_feeds.commute_events, "commute_events"),
}


def ingest_road_responses(responses: DataFrame, api: str, output_dir: str) -> DataFrame:
    """Write one API's events to ``<output_dir>/<topic>`` and its invalid responses to ``<output_dir>/skipped``.

    Returns the events. Writes are idempotent: responses processed by an earlier run are not written again.
    """
    feed = ROAD_FEEDS[api]
    parsed = checkpointed(feed.to_events(responses))
    events = parsed.where(col("problem").isNull()).drop("problem")
    metadata_cols = ("response_id", "polled_at")
    payload_cols = [name for name in events.columns if name not in metadata_cols]
    sent_at = date_format(
        to_local_time("polled_at", LOCAL_ZONE), "yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).alias("timestamp")
    messages = with_message(events, feed.topic, "nazwa", *payload_cols, sent_at).select(
        *metadata_cols, *MESSAGE_COLUMNS
    )
    skipped = parsed.where(col("problem").isNotNull()).select(
        *metadata_cols, lit(api).alias("api"), "nazwa", "problem"
    )
    run_concurrently(
        responses.sparkSession,
        partial(
            _append_new_rows,
            messages,
            f"{output_dir}/{feed.topic}",
            ["response_id"],
            "polled_at",
        ),
        partial(
            _append_new_rows,
            skipped,
            f"{output_dir}/skipped",
            ["response_id"],
            "polled_at",
        ),
    )
    return events


def ingest_device_posts(posts: DataFrame, output_dir: str) -> DataFrame:
    """Write accepted events, keyed by device, to ``<output_dir>/<topic>`` and rejects to ``<output_dir>/rejected``.

    Returns the accepted events. Writes are idempotent: posts processed by an earlier run are not written again.
    """
    validated_posts = checkpointed(gateway.validate_posts(ensure_min_partitions(posts)))
    events = gateway.get_accepted_events(validated_posts)
    dedup_keys = ["post_id", "event_index"]
    server_ts_seconds = (unix_micros("server_ts") / 1e6).alias("server_ts")
    keyed_events = with_message(
        events, TELEMETRY_TOPIC, "device_id", *gateway.EVENT_RULES, server_ts_seconds
    )
    messages = keyed_events.select(*dedup_keys, "server_ts", *MESSAGE_COLUMNS)
    run_concurrently(
        posts.sparkSession,
        partial(
            _append_new_rows,
            messages,
            f"{output_dir}/{TELEMETRY_TOPIC}",
            dedup_keys,
            "server_ts",
        ),
        partial(
            _append_new_rows,
            gateway.get_rejected_posts(validated_posts),
            f"{output_dir}/rejected",
            ["post_id"],
            "received_at",
        ),
    )
    return events


def store_typed_shop_events(raw_events: DataFrame, path: str) -> DataFrame:
    """Write a new table of typed shop events, partitioned by ``topic`` and UTC ``event_date``, and return it."""
    typed_df = shop.typed_events(ensure_min_partitions(raw_events)).withColumn(
        "event_date", utc_date("created_at")
    )
    typed_df.write.partitionBy("topic", "event_date").parquet(path)
    # An empty topic is written to the default partition and reads back as null.
    return (
        raw_events.sparkSession.read.schema(typed_df.schema)
        .parquet(path)
        .fillna({"topic": ""})
        .select(*typed_df.columns)
    )


def _append_new_rows(
    rows: DataFrame, path: str, keys: Sequence[str], time_column: str
) -> None:
    Table(rows.sparkSession, path, rows.schema, time_column).append_new(rows, keys)

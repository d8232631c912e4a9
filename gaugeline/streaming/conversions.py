"""Streaming job that matches clicks to purchases."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.clock import MICROSECOND
from gaugeline.operators.conversion import MATCH_TOLERANCE, compute_click_outcomes
from gaugeline.operators.shop import CLICKS, PURCHASES, filter_topics, typed_events
from gaugeline.sources.table import WriteMarker
from gaugeline.streaming.ordered import LATENESS, OrderedJob

EVENT_SCHEMA = "id bigint, topic string, user_id string, created_at timestamp"
OUTCOME_SCHEMA = "click_id bigint, user_id string, clicked_at timestamp, matches bigint, converted boolean"


class ConversionJob(OrderedJob):
    """Writes each click's outcome once, after event time has advanced far enough that no more purchases can match.

    A stream-stream join would emit every click-purchase pair for a high-volume user. Instead, each click is buffered
    in the inbox and its matching purchases are then counted. Events are evicted once no pending click can match them.
    :meth:`finish` flushes the remaining clicks when the input ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance: timedelta = MATCH_TOLERANCE,
        lateness: timedelta = LATENESS,
    ):
        emit_delay = tolerance + lateness + MICROSECOND
        super().__init__(
            spark,
            folder,
            EVENT_SCHEMA,
            ["topic", "id"],
            "created_at",
            emit_delay,
            keep=tolerance,
        )
        self._tolerance = tolerance
        self.outcomes = self.last_written = self.table(
            "outcomes", OUTCOME_SCHEMA, "clicked_at"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_topics(stream, CLICKS, PURCHASES)

    def admit(self, batch: DataFrame, mark: WriteMarker) -> None:
        self.inbox.admit(
            typed_events(batch).select("id", "topic", "user_id", "created_at"), mark
        )

    def advance(self, df: DataFrame, mark: WriteMarker) -> None:
        start, end = self.inbox.span
        candidates_df = self.inbox.table.read(
            start - self._tolerance, end + self._tolerance
        )
        self.outcomes.append(
            compute_click_outcomes(
                filter_topics(df, CLICKS),
                filter_topics(candidates_df, PURCHASES),
                self._tolerance,
            ),
            mark,
        )

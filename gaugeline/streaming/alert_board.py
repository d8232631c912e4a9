"""End-to-end alert pipeline: the telemetry consumer and the hourly dashboard panels built from its alert log."""

from __future__ import annotations

from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from gaugeline.functions.clock import HOUR, ceil_to, from_epoch_micros
from gaugeline.operators import alert_panels
from gaugeline.session import cached
from gaugeline.sources.table import WriteMarker
from gaugeline.streaming.consumers import ConsumerSettings, TopicConsumer

_ALERT_SCHEMA = "ts timestamp, ml_score double, failure_type string, severity string"
_DEVICE_SCHEMA = (
    "device_id string, alerts_last_hour bigint, listed bigint, first_place int"
)


class AlertDashboardJob(TopicConsumer):
    """A consumer that also maintains alert ``lists`` and alerted ``devices`` for each hourly tick with records.

    The panels reflect the current alert log. After each micro-batch, the hours it may have affected are recomputed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: ConsumerSettings | None = None
    ):
        super().__init__(spark, folder, settings)
        self.ticks = self.table("ticks", "tick timestamp", "tick")
        self.lists = self.table(
            "lists",
            f"tick timestamp, place int, device_id string, {_ALERT_SCHEMA}",
            "tick",
            period="day",
        )
        self.devices = self.table(
            "devices",
            f"tick timestamp, {_DEVICE_SCHEMA}, {_ALERT_SCHEMA}",
            "tick",
            period="hour",
        )

    def process(self, batch: DataFrame, mark: WriteMarker) -> None:
        pending_times = self._latest_step_start()
        with cached(
            batch.select(ceil_to("broker_ts", HOUR).alias("tick")).distinct()
        ) as ticks_df:
            self.ticks.append_new(ticks_df, ["tick"], mark)
            affected_times = [
                from_epoch_micros(start) for start, _ in self.ticks.spans_of(ticks_df)
            ]
        super().process(batch, mark)
        self._refresh(pending_times + affected_times + self._latest_step_start())

    def finish(self) -> Self:
        super().finish()
        self._refresh(self._latest_step_start())
        return self

    def _latest_step_start(self) -> list[datetime]:
        """Return the latest step's start time in a list, or an empty list if the panels already reflect that step."""
        return (
            [self.inbox.span[0]]
            if self.inbox.step > self.ticks.notes.get("shown_step", 0)
            else []
        )

    def _refresh(self, affected_times: list[datetime]) -> None:
        if not affected_times:
            return
        ticks_df = self.ticks.read(since=min(affected_times)).select(
            unix_micros("tick")
        )
        if ticks := [from_epoch_micros(tick) for (tick,) in ticks_df.collect()]:
            visible_df = alert_panels.get_visible_alerts(self.alerts.read(), ticks)
            id_columns = list(self.identity)
            with cached(
                alert_panels.rank_latest_alerts(visible_df, id_columns)
            ) as ranked_df:
                self.lists.upsert(ranked_df, ["tick", "place"])
                self.devices.upsert(
                    alert_panels.summarize_device_alerts(
                        visible_df, ranked_df, id_columns
                    ),
                    ["tick", "device_id"],
                )
        self.ticks.note(shown_step=self.inbox.step)

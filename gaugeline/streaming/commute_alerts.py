"""Streaming jobs that track travel-time alert state."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gaugeline.operators import commute
from gaugeline.operators.commute_alerts import (
    DEFAULT_RULE,
    AlertRule,
    find_open_breaches,
    with_alert_state,
)
from gaugeline.operators.history import History
from gaugeline.operators.lookup import lookup_join
from gaugeline.operators.ranking import get_latest_per_key
from gaugeline.operators.records import landed_rows
from gaugeline.session import cached, run_concurrently
from gaugeline.sources.schemas import SCHEMAS
from gaugeline.sources.table import WriteMarker
from gaugeline.streaming.ordered import LATENESS, OrderedJob

log = logging.getLogger(__name__)

COMMUTE_TOPIC = "commute_events"


class CommuteAlertJob(OrderedJob):
    """Appends each trip's alert state to ``states``. Only the latest trip per commute is kept as job state."""

    identity: Mapping[str, str] = {"id": "bigint"}
    trip_columns = "commute_id bigint, created_at timestamp, travel_minutes double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: AlertRule = DEFAULT_RULE,
        lateness: timedelta = LATENESS,
    ):
        trip_schema = ", ".join(
            [
                *(f"{name} {data_type}" for name, data_type in self.identity.items()),
                self.trip_columns,
            ]
        )
        super().__init__(
            spark, folder, trip_schema, list(self.identity), "created_at", lateness
        )
        self._rule, self._order = rule, ("step", "created_at", *self.identity)
        self.states = self.table(
            "states",
            f"{trip_schema}, alert_state string, breach_since timestamp",
            "created_at",
        )
        self.running = self.table(
            "running",
            f"{trip_schema}, step bigint, breach_since timestamp",
            key="commute_id",
        )
        self.last_written = self.running

    def admit(self, batch: DataFrame, mark: WriteMarker) -> None:
        self.inbox.admit(
            commute.parse_trips(batch).select(
                "id", "commute_id", "created_at", "travel_minutes"
            ),
            mark,
        )

    def advance(self, df: DataFrame, mark: WriteMarker) -> None:
        trips_df = self.running.read_keys(df.select("commute_id")).unionByName(
            df, allowMissingColumns=True
        )
        history = History(trips_df, ["commute_id"], self._order)
        with cached(
            with_alert_state(trips_df, history, self._rule, col("breach_since"))
        ) as states_df:
            self.states.append(states_df.where(col("step") == mark.number), mark)
            self.running.append(
                get_latest_per_key(states_df, ["commute_id"], self._order), mark
            )


class RoutedCommuteAlertJob(CommuteAlertJob):
    """End-to-end commute pipeline: ingests broker records, maps each to a commute by route and tracks alert state.

    Matched records go to ``events`` in the format the report jobs read; records with unknown routes go to
    ``unassigned``. Open breaches in the ``stored`` commute events seed the initial state. ``routes`` is a lookup table
    with ``route`` and ``commute_id`` columns; if omitted, it is derived from ``stored`` on the first run. A route
    listed with several commutes maps to the lowest ``commute_id``.
    """

    identity = {"partition_no": "int", "msg_offset": "bigint"}
    trip_columns = (
        "created_at timestamp, route string, commute_id bigint, travel_minutes double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored: DataFrame | None,
        routes: DataFrame | None = None,
        rule: AlertRule = DEFAULT_RULE,
        lateness: timedelta = LATENESS,
    ):
        super().__init__(spark, folder, rule, lateness)
        key_fields = "partition_no int, msg_offset bigint"
        self.events = self.table(
            "events", f"{SCHEMAS['commute_events']}, {key_fields}", "created_at"
        )
        self.unassigned = self.table(
            "unassigned",
            f"{key_fields}, {self.trip_columns}, payload string",
            "created_at",
        )
        self.routes = self.table("routes", "route string, commute_id bigint")
        seed_mark = WriteMarker("stored events", 0)
        if routes is not None or (stored is not None and self.routes.is_empty()):
            routes_df = commute.get_known_routes(stored) if routes is None else routes
            self.routes.replace(
                routes_df.groupBy("route")
                .agg(F.min("commute_id").alias("commute_id"))
                .dropna()
            )
        if (
            stored is not None
            and not self.inbox.step
            and not self.running.has(seed_mark)
        ):
            seed_df = find_open_breaches(commute.parse_trips(stored), rule).withColumn(
                "route", lit(None)
            )
            self.running.append(
                seed_df.withColumns(
                    {name: lit(0) for name in ("step", *self.identity)}
                ),
                seed_mark,
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(col("topic") == COMMUTE_TOPIC)

    def admit(self, batch: DataFrame, mark: WriteMarker) -> None:
        landed_df = commute.with_route(
            landed_rows(batch.distinct()).drop("topic", "is_json")
        )
        with cached(
            lookup_join(landed_df, self.routes.read(), ["route"], "left")
        ) as joined_df:
            matched_df = joined_df.dropna(subset="commute_id")
            unmatched_df = joined_df.where(col("commute_id").isNull())
            unmatched_count, *_ = run_concurrently(
                self.spark,
                unmatched_df.count,
                partial(
                    self.unassigned.append_new, unmatched_df, list(self.identity), mark
                ),
                partial(self.events.append_new, matched_df, list(self.identity), mark),
                partial(self.inbox.admit, matched_df.drop("payload"), mark),
            )
        if unmatched_count:
            log.warning(
                "%d records name no known route; they are in %s/unassigned.",
                unmatched_count,
                self.folder,
            )

    def result(self) -> DataFrame:
        """Return every record with its commute and alert state, both null if the route is unknown."""
        return self.states.read().unionByName(
            self.unassigned.read().drop("payload"), allowMissingColumns=True
        )

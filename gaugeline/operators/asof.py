"""As-of join that matches each event to the change in effect at its timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from gaugeline.functions.search import SortedValues
from gaugeline.operators.history import History, latest

MAX_SEARCHED_CHANGES = 100_000


def asof_join(
    events: DataFrame,
    event_time_col: str,
    event_id_col: str,
    changes: DataFrame,
    change_time_col: str,
    max_broadcast_rows: int = MAX_SEARCHED_CHANGES,
) -> DataFrame:
    """Join each event to the latest change at or before it. The change columns are null if there is none.

    ``changes`` must have one row per timestamp and share no column names with ``events``. With up to
    ``max_broadcast_rows`` changes, each event searches the sorted change times and the changes are broadcast,
    which avoids shuffling the events. Otherwise, both sides are unioned into one range-partitioned timeline
    and the changes are forward-filled.
    """
    if changes.count() <= max_broadcast_rows:
        change_times = SortedValues.collect(
            changes.select(unix_micros(change_time_col).alias("time"))
        )
        keyed_events = events.withColumn(
            "_since",
            timestamp_micros(change_times.greatest_up_to(unix_micros(event_time_col))),
        )
        return keyed_events.join(
            broadcast(changes), col("_since") == col(change_time_col), "left"
        ).drop("_since")

    timeline = events.withColumns(
        {"_time": col(event_time_col), "_is_event": lit(True)}
    ).unionByName(
        changes.select(
            col(change_time_col).alias("_time"),
            lit(False).alias("_is_event"),
            struct("*").alias("_change"),
        ),
        allowMissingColumns=True,
    )
    history = History(timeline, [], ["_time", "_is_event", event_id_col])
    forward_filled_df = history.running(timeline, _in_force=latest(col("_change")))
    return forward_filled_df.where("_is_event").select(*events.columns, "_in_force.*")

"""Derive signals, service episodes, uptime and alarm streaks from device messages in arrival order.

A service message marks a repair. It starts a new episode and resets the uptime and the streak.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lit,
    split,
    struct,
    when,
)

from gaugeline.functions import sensors
from gaugeline.functions.clock import seconds_between
from gaugeline.operators.history import WindowFrames, History, earliest, latest, total
from gaugeline.session import checkpointed

ALARM_THRESHOLD = 0.5
ALARM_RUN_LENGTH = 3

VELOCITY_SENSORS = ("proc_temp", "rpm", "torque", "vibration")
VELOCITIES = tuple(f"{sensor}_velocity" for sensor in VELOCITY_SENSORS)
SIGNALS = (*sensors.SENSORS, "delta_temp", "power_w", *VELOCITIES, "load_to_temp_ratio")

# The failure labels that devices are expected to send.
KNOWN_FAILURE_LABELS = ("None", "HDF", "PWF", "CLOG", "BEARING", "RESET")


def is_service() -> Column:
    """Check whether a message reports a repair. Any other event type, including null, counts as a reading."""
    return col("event_type").eqNullSafe("service")


def build_device_history(messages: DataFrame) -> History:
    """Build a message history partitioned by device and ordered by server arrival time."""
    return History(messages, ["device_id"], ["server_ts", "msg_id"])


def deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on the identifying columns plus ``columns``. Each task drops its duplicates before the shuffle."""
    return messages.select(
        "msg_id", "device_id", "server_ts", "event_type", *columns
    ).distinct()


def with_signals(readings: DataFrame, frames: WindowFrames) -> DataFrame:
    """Impute missing sensor readings with nominal values, then add the derived signals and velocities."""
    window = frames.ordered()
    imputed_columns = {
        sensor: coalesce(sensor, lit(nominal))
        for sensor, nominal in sensors.NOMINAL_READINGS.items()
    }
    return readings.withColumns(imputed_columns).withColumns(
        {
            "delta_temp": sensors.delta_temp(),
            "power_w": sensors.power_w(),
            **{
                f"{s}_velocity": coalesce(col(s) - lag(s).over(window), lit(0.0))
                for s in VELOCITY_SENSORS
            },
            "load_to_temp_ratio": sensors.load_to_temp_ratio(),
        }
    )


def compute_per_episode(
    messages: DataFrame,
    history: History,
    lookback: int,
    transform: Callable[[DataFrame, WindowFrames], DataFrame],
) -> DataFrame:
    """Apply ``transform`` over trailing windows that never cross a service. Service rows are kept, in separate frames."""

    def transform_per_episode(df: DataFrame, frames: WindowFrames) -> DataFrame:
        episode_keys = {
            "_service": is_service(),
            "_episode": count_if(is_service()).over(frames.so_far()),
        }
        return transform(
            df.withColumns(episode_keys), frames.within(*episode_keys)
        ).drop(*episode_keys)

    return history.trailing(messages, lookback, transform_per_episode)


def uptime_anchor() -> Column:
    """Return the uptime a message sets (0 for a service) and its timestamp ``since``, or null if it sets none."""
    seconds = when(is_service(), 0.0).otherwise(col("uptime_seconds"))
    return when(
        seconds.isNotNull(),
        struct(seconds.alias("seconds"), col("server_ts").alias("since")),
    )


def uptime_clock(last_anchor: Column, first_seen: Column) -> Column:
    """Return a device's uptime baseline: its last anchor, or 0 at its first message if it has none."""
    return coalesce(
        last_anchor, struct(lit(0.0).alias("seconds"), first_seen.alias("since"))
    )


def uptime_at(clock: Column, timestamp: Column) -> Column:
    """Compute the uptime at ``timestamp`` from the ``clock`` baseline. Negative elapsed time is clamped to 0."""
    return clock["seconds"] + greatest(
        seconds_between(clock["since"], timestamp), lit(0.0)
    )


def with_uptime(
    messages: DataFrame, history: History, previous_clock: Column | None = None
) -> DataFrame:
    """Add ``uptime``, measured from the last service or reported value, falling back to the first message.

    ``uptime_clock`` holds that baseline. A streaming job passes it back as ``previous_clock`` to resume.
    """
    anchor = (
        uptime_anchor()
        if previous_clock is None
        else coalesce(previous_clock, uptime_anchor())
    )
    return (
        history.running(
            messages, _setting=latest(anchor), _first_seen=earliest(col("server_ts"))
        )
        .withColumn("uptime_clock", uptime_clock(col("_setting"), col("_first_seen")))
        .withColumn("uptime", uptime_at(col("uptime_clock"), col("server_ts")))
        .drop("_setting", "_first_seen")
    )


def compute_sensor_signals(messages: DataFrame) -> DataFrame:
    """Compute the twelve signals for each reading."""
    signals_df = compute_per_episode(
        deduplicate_messages(messages, *sensors.SENSORS),
        build_device_history(messages),
        1,
        with_signals,
    )
    return signals_df.where(~is_service()).select("msg_id", "device_id", *SIGNALS)


def compute_device_uptime(messages: DataFrame) -> DataFrame:
    """Compute each reading's uptime and flag whether the device reported it."""
    uptime_df = with_uptime(
        deduplicate_messages(messages, "uptime_seconds"), build_device_history(messages)
    )
    is_reported = col("uptime_seconds").isNotNull()
    return uptime_df.where(~is_service()).select(
        "msg_id",
        "device_id",
        col("uptime").alias("uptime_seconds"),
        is_reported.alias("reported"),
    )


def streak_alarms(
    messages: DataFrame,
    threshold: float = ALARM_THRESHOLD,
    min_run: int = ALARM_RUN_LENGTH,
) -> DataFrame:
    """Compute each reading's high-score streak, raising an alarm from ``min_run`` on to suppress isolated spikes."""
    is_high_score = ~is_service() & (col("ml_score") >= threshold)
    streaks_df = build_device_history(messages).run_length(
        deduplicate_messages(messages, "ml_score"), "streak", is_high_score
    )
    alarm_flag = (col("streak") >= min_run).cast("int")
    return streaks_df.where(~is_service()).select(
        "msg_id", "device_id", "streak", alarm_flag.alias("alarm")
    )


def service_episodes(messages: DataFrame) -> DataFrame:
    """Summarise each episode of readings between repairs, including the repair that ended it."""
    service_flag = is_service().cast("int")
    reading_time = when(~is_service(), col("server_ts"))
    return (
        build_device_history(messages)
        .running(
            deduplicate_messages(messages, "failure_type", "resolved_failure"),
            services=total(service_flag),
        )
        .groupBy("device_id", (col("services") - service_flag).alias("episode_no"))
        .agg(
            count(reading_time).alias("readings"),
            F.min(reading_time).alias("started_at"),
            F.max(reading_time).alias("ended_at"),
            F.min(when(sensors.is_failure("failure_type"), reading_time)).alias(
                "first_failure_at"
            ),
            F.max(when(is_service(), col("server_ts"))).alias("serviced_at"),
            F.max(when(is_service(), col("resolved_failure"))).alias(
                "resolved_failure"
            ),
        )
        .where(col("readings") > 0)
    )


def session_episodes(messages: DataFrame) -> DataFrame:
    """Summarise each session's readings, including the first service or new session after its start.

    Readings without a session ID are grouped into episodes delimited by the device's services.
    """
    sort_key = struct("server_ts", "msg_id")
    is_repair_row = col("repair").isNotNull()
    deduplicated_df = deduplicate_messages(messages, "session_id", "failure_type")
    service_counts_df = build_device_history(messages).running(
        deduplicated_df, services=total(is_service().cast("int"))
    )
    service_interval = when(is_service() | col("session_id").isNull(), col("services"))
    # Aggregate to one row per episode, ordered by its first reading, and one row per service.
    events = service_counts_df.groupBy(
        "device_id",
        "session_id",
        is_service().alias("is_service"),
        service_interval.alias("stretch"),
    ).agg(
        F.min(sort_key).alias("first"),
        count("*").alias("readings"),
        F.max("server_ts").alias("ended_at"),
        F.min(when(sensors.is_failure("failure_type"), col("server_ts"))).alias(
            "first_failure_at"
        ),
    )
    events = checkpointed(events.select("*", "first.*"))
    episode_start_flag = (~col("is_service")).cast("int")
    summary = struct(
        "session_id",
        "readings",
        col("server_ts").alias("started_at"),
        "ended_at",
        "first_failure_at",
    )
    repair_type = when(col("is_service"), "service").otherwise("new_session")
    # Every event is a candidate repair for the most recent episode that started before it.
    repair_and_summary_rows = array(
        struct(
            (col("begun") - episode_start_flag - 1).alias("episode_no"),
            sort_key.withField("kind", repair_type).alias("repair"),
        ),
        struct(
            when(episode_start_flag == 1, col("begun") - 1).alias("episode_no"),
            lit(None).alias("repair"),
        ),
    )
    return (
        build_device_history(events)
        .running(events, begun=total(episode_start_flag))
        .select("device_id", summary.alias("summary"), inline(repair_and_summary_rows))
        .where(col("episode_no") >= 0)
        .groupBy("device_id", "episode_no")
        .agg(
            F.max(when(~is_repair_row, col("summary"))).alias("summary"),
            F.min("repair").alias("repair"),
        )
        .select(
            "device_id", "episode_no", "summary.*", "repair.kind", "repair.server_ts"
        )
        .withColumnsRenamed({"kind": "repaired_by", "server_ts": "repaired_at"})
    )


def find_unknown_failure_labels(messages: DataFrame) -> DataFrame:
    """Find labels missing from ``KNOWN_FAILURE_LABELS``, with message and device counts and first and last seen times."""
    unknown_labels = array_except(
        split("failure_type", ","), lit(list(KNOWN_FAILURE_LABELS))
    )
    return (
        messages.select(
            "msg_id",
            "device_id",
            "server_ts",
            explode(unknown_labels).alias("failure_label"),
        )
        .distinct()
        .groupBy("failure_label")
        .agg(
            count("*").alias("messages"),
            count_distinct("device_id").alias("devices"),
            F.min("server_ts").alias("first_seen"),
            F.max("server_ts").alias("last_seen"),
        )
    )

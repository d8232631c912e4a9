"""CLI commands for streaming jobs."""

from __future__ import annotations

import signal
import threading
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gaugeline.cli.options import (
    AS_OF_OPTION,
    OUTPUT_OPTION,
    ALERT_RULE_OPTIONS,
    Commands,
    Option,
    option,
    retention,
    seconds,
)
from gaugeline.operators import records, shop
from gaugeline.operators.commute_alerts import AlertRule
from gaugeline.operators.telemetry import ALARM_RUN_LENGTH
from gaugeline.sources import broker
from gaugeline.sources.csv_sets import read_csv
from gaugeline.sources.inputs import conform_to_schema, read_paths, stream_path
from gaugeline.streaming import aggregates, consumers, topics
from gaugeline.streaming.alert_board import AlertDashboardJob
from gaugeline.streaming.commute_alerts import (
    COMMUTE_TOPIC,
    CommuteAlertJob,
    RoutedCommuteAlertJob,
)
from gaugeline.streaming.conversions import ConversionJob
from gaugeline.streaming.job import StreamJob
from gaugeline.streaming.ordered import LATENESS
from gaugeline.streaming.silences import DeviceOfflineJob

commands = Commands()

KAFKA_PREFIX = "kafka://"
BROKER_RECORDS_INPUT = "topic_messages"
CONSUMERS = {
    BROKER_RECORDS_INPUT: consumers.TopicConsumer,
    "hvac_telemetry": consumers.MessageConsumer,
    "telemetry_posts": consumers.PostConsumer,
}
LIVE_AGGREGATES = {
    "shop-kpis": (aggregates.ShopKpiJob, "shop_events"),
    "active-users": (aggregates.ActiveUsersJob, "shop_events"),
    "congestion": (aggregates.CongestionJob, "traffic_events"),
    "device-states": (aggregates.DeviceStateJob, "hvac_telemetry"),
}
TOPICS_BY_TABLE = {
    "shop_events": shop.TOPICS,
    "traffic_events": ["traffic_events"],
    "commute_events": ["commute_events"],
}

ORDERING_OPTIONS = (
    option(
        "--lateness",
        "seconds to wait for rows that come out of order",
        type=seconds,
        default=LATENESS,
    ),
    option(
        "--finish",
        "the input is complete: also process the rows that are still waiting",
        action="store_true",
    ),
)


def _stream_options(start: str = topics.EARLIEST) -> tuple[Option, ...]:
    return (
        option(
            "--source",
            f"a Parquet folder or file, or {KAFKA_PREFIX}HOST:PORT",
            required=True,
        ),
        option(
            "--records",
            "the Parquet source holds broker records, not landed events",
            action="store_true",
        ),
        OUTPUT_OPTION,
        option(
            "--start",
            "where to start in Kafka",
            choices=[topics.EARLIEST, topics.LATEST],
            default=start,
        ),
        option(
            "--interval",
            "keep running, with a micro-batch every so often, such as '30 seconds'",
        ),
        option(
            "--batch-size",
            "the most files, or Kafka records, to read in one micro-batch",
            type=int,
        ),
    )


@commands.add(
    "land",
    *_stream_options(),
    option("--topics", "the topics to land", nargs="+", default=records.EVENT_TOPICS),
)
def _land(spark: SparkSession, args: Namespace) -> None:
    """Ingest each event topic into its own landing table."""
    _run(
        topics.TopicLandingJob(spark, args.output, args.topics),
        _read_broker_records(spark, args, args.topics),
        args,
    )


@commands.add("quarantine", *_stream_options())
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split broker records into valid records and quarantined poison messages."""
    _run(
        topics.QuarantineJob(spark, args.output),
        _read_broker_records(spark, args, list(topics.START_MODES)),
        args,
    )


@commands.add("subscribe", *_stream_options(), AS_OF_OPTION)
def _subscribe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Consume event topics from the earliest offset and device topics from a timestamp, and show the offsets."""
    job = topics.SubscriptionJob(spark, args.output, args.as_of)
    _run(job, _read_broker_records(spark, args, list(topics.START_MODES)), args)
    return job.report()


@commands.add(
    "consume",
    option("kind", "what the source holds", choices=list(CONSUMERS)),
    *_stream_options(start=topics.LATEST),
    *ORDERING_OPTIONS,
    option(
        "--model",
        "a saved pre-failure model; without one the devices' own scores are used",
    ),
    option(
        "--threshold",
        "the score from which a reading is high; by default the model's",
        type=float,
    ),
    option(
        "--min-run",
        "high readings in a row that make an alarm",
        type=int,
        default=ALARM_RUN_LENGTH,
    ),
    option(
        "--confirmed-only",
        "log alarms only, not every high reading",
        action="store_true",
    ),
    option(
        "--board",
        "with topic_messages, also keep the hourly alert panels",
        action="store_true",
    ),
    retention("--retention-hours"),
)
def _consume(spark: SparkSession, args: Namespace) -> None:
    """Score device telemetry and write metrics, alerts and device status."""
    if args.board and args.kind != BROKER_RECORDS_INPUT:
        raise SystemExit(f"The alert panels are kept from {BROKER_RECORDS_INPUT} only.")
    stream = (
        _read_broker_records(spark, args, [records.TELEMETRY_TOPIC])
        if args.kind == BROKER_RECORDS_INPUT
        else _read_input_stream(spark, args, args.kind)
    )
    settings = consumers.ConsumerSettings(
        args.model,
        args.threshold,
        args.min_run,
        args.confirmed_only,
        args.retention_hours,
        args.lateness,
    )
    _run(
        (AlertDashboardJob if args.board else CONSUMERS[args.kind])(
            spark, args.output, settings
        ),
        stream,
        args,
    )


@commands.add(
    "aggregate",
    option("kind", "the figures to keep", choices=list(LIVE_AGGREGATES)),
    *_stream_options(),
    option(
        "--close-after",
        "seconds after which a shop window takes no late rows; by default never",
        type=seconds,
    ),
)
def _aggregate(spark: SparkSession, args: Namespace) -> None:
    """Maintain streaming aggregates with one current row per window or device."""
    job_class, input_name = LIVE_AGGREGATES[args.kind]
    lateness_kwargs = (
        {"lateness": args.close_after}
        if issubclass(job_class, aggregates.ShopWindowJob)
        else {}
    )
    stream = _read_input_stream(spark, args, input_name)
    _run(job_class(spark, args.output, **lateness_kwargs), stream, args)


@commands.add("match-conversions", *_stream_options(), *ORDERING_OPTIONS)
def _match_conversions(spark: SparkSession, args: Namespace) -> None:
    """Match streaming clicks to purchases by the same user."""
    _run(
        ConversionJob(spark, args.output, lateness=args.lateness),
        _read_input_stream(spark, args, "shop_events"),
        args,
    )


@commands.add(
    "watch-commutes", *_stream_options(), *ORDERING_OPTIONS, *ALERT_RULE_OPTIONS
)
def _watch_commutes(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the travel-time alert rule on streaming commute events."""
    job = CommuteAlertJob(
        spark, args.output, AlertRule(args.threshold, args.hold), args.lateness
    )
    _run(job, _read_input_stream(spark, args, "commute_events"), args)


@commands.add(
    "route-commutes",
    *_stream_options(),
    *ORDERING_OPTIONS,
    *ALERT_RULE_OPTIONS,
    option(
        "--stored",
        "earlier commute events, whose routes and open breaches carry on",
        nargs="+",
    ),
    option(
        "--routes",
        "a CSV file of route and commute_id, in place of the routes of the earlier events",
    ),
)
def _route_commutes(spark: SparkSession, args: Namespace) -> None:
    """Ingest travel times, map each route to its commute and track alert state per commute."""
    historical_events = (
        read_paths(spark, args.stored, "commute_events") if args.stored else None
    )
    routes = (
        read_csv(spark, args.routes, "route string, commute_id bigint")
        if args.routes
        else None
    )
    job = RoutedCommuteAlertJob(
        spark,
        args.output,
        historical_events,
        routes,
        AlertRule(args.threshold, args.hold),
        args.lateness,
    )
    _run(job, _read_broker_records(spark, args, [COMMUTE_TOPIC]), args)


@commands.add("watch-silences", *_stream_options(), AS_OF_OPTION)
def _watch_silences(spark: SparkSession, args: Namespace) -> DataFrame:
    """Record when devices go offline and recover, and show those that are still offline."""
    job = DeviceOfflineJob(spark, args.output)
    _run(job, _read_input_stream(spark, args, "hvac_telemetry"), args)
    return job.silences(args.as_of).where(col("back_at").isNull())


def _read_broker_records(
    spark: SparkSession, args: Namespace, topic_names: Sequence[str]
) -> DataFrame:
    if args.source.startswith(KAFKA_PREFIX):
        return broker.stream_topics(
            spark,
            args.source.removeprefix(KAFKA_PREFIX),
            topic_names,
            args.start,
            args.batch_size,
        )
    return stream_path(spark, args.source, BROKER_RECORDS_INPUT, args.batch_size)


def _read_input_stream(
    spark: SparkSession, args: Namespace, input_name: str
) -> DataFrame:
    """Stream the source with an input table's schema, converting each broker record to a landed row only once."""
    if not (args.records or args.source.startswith(KAFKA_PREFIX)):
        return stream_path(spark, args.source, input_name, args.batch_size)
    if input_name not in TOPICS_BY_TABLE:
        raise SystemExit(f"This job reads {input_name}, not broker records.")
    stream = _read_broker_records(spark, args, TOPICS_BY_TABLE[input_name]).where(
        col("topic").isin(*TOPICS_BY_TABLE[input_name])
    )
    if args.records:
        stream = broker.deduplicate_records(stream)
    return conform_to_schema(records.landed_rows(stream), input_name)


def _run(job: StreamJob, stream: DataFrame, args: Namespace) -> None:
    _await_termination(job, job.start(stream, args.interval))
    if getattr(args, "finish", False):
        job.finish()


def _await_termination(job: StreamJob, query: StreamingQuery) -> None:
    """Block until the query terminates. SIGINT or SIGTERM stops it, and the next run resumes where it left off."""
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(1):
            if stop_requested.is_set():
                job.stop(query)
                raise SystemExit(0)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)

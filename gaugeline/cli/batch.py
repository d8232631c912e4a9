"""CLI commands for queries, batch jobs and table maintenance."""

from __future__ import annotations

import inspect
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugeline.cli.options import (
    AS_OF_OPTION,
    INPUT_OPTION,
    OUTPUT_OPTION,
    ALERT_RULE_OPTIONS,
    TABLE_OPTION,
    Commands,
    hours,
    moment,
    option,
    retention,
)
from gaugeline.jobs import agents, commute_jobs, ingest, maintenance
from gaugeline.operators import commute, pricing, shop
from gaugeline.operators.commute_alerts import AlertRule
from gaugeline.operators.narration import LanguageModel
from gaugeline.plans.catalog import discover_queries
from gaugeline.sources import broker
from gaugeline.sources.inputs import read_paths, redirected
from gaugeline.sources.table import Table

commands = Commands()

QUERY_PARAMETERS = ("as_of", "span", "alert_log", "devices", "model")
TICK_OPTIONS = (
    option(
        "--first",
        "the first tick; by default the agent's latest, or else the events' first",
        type=moment,
    ),
    option(
        "--last",
        "the last tick; by default the latest that has passed",
        type=moment,
        default="now",
    ),
)


@commands.add(
    "query",
    option(
        "name",
        "one of the queries below",
        choices=sorted(discover_queries()),
        metavar="name",
    ),
    option("--data", "the folder that holds the input tables", default="."),
    option(
        "--read",
        "NAME PATH [PATH ...]: read an input from other paths",
        nargs="+",
        action="append",
        default=[],
    ),
    option(
        "--as-of", "the moment to look from, for queries that have one", type=moment
    ),
    option(
        "--hours",
        "how far to look back, for panels that have a range",
        type=hours,
        dest="span",
    ),
    option(
        "--alert-log",
        "a consumer's alerts table, for panels that would otherwise derive alerts from readings",
    ),
    option(
        "--devices", "the devices to show, for panels that have a picker", nargs="+"
    ),
    option(
        "--model",
        "a saved pre-failure model, for queries that would otherwise train one",
    ),
    option("--output", "write the result as Parquet instead of showing its first rows"),
    epilog="\n".join(
        f"{name:32}{query.__doc__}" for name, query in discover_queries().items()
    ),
)
def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a predefined query."""
    query = discover_queries()[args.name]
    query_kwargs = {
        name: getattr(args, name) for name in QUERY_PARAMETERS if getattr(args, name)
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unsupported))}.")
    with redirected(spark, {name: paths for name, *paths in args.read}):
        result = query(spark, args.data, **query_kwargs)
    return result.write.parquet(args.output) if args.output else result


@commands.add("show", TABLE_OPTION)
def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the first rows of a job's output table."""
    return Table(spark, args.table).read()


@commands.add(
    "ingest-roads",
    option("api", "the road service", choices=list(ingest.ROAD_FEEDS)),
    INPUT_OPTION,
    OUTPUT_OPTION,
)
def _ingest_roads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert raw road API responses to event messages."""
    return ingest.ingest_road_responses(
        read_paths(spark, args.input, "road_responses"), args.api, args.output
    )


@commands.add("gateway", INPUT_OPTION, OUTPUT_OPTION)
def _gateway(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate device posts and convert the accepted ones to messages."""
    return ingest.ingest_device_posts(
        read_paths(spark, args.input, "telemetry_posts"), args.output
    )


@commands.add(
    "publish",
    TABLE_OPTION,
    option("--servers", "Kafka's bootstrap servers", required=True),
    option("--since", "leave out messages from before this time", type=moment),
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of messages to Kafka."""
    broker.publish(Table(spark, args.table).read(args.since), args.servers)


@commands.add("type-shop-events", INPUT_OPTION, OUTPUT_OPTION)
def _type_shop_events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write landed shop events as a typed table."""
    return ingest.store_typed_shop_events(
        read_paths(spark, args.input, "shop_events"), args.output
    )


@commands.add("price-agent", INPUT_OPTION, TABLE_OPTION, *TICK_OPTIONS)
def _price_agent(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute and log the price factor for one tick or a range of ticks."""
    decisions = agents.decisions_table(spark, args.table)
    first_tick = args.first or agents.get_last_logged_tick(
        decisions, pricing.TREND_AGENT
    )
    return agents.run_price_agent(
        _read_shop_events(spark, args), decisions, first_tick, args.last
    )


@commands.add("policy-agent", INPUT_OPTION, TABLE_OPTION, *TICK_OPTIONS)
def _policy_agent(spark: SparkSession, args: Namespace) -> DataFrame:
    """Log pricing recommendations for one hour or a range of hours."""
    decisions = agents.decisions_table(spark, args.table)
    model = LanguageModel.configured(spark)
    first_tick = args.first or agents.get_last_logged_tick(
        decisions, pricing.POLICY_AGENT
    )
    return agents.run_policy_agent(
        _read_shop_events(spark, args), decisions, first_tick, args.last, model
    )


@commands.add("daily-reports", INPUT_OPTION, TABLE_OPTION, AS_OF_OPTION)
def _daily_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write next-day commute reports and show the latest reports."""
    reports = commute_jobs.reports_table(spark, args.table)
    commute_jobs.run_daily_reports(_read_trips(spark, args), reports, [args.as_of])
    return commute_jobs.get_latest_reports(reports)


@commands.add(
    "weekly-reports",
    INPUT_OPTION,
    TABLE_OPTION,
    option(
        "--run-date",
        "report on the week before this date; by default on all weeks",
        type=date.fromisoformat,
    ),
)
def _weekly_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write weekly commute reports and show the latest reports."""
    reports = commute_jobs.reports_table(spark, args.table)
    commute_jobs.run_weekly_reports(_read_trips(spark, args), reports, args.run_date)
    return commute_jobs.get_latest_reports(reports)


@commands.add(
    "day-reviews",
    INPUT_OPTION,
    TABLE_OPTION,
    option(
        "--run-date",
        "review the day before this date; by default all days",
        type=date.fromisoformat,
    ),
)
def _day_reviews(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a review of a past day for each commute and show its metrics."""
    reports = commute_jobs.reports_table(spark, args.table)
    return commute_jobs.run_day_reviews(
        _read_trips(spark, args), reports, args.run_date
    )


@commands.add("prose-reports", INPUT_OPTION, TABLE_OPTION, AS_OF_OPTION)
def _prose_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write next-day recommendations and last week's summary, and show the latest reports."""
    reports = commute_jobs.reports_table(spark, args.table)
    commute_jobs.run_prose_reports(
        _read_trips(spark, args), reports, args.as_of, LanguageModel.configured(spark)
    )
    return commute_jobs.get_latest_reports(reports)


@commands.add(
    "commute-alerts", INPUT_OPTION, TABLE_OPTION, AS_OF_OPTION, *ALERT_RULE_OPTIONS
)
def _commute_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay the travel-time alert rule and record its notifications."""
    notifications = commute_jobs.notifications_table(spark, args.table)
    rule = AlertRule(args.threshold, args.hold)
    return commute_jobs.notify_breaches(
        _read_trips(spark, args), notifications, args.as_of, rule
    )


@commands.add("upsert-status", INPUT_OPTION, TABLE_OPTION)
def _upsert_status(spark: SparkSession, args: Namespace) -> None:
    """Upsert device messages into the status table."""
    status_table = maintenance.status_table(spark, args.table)
    maintenance.upgrade_status(status_table)
    maintenance.upsert_status(
        status_table, read_paths(spark, args.input, "hvac_telemetry")
    )


@commands.add("upgrade-metrics", TABLE_OPTION)
def _upgrade_metrics(spark: SparkSession, args: Namespace) -> None:
    """Migrate an older metrics table to the current schema by adding missing columns."""
    print(
        "Added:",
        ", ".join(maintenance.upgrade_metrics(Table(spark, args.table))) or "nothing",
    )


@commands.add("retention", TABLE_OPTION, AS_OF_OPTION, retention("--hours"))
def _retention(spark: SparkSession, args: Namespace) -> None:
    """Delete expired readings from a table and print its unreferenced directories."""
    table = Table(spark, args.table)
    maintenance.apply_retention(table, args.as_of, args.hours)
    print(*table.unused_folders(), sep="\n")


@commands.add(
    "compact", TABLE_OPTION, option("--since", "leave older folders alone", type=moment)
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files and print its unreferenced directories."""
    table = Table(spark, args.table)
    table.compact(args.since)
    print(*table.unused_folders(), sep="\n")


@commands.add("unused-folders", TABLE_OPTION)
def _unused_folders(spark: SparkSession, args: Namespace) -> None:
    """Print a table's unreferenced directories for storage-side cleanup."""
    print(*Table(spark, args.table).unused_folders(), sep="\n")


def _read_shop_events(spark: SparkSession, args: Namespace) -> DataFrame:
    return shop.typed_events(read_paths(spark, args.input, "shop_events"))


def _read_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    return commute.parse_trips(read_paths(spark, args.input, "commute_events"))

"""Command registration helpers and shared CLI options."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gaugeline.jobs.maintenance import RETENTION_HOURS
from gaugeline.operators.commute_alerts import DEFAULT_RULE

Handler = Callable[[SparkSession, Namespace], DataFrame | None]
Option = tuple[str, dict]


class Command(NamedTuple):
    """A subcommand's handler, options and help epilog. The handler's docstring is used as the help text."""

    handler: Handler
    options: tuple[Option, ...]
    epilog: str


class Commands(dict[str, Command]):
    """Registry of a module's commands, keyed by name."""

    def add(
        self, name: str, *options: Option, epilog: str = ""
    ) -> Callable[[Handler], Handler]:
        """Return a decorator that registers a function as a command handler."""

        def register(handler: Handler) -> Handler:
            self[name] = Command(handler, options, epilog)
            return handler

        return register


def option(flag: str, text: str, **kwargs: object) -> Option:
    """Define a CLI argument from its flag, help text and any other ``add_argument`` keyword arguments."""
    return flag, {"help": text, **kwargs}


def moment(text: str) -> datetime:
    """Parse 'now' or an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def seconds(text: str) -> timedelta:
    """Parse a duration in seconds."""
    return timedelta(seconds=float(text))


def hours(text: str) -> timedelta:
    """Parse a duration in hours."""
    return timedelta(hours=float(text))


def retention(flag: str) -> Option:
    """Define the option for the retention period of readings, in hours."""
    return option(
        flag, "how long readings are kept", type=float, default=RETENTION_HOURS
    )


INPUT_OPTION = option(
    "--input",
    "Parquet paths, or tables that other jobs wrote",
    nargs="+",
    required=True,
)
OUTPUT_OPTION = option("--output", "the folder to write to", required=True)
TABLE_OPTION = option("--table", "the table's folder", required=True)
AS_OF_OPTION = option(
    "--as-of",
    "an ISO 8601 time, in UTC unless it says otherwise",
    type=moment,
    default="now",
)
ALERT_RULE_OPTIONS = (
    option(
        "--threshold",
        "travel minutes above which a breach starts",
        type=float,
        default=DEFAULT_RULE.threshold,
    ),
    option(
        "--hold",
        "seconds that a breach must last to fire",
        type=seconds,
        default=DEFAULT_RULE.hold,
    ),
)

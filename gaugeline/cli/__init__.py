"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Mapping, Sequence

from gaugeline.cli import batch, models, streams
from gaugeline.cli.options import Command
from gaugeline.session import build_session

COMMANDS = {**batch.commands, **streams.commands, **models.commands}


def main(argv: Sequence[str] | None = None) -> None:
    run_command("gaugeline", __doc__, COMMANDS, argv)


def run_command(
    program: str,
    description: str,
    commands: Mapping[str, Command],
    argv: Sequence[str] | None,
) -> None:
    """Parse the arguments, run the selected command and show the first rows of its result, if any."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in commands.items():
        help_kwargs = {
            "help": command.handler.__doc__,
            "description": command.handler.__doc__,
            "epilog": command.epilog,
        }
        subparser = subparsers.add_parser(
            name, formatter_class=argparse.RawDescriptionHelpFormatter, **help_kwargs
        )
        for flag, option_kwargs in command.options:
            subparser.add_argument(flag, **option_kwargs)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugeline").setLevel(logging.INFO)
    try:
        result = commands[args.command].handler(
            build_session(f"{program} {args.command}"), args
        )
    except (FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"{error}\n")
    if result is not None:
        result.show(truncate=False)

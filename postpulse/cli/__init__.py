"""The ``postpulse`` command: one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from postpulse.cli import batch, inspection, streams
from postpulse.cli.context import Command, Context, UsageError, build_common_parser
from postpulse.session import open_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="postpulse", description="Measure how much a set of topics is discussed."
    )
    commands = parser.add_subparsers(title="commands", required=True, metavar="COMMAND")
    shared = build_common_parser()

    def add(run: Command) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(
            name, parents=[shared], help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    for group in (streams, batch, inspection):
        group.add_commands(add)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    parser = build_parser()
    options = parser.parse_args(arguments)
    try:
        return options.run(Context(open_session(), options)) or 0
    except UsageError as error:
        parser.error(str(error))

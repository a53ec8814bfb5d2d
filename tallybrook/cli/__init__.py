"""Command-line interface: ``python -m tallybrook <command> ...``."""

import argparse
import inspect
from collections.abc import Sequence

from tallybrook.cli.arguments import UsageError, key_and_value
from tallybrook.cli.commands import COMMANDS
from tallybrook.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in :data:`COMMANDS`."""
    parser = argparse.ArgumentParser(
        prog="tallybrook",
        description="Reports and models over CSV drops and message feeds.",
    )
    parser.add_argument("--master", help="Spark master URL; by default the launcher's")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=key_and_value,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, (handler, arguments) in COMMANDS.items():
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for add_argument in arguments:
            add_argument(subparser)
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    parser = build_parser()
    options = parser.parse_args(argv)
    try:
        options.run(build_session(options.master, dict(options.conf)), options)
    except UsageError as error:
        parser.error(str(error))

"""Parse command-line arguments and run the selected job to completion."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql.streaming import StreamingQuery

import tillstream
from tillstream.cli.commands import COMMANDS
from tillstream.cli.options import Call, spark_settings
from tillstream.session import build_session
from tillstream.storage import Location
from tillstream.streaming.supervisor import Supervisor


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstream", description=tillstream.__doc__)
    spark_settings(parser)
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, (handler, option_groups) in COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for add_options in option_groups:
            add_options(subparser)
        subparser.set_defaults(function=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    context = Call(build_session(f"tillstream {args.command}", dict(args.conf)), args)
    result = args.function(context)
    if isinstance(result, StreamingQuery):
        result = [result]
    if isinstance(result, list):
        _await_and_report(context, result)
        return 0
    return result or 0


def _await_and_report(context: Call, queries: list[StreamingQuery]) -> None:
    """Block until the queries drain, one terminates or a stop is requested, then print each status as JSON."""
    stop_file = (
        Location(context.spark, context.args.stop_file)
        if context.args.stop_file
        else None
    )
    supervisor = Supervisor(*queries, stop_file=stop_file)
    try:
        with supervisor.stopping_on_signals(), supervisor:
            supervisor.wait(for_all=context.args.drain)
    finally:
        for status in supervisor.statuses():
            print(json.dumps(asdict(status)))

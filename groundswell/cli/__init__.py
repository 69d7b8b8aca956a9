"""Command-line interface. Each command is a function whose parameters define its arguments and options."""

import argparse
import inspect
import logging
import signal
import typing
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException

from groundswell.cli import batch, streams
from groundswell.session import build_session

COMMANDS = (*batch.COMMANDS, *streams.COMMANDS)

_INPUT_ERRORS = (
    ValueError,
    FileNotFoundError,
    IsADirectoryError,
    AnalysisException,
    SparkRuntimeException,
)

_OPTION_HELP = {
    "as_of": "the clock, in epoch seconds; by default the counters' last update",
    "csv": "the source is CSV files with headers, not a Parquet table",
    "every": "keep running and look for input every so many seconds; by default stop when none waits",
    "format": "the Spark data source that holds the messages, such as json or kafka",
    "gap_seconds": "the longest silence within a session",
    "json": "the source is JSON envelope files, not a Parquet table",
    "key": "the column that names what may trend",
    "lateness_seconds": "close a window this long after its end; negative never closes any",
    "limit": "send only this many comments, as one batch",
    "max_bytes": "take about this many bytes of files per batch",
    "max_files": "take at most this many files per batch",
    "min_support": "score only keys with at least this many events in their history",
    "now": "use the real clock",
    "options": "the options of that data source, as a JSON object",
    "order_by": "the column that orders the rows",
    "output": "write the whole result here as Parquet instead of showing its first rows",
    "ratio": "the share of rows that is history",
    "refresh_seconds": "replace the snapshot every so many seconds",
    "run_seconds": "stop after this long; by default never",
    "sent_at": "the column with each comment's send time; by default the real clock",
    "since": "the first UTC day to use, like 2024-05-20",
    "slide_seconds": "let windows overlap, with a new one every so many seconds",
    "threshold": "the multiple of the usual rate at which a key trends",
    "time": "the column with each event's time",
    "uploads_table": "the source is a Parquet table with one uploaded file per row",
    "versioned": "write a table that can be replaced under running streams",
    "window_seconds": "the length of a window",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    master = arguments.pop("master")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("groundswell").setLevel(logging.INFO)
    spark = build_session(f"groundswell {command.__name__}", master)
    # Restore the default handler: PySpark's calls the JVM over the connection that was just interrupted.
    signal.signal(signal.SIGINT, signal.default_int_handler)
    try:
        command(spark, **arguments)
    except _INPUT_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {str(error).splitlines()[0]}\n")
    except KeyboardInterrupt:
        parser.exit(130, f"{parser.prog}: stopped\n")


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand for each entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="groundswell", description="Find surges in comment activity."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit has not set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        _add_arguments(subparser, command)
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
            continue
        flag = f"--{parameter.name.replace('_', '-')}"
        help_text = _OPTION_HELP[parameter.name]
        arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        if arg_type is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        else:
            help_text += "" if parameter.default is None else " (default: %(default)s)"
            parser.add_argument(
                flag, type=arg_type, default=parameter.default, help=help_text
            )

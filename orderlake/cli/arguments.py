"""Argument definitions and parsing for the CLI commands."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from orderlake.cli import commands
from orderlake.operators.checks import FRESHNESS_LIMIT
from orderlake.operators.gates import MAX_REJECT_RATE
from orderlake.plans.compaction import SMALL_FILE_BYTES
from orderlake.plans.nightly import Stage
from orderlake.queries.index import discover_queries

DESCRIPTION = "Turn daily order files into tested sales tables."


def day_range(text: str) -> list[date]:
    """Parse a single date or an inclusive ``FIRST..LAST`` range into a list of dates."""
    first, _, last = text.partition("..")
    start = date.fromisoformat(first)
    end = date.fromisoformat(last or first)
    if end < start:
        raise ValueError(text)
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def setting(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a key-value pair."""
    key, value = text.split("=", 1)
    return key, value


# Maps each command to the arguments it accepts.
COMMANDS = {
    commands.nightly: (
        "root",
        "days",
        "--multiline",
        "--threshold",
        "--on-drift",
        "--strict",
        "--run-id",
        "--stop-after",
    ),
    commands.arrivals: ("root", "days"),
    commands.clean: ("root", "days", "--multiline", "--threshold"),
    commands.ingest: ("root", "--multiline", "--threshold", "--interval", "--output"),
    commands.reclean: ("root", "days", "--multiline", "--threshold"),
    commands.verify: ("root", "days"),
    commands.repair: ("root", "days", "--to"),
    commands.load: ("root", "days", "--on-drift"),
    commands.publish: ("root", "days"),
    commands.upsert: ("root", "days"),
    commands.load_database: ("root", "days", "--table", "--on-drift", "--by-batch"),
    commands.compact: ("root", "--small-mib"),
    commands.refresh: ("root", "dataset", "--table"),
    commands.models: ("root", "--strict", "--output"),
    commands.test: ("root",),
    commands.freshness: ("root", "--warn-after-hours"),
    commands.revenue: ("root", "--multiline", "--output"),
    commands.export_tills: ("dataset", "--to"),
    commands.stream: ("job", "dataset", "--to", "--interval"),
    commands.query: ("name", "data_dir", "--output"),
}

ARGUMENTS = {
    "root": {
        "help": "the folder or URI that holds landing/, clean/, warehouse/ and so on"
    },
    "days": {
        "nargs": "+",
        "type": day_range,
        "help": "YYYY-MM-DD, or a range FIRST..LAST",
    },
    "dataset": {"help": "a Parquet file or folder"},
    "job": {"choices": commands.STREAMING_JOBS},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "one of the queries below",
    },
    "data_dir": {"help": "the folder that holds each table as <name>.parquet"},
    "--multiline": {
        "action": "store_true",
        "help": "quoted cells may hold line breaks",
    },
    "--threshold": {
        "type": float,
        "default": MAX_REJECT_RATE,
        "help": "the share of a day's rows that may be rejected (default: %(default)s)",
    },
    "--on-drift": {
        "choices": ("recreate", "fail"),
        "default": "recreate",
        "help": "what to do if the sales table has other columns (default: %(default)s)",
    },
    "--strict": {
        "action": "store_true",
        "help": "refuse unreadable times and unusable prices",
    },
    "--run-id": {"help": "names the run; the id of an unfinished run resumes it"},
    "--stop-after": {
        "type": Stage,
        "choices": list(Stage),
        "help": "the last stage to run",
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--table": {
        "default": "sales",
        "help": "the table to write (default: %(default)s)",
    },
    "--by-batch": {
        "action": "store_true",
        "help": "also store each line's order date and batch, which makes a reload exact",
    },
    "--small-mib": {
        "type": int,
        "default": SMALL_FILE_BYTES >> 20,
        "help": "the size below which a file is small (default: %(default)s)",
    },
    "--to": {"required": True, "help": "the folder to write"},
    "--warn-after-hours": {
        "type": float,
        "default": FRESHNESS_LIMIT / timedelta(hours=1),
        "help": "the age above which to warn (default: %(default)s)",
    },
    "--output": {
        "help": "a new folder for the whole result as Parquet, instead of printing it"
    },
}


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse ``argv`` and set ``run`` to the selected command's handler."""
    parser = argparse.ArgumentParser(prog="orderlake", description=DESCRIPTION)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
            epilog=_format_query_list() if handler is commands.query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
        subparser.add_argument(
            "--conf",
            type=setting,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
        subparser.set_defaults(run=handler, multiline=False)
    return parser.parse_args(argv)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {_docstring_summary(fn)}"
        for name, fn in discover_queries().items()
    )

"""Command-line interface. Each function in :mod:`railwait.commands` is a subcommand.

Positional parameters become positional arguments and keyword-only parameters become options. The
CLI prints the command's result, or awaits termination if it is a streaming query.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict, is_dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railwait.catalog import (
    discover_queries,
    get_public_functions,
    get_docstring_summary,
)
from railwait.commands import pipeline, reports, streams, upkeep
from railwait.errors import JobFailed
from railwait.session import build_session
from railwait.sources.bronze import LAYOUTS

COMMANDS = {
    name.replace("_", "-"): command
    for module in (pipeline, streams, reports, upkeep)
    for name, command in get_public_functions(module).items()
}

_MAX_DISPLAY_ROWS = 50


def _budget(text: str) -> int | None:
    return None if text == "unlimited" else int(text)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _layer(text: str) -> tuple[str, str]:
    name, path = text.split("=", 1)
    return name, path


# argparse settings keyed by parameter name. Each name has the same meaning in every command.
_ARGUMENTS = {
    "archive": {"help": "also accept URLs of stored files", "action": "store_true"},
    "batch_limit": {
        "help": "most Kafka messages, or files of a folder, per batch",
        "type": int,
    },
    "batches": {"help": "how many batches to load the new rows in", "type": int},
    "bronze": {"help": "the raw layer"},
    "check": {"help": "what to check", "choices": reports.AUDITS},
    "clock": {"help": "ISO time that dates the keys, instead of now", "type": _instant},
    "data_dir": {"help": "folder that holds the tables as <name>.parquet"},
    "endpoints": {"help": "Parquet table with a url per feed"},
    "every": {"help": "time between two refreshes, such as '30 seconds'"},
    "files": {"help": "number of files, instead of one per task", "type": int},
    "folder": {"help": "the output folder of the job that keeps the table"},
    "gold": {"help": "the gold table"},
    "job": {"help": "the streaming job", "choices": streams.STREAMS},
    "journal": {"help": "folder for the run reports, rejects and progress"},
    "lake": {"help": "folder for the topic, bronze, gold and their progress"},
    "layers": {
        "help": "folders to list",
        "nargs": "+",
        "type": _layer,
        "metavar": "LAYER=PATH",
    },
    "layout": {
        "help": "how the raw layer is stored, if its folder can't tell",
        "choices": LAYOUTS,
    },
    "max_errors": {
        "help": "malformed messages allowed per drain, or 'unlimited'",
        "type": _budget,
    },
    "max_failures": {"help": "failed elements allowed per response", "type": int},
    "name": {"help": "a query, as listed by --queries"},
    "once": {"help": "work off what is there and stop", "action": "store_true"},
    "output": {"help": "folder for the results"},
    "predictions": {"help": "the prediction history"},
    "prefix": {"help": "what the names of the raw files start with"},
    "progress": {"help": "folder in which the job remembers how far it got"},
    "quarantine": {"help": "table for what is rejected"},
    "since": {
        "help": "first UTC day of the raw layer to read",
        "type": date.fromisoformat,
    },
    "snapshots": {"help": "table of feed responses"},
    "staging": {"help": "folder of exports waiting for upload"},
    "stations": {"help": "Parquet table or CSV file with station, lat and lon"},
    "store": {"help": "root of the store that holds the dated exports"},
    "table": {"help": "the kind of table", "choices": reports.INCREMENTAL_TABLES},
    "target": {"help": "root of the store that receives the uploads"},
    "timeout": {"help": "seconds that a whole request may take", "type": float},
    "topic": {"help": "kafka://host:port/name, or a folder standing in for the topic"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "railwait", description="Spark jobs for arrival predictions."
    )
    parser.add_argument(
        "--queries", action="store_true", help="list the named queries and exit"
    )
    subcommands = parser.add_subparsers(metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subcommands.add_parser(
            name,
            help=get_docstring_summary(command),
            description=inspect.getdoc(command),
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    settings = dict(_ARGUMENTS[parameter.name])
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **settings)
        return
    if parameter.default:
        settings["help"] += " (default: %(default)s)"
    option = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(option, default=parameter.default, **settings)


def _display_result(result: object) -> None:
    if isinstance(result, tuple):
        for item in result:
            _display_result(item)
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=80)
    elif result is not None:
        print(
            json.dumps(
                asdict(result) if is_dataclass(result) else result, default=asdict
            )
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    if arguments.pop("queries"):
        for name, query in sorted(discover_queries().items()):
            print(f"{name:30}{get_docstring_summary(query)}")
        return 0
    if "command" not in arguments:
        parser.error("name a command")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("railwait").setLevel(logging.INFO)
    command = arguments.pop("command")
    try:
        _display_result(
            command(build_session(f"railwait {command.__name__}"), **arguments)
        )
    except JobFailed as exc:
        print(f"railwait: {exc}", file=sys.stderr)
        return 1
    return 0

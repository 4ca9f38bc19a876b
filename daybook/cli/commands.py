"""Helpers for declaring CLI commands and their arguments."""

import json
from argparse import Namespace
from collections.abc import Callable
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.slices import DEFAULT_SLICE_COLUMNS, SliceColumns
from daybook.sources.tables import Target, read_table

Argument = tuple[str, dict[str, Any]]
Handler = Callable[[SparkSession, Namespace], None]


class CommandRegistry:
    """Registry of subcommands. Each uses its handler's name, and its docstring as help text."""

    def __init__(self):
        self._arguments_of: dict[Handler, tuple[Argument, ...]] = {}

    def add(self, *arguments: Argument) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._arguments_of[handler] = arguments
            return handler

        return register

    def add_to(self, subparsers) -> None:
        for handler, arguments in self._arguments_of.items():
            name = handler.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            for flag, settings in arguments:
                parser.add_argument(flag, **settings)
            parser.set_defaults(run=handler)


def argument(flag: str, text: str, **settings: Any) -> Argument:
    return flag, {"help": text, **settings}


def flag_argument(flag: str, text: str) -> Argument:
    return argument(flag, text, action="store_true")


def number(flag: str, text: str, default: int) -> Argument:
    return argument(
        flag, f"{text} (default {default})", type=int, default=default, metavar="N"
    )


def day(flag: str, text: str, required: bool = False) -> Argument:
    """Build a date argument that defaults to today unless it is required."""
    settings = {"required": True} if required else {"default": date.today()}
    text = text if required else f"{text} (default today)"
    return argument(flag, text, type=date.fromisoformat, metavar="DATE", **settings)


def read_json(path: Path | str) -> Any:
    return json.loads(Path(path).read_text("utf-8"))


SOURCE = argument("source", "table to read, as table or schema.table")
TARGET = argument("target", "table to change, as table or schema.table")
COUNTRIES = argument(
    "--countries", "country codes", nargs="+", required=True, metavar="CODE"
)
RUN_DATE = day("--run-date", "the day that relative dates count from")
START = day("--start", "first day", required=True)
END = day("--end", "last day", required=True)
JOURNAL = argument(
    "--journal", "shared folder that records this job's progress", required=True
)
CONNECTIONS = argument(
    "--connections", "JSON file of connections", type=read_json, default={}
)
MULTILINE = flag_argument(
    "--multiline", "quoted CSV values may hold line breaks; files are read unsplit"
)
SLICE_COLUMN_ARGS = (
    argument(
        "--day-column",
        "date column (default %(default)s)",
        default=DEFAULT_SLICE_COLUMNS.day,
    ),
    argument(
        "--country-column",
        "(default %(default)s)",
        default=DEFAULT_SLICE_COLUMNS.country,
    ),
)


def get_slice_columns(options: Namespace) -> SliceColumns:
    """Return the slice columns specified by the `SLICE_COLUMN_ARGS` arguments."""
    return SliceColumns(options.day_column, options.country_column)


def load_target_and_source(
    spark: SparkSession, options: Namespace
) -> tuple[Target, DataFrame]:
    """Return the tables specified by the `TARGET` and `SOURCE` arguments."""
    return Target(spark, options.target), read_table(spark, options.source)

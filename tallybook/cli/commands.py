"""Shared CLI utilities: command registration, argument parsing, execution context and output."""

import argparse
import json
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, is_dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tallybook.errors import NotFound
from tallybook.functions.times import as_utc
from tallybook.periods import Period
from tallybook.sources.warehouse import Snapshot, Warehouse, open_tables

OK, FAILED, NEEDS_ATTENTION = 0, 1, 3
MAX_PRINTED_ROWS = 1000

Argument = tuple[str, dict[str, Any]]


@dataclass(frozen=True)
class Call:
    """The Spark session and parsed arguments for one command invocation."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    def tables(self) -> Snapshot:
        return open_tables(self.spark, self.args.warehouse)

    def report(self, result: Any) -> None:
        """Print a job result as one line of JSON."""
        print(
            json.dumps(asdict(result) if is_dataclass(result) else result, default=str),
            flush=True,
        )

    def show(self, df: DataFrame, *sort_cols: Column | str) -> None:
        """Write all rows to ``--output``, or print them as JSON Lines, truncating only if ``--limit`` is set."""
        if self.args.output:
            df.write.parquet(self.args.output)
            return
        limit = self.args.limit
        rows = df.orderBy(*sort_cols or df.columns).take(
            MAX_PRINTED_ROWS + 1 if limit is None else limit
        )
        if limit is None and len(rows) > MAX_PRINTED_ROWS:
            raise ValueError(
                f"the job ran, but has over {MAX_PRINTED_ROWS} rows; pass --output or --limit"
            )
        for row in rows:
            self.report(row.asDict(recursive=True))

    def show_one(self, df: DataFrame, description: str) -> None:
        row = df.first()
        if row is None:
            raise NotFound(f"there is no {description}")
        self.report(row.asDict(recursive=True))


Command = Callable[[Call], int | None]


@dataclass
class Commands:
    """A registry of commands. Each function's name and docstring become the command name and help text."""

    declared: list[tuple[Command, tuple[Argument, ...]]] = field(default_factory=list)

    def add(self, *arguments: Argument) -> Callable[[Command], Command]:
        def register(command: Command) -> Command:
            self.declared.append((command, arguments))
            return command

        return register


def build_parser(
    description: str, groups: Iterable[Commands]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallybook", description=description)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command, arguments in (entry for group in groups for entry in group.declared):
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=command)
        subparser.add_argument("warehouse", help="the folder that holds the tables")
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
    return parser


def argument(flag: str, help_text: str, **options: Any) -> Argument:
    return flag, {"help": help_text, **options}


def month(text: str) -> Period:
    return Period.parse(text)


def time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


MONTH_ARG = argument("month", "YYYY-MM, or 'previous'", type=month)
OPTIONAL_MONTH_ARG = argument(
    "month", "YYYY-MM or 'previous'; default: all closed", type=month, nargs="?"
)
FORMAT_ARG = argument(
    "--format",
    "format of the input files",
    choices=("parquet", "json"),
    default="parquet",
)
OUTPUT_ARGS = (
    argument("--output", "write all rows as Parquet to this new folder"),
    argument("--limit", "print only the first so many rows", type=int),
)

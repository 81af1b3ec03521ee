"""CLI commands for creating, querying and maintaining the warehouse."""

import inspect

from tallybook.cli.commands import OUTPUT_ARGS, Call, Commands, argument
from tallybook.plans import (
    closing,
    crm,
    ingestion,
    ledger,
    predictions,
    pricing,
    rerating,
    usage,
)
from tallybook.sources.tables import TABLES
from tallybook.sources.warehouse import Warehouse

QUERIES = {
    name: function
    for module in (
        ingestion,
        usage,
        pricing,
        closing,
        ledger,
        rerating,
        crm,
        predictions,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
_TABLE_ARG = argument(
    "table", f"one of {', '.join(TABLES)}", choices=TABLES, metavar="table"
)

commands = Commands()


@commands.add(
    argument("--source", "a warehouse or a folder of <table>.parquet to start from")
)
def init(call: Call) -> None:
    """Create a warehouse."""
    call.report(
        {
            "root": Warehouse.create(
                call.spark, call.args.warehouse, call.args.source
            ).root
        }
    )


@commands.add(
    argument("name", f"one of {', '.join(QUERIES)}", choices=QUERIES, metavar="name"),
    *OUTPUT_ARGS,
)
def query(call: Call) -> None:
    """Run a named, read-only query."""
    call.show(QUERIES[call.args.name](call.spark, call.args.warehouse))


@commands.add(_TABLE_ARG, *OUTPUT_ARGS)
def read(call: Call) -> None:
    """Read a table's current rows."""
    table = TABLES[call.args.table]
    call.show(call.tables().read(table).select(*table.columns))


@commands.add(_TABLE_ARG)
def compact(call: Call) -> None:
    """Compact a table after many small writes to restore read performance."""
    call.report({"version": call.warehouse.compact(TABLES[call.args.table]).version})

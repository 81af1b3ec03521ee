"""Compaction that keeps reads fast on tables that are written to every few seconds."""

from collections.abc import Iterable
from contextlib import suppress

from tallybook.errors import WriteConflictError
from tallybook.sources.tables import Table
from tallybook.sources.warehouse import Warehouse

WRITES_PER_COMPACTION = 16


def compact_recent_writes(
    warehouse: Warehouse, tables: Iterable[Table], step: int = WRITES_PER_COMPACTION
) -> None:
    """Run tiered compaction: by default, merge the last 16 writes every 16, the last 256 every 256, and so on.

    This keeps both a table's directory count and the number of times each row is rewritten
    logarithmic in the number of writes.
    """
    snapshot = warehouse.snapshot()
    for table in tables:
        position, num_writes = snapshot.position(table), 1
        while position > 0 and position % (num_writes * step) == 0:
            num_writes *= step
        if num_writes > 1:
            # If two jobs compact the same writes, only one needs to succeed.
            with suppress(WriteConflictError):
                warehouse.compact(table, after=position - num_writes)

"""Helpers for streams that apply each micro-batch to the warehouse exactly once.

Spark replays a batch if it stopped before checkpointing it. A stream's progress is stored in the same
commit as its changes, so replays are detected. On a write conflict, the changes are recomputed and retried.

With an ``interval``, a stream runs continuously and compacts the tables it writes; without one, it stops
after processing all available input. Its checkpoint is stored in the warehouse, so it can resume on any host.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallybook.jobs.housekeeping import compact_recent_writes
from tallybook.sources.scratch import scratch_scope
from tallybook.sources.tables import BILLING_PERIODS, USAGE_EVENTS, Table
from tallybook.sources.warehouse import TableChanges, Snapshot, Warehouse, read_folders

COMMITS_PER_BATCH = 1000


def start(
    warehouse: Warehouse,
    checkpoint: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], Iterable[Table]],
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. It must be idempotent and return the tables it wrote."""

    def run_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            written_tables = process_batch(batch_df)
        if interval is not None:
            compact_recent_writes(warehouse, written_tables)

    writer = stream_df.writeStream.foreachBatch(run_batch)
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
        )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/streams/{checkpoint}"
    ).start()


def follow(
    warehouse: Warehouse,
    mark_name: str,
    build_changes: Callable[[DataFrame, Snapshot], TableChanges],
    interval: timedelta | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Commit ``build_changes(events, snapshot)`` for all stored events, then incrementally for new ones.

    The stream reads the commit log instead of the data folders, so it never sees files from an incomplete
    ingestion or files rewritten by compaction. The last applied version is stored under ``mark_name``,
    so a stream whose checkpoint is lost or replaced resumes from that version without counting
    any event twice.
    """
    reader = warehouse.spark.readStream.option("maxFilesPerTrigger", COMMITS_PER_BATCH)
    commits = reader.schema("version long").json(warehouse.versions_folder)

    def apply_commits(base: Snapshot, end_version: int) -> TableChanges:
        last_applied = (base.marks.get(mark_name) or {"version": 0})["version"]
        additions = [
            warehouse.additions(version)
            for version in range(last_applied + 1, end_version + 1)
        ]
        if not any(
            added.keys() & {USAGE_EVENTS.name, BILLING_PERIODS.name}
            for added in additions
        ):
            return {}
        folders = [
            folder for added in additions for folder in added.get(USAGE_EVENTS.name, [])
        ]
        changes = build_changes(
            read_folders(warehouse.spark, USAGE_EVENTS, folders), base
        )
        warehouse.commit(
            base,
            add=changes,
            marks={mark_name: {"after": last_applied, "version": end_version}},
        )
        return changes

    def process_batch(batch_df: DataFrame) -> TableChanges:
        end_version = max((row.version for row in batch_df.collect()), default=0)
        return warehouse.retrying(lambda base: apply_commits(base, end_version))

    return start(warehouse, checkpoint or mark_name, commits, process_batch, interval)


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Keep a query running inside a ``with`` block, then process all available input and stop it."""
    try:
        yield query
        query.processAllAvailable()
    finally:
        query.stop()

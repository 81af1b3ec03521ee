"""Incrementally update hourly usage from the stream of stored events.

A windowed aggregation would either drop events older than its watermark or accumulate unbounded state.
Instead, the stored table holds the state: each micro-batch is aggregated by rollup key and added to the
existing totals, so late events are always counted and only the affected days are read.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, explode, lit, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from tallybook.errors import ConsistencyCheckError
from tallybook.functions.times import timestamp_literal, utc_now
from tallybook.jobs.rollup import COVERAGE_MARK
from tallybook.operators.rollup import (
    build_incremental_upserts,
    hourly_cells,
    get_storage_keys,
)
from tallybook.sources.skipping import InListFilter
from tallybook.sources.tables import USAGE_EVENTS, USAGE_HOURLY
from tallybook.sources.warehouse import TableChanges, Snapshot, Warehouse, read_folders
from tallybook.streaming import runner


def start_rollup(
    warehouse: Warehouse,
    interval: timedelta | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Start a streaming rollup of events not yet in hourly usage, regardless of which job last updated it."""
    return runner.follow(
        warehouse, COVERAGE_MARK, _build_hourly_usage_changes, interval, checkpoint
    )


def get_commit_latencies(warehouse: Warehouse) -> DataFrame:
    """Return ``events``, ``stored_at`` and ``visible_at`` for each event commit the stream has rolled up.

    Both timestamps come from the commit log, so measuring adds no overhead to the stream and a crash cannot
    lose a sample. The list of event folders is collected to the driver, as for any warehouse read.
    """
    commit_log = warehouse.spark.read.json(
        warehouse.versions_folder,
        f"version long, committed_at string, added struct<{USAGE_EVENTS.name}: array<string>>,"
        f" marks struct<{COVERAGE_MARK}: struct<after: long, version: long>>",
    ).withColumn("committed_at", col("committed_at").cast("timestamp_ntz"))
    visible_versions = (
        commit_log.groupBy(
            f"marks.{COVERAGE_MARK}.after", f"marks.{COVERAGE_MARK}.version"
        )
        .agg(F.min("committed_at").alias("visible_at"))
        .selectExpr("explode(sequence(after + 1, version)) as version", "visible_at")
    )
    folder = explode(f"added.{USAGE_EVENTS.name}").alias("folder")
    event_folders = commit_log.select(
        "version", col("committed_at").alias("stored_at"), folder
    )
    events = read_folders(
        warehouse.spark, USAGE_EVENTS, [row.folder for row in event_folders.collect()]
    )
    write_no = concat(
        lit("0"), regexp_extract("folder", "/write_no=([0-9]+)/[^/]+$", 1)
    ).cast("long")
    counts = events.groupBy("write_no").agg(count("*").alias("events"))
    latencies = (
        event_folders.withColumn("write_no", write_no)
        .join(counts, "write_no")
        .join(visible_versions, "version")
    )
    return latencies.select("events", "stored_at", "visible_at")


def _build_hourly_usage_changes(events: DataFrame, tables: Snapshot) -> TableChanges:
    folders = tables.folders_of(USAGE_HOURLY)
    if not folders:
        return {
            USAGE_HOURLY: hourly_cells(events).withColumn(
                "updated_at", timestamp_literal(utc_now())
            )
        }
    if not tables.marks.get(COVERAGE_MARK):
        raise ConsistencyCheckError(
            "hourly usage covers only some events; run a whole pass or a rebuild first"
        )
    existing_usage = read_folders(tables.spark, USAGE_HOURLY, folders)
    pruned_usage = InListFilter(get_storage_keys(events, "occurred_at")).narrow(
        existing_usage
    )
    return {USAGE_HOURLY: build_incremental_upserts(events, pruned_usage, utc_now())}

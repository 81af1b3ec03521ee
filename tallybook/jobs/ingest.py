"""Idempotent event ingestion. Stored events are immutable, and duplicates are ignored.

Any number of ingestions may run concurrently, in one or more applications, and alongside a period close.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when

from tallybook.functions.cutoffs import covered_by
from tallybook.functions.event_json import EVENT_FIELDS
from tallybook.functions.money import sum_or_zero
from tallybook.functions.times import timestamp_literal, utc_now
from tallybook.operators import first_write
from tallybook.operators.groups import first_per_key
from tallybook.operators.requests import (
    MAX_BATCH_EVENTS,
    validate_event_lines,
    validate_requests,
    deliveries,
    deduplicate_requests,
    get_rejected_requests,
)
from tallybook.sources.inputs import LINE_ORDER_COLUMNS, read_event_lines
from tallybook.sources.scratch import materialize
from tallybook.sources.tables import (
    BILLING_PERIODS,
    EVENT_IDS,
    REFUSED_LINES,
    REFUSED_REQUESTS,
    STRANDED_EVENTS,
    USAGE_EVENTS,
)
from tallybook.sources.warehouse import TableChanges, Snapshot, Warehouse

_log = logging.getLogger(__name__)


class StagedEvents:
    """Events staged for commit, together with the ``rejected`` input to quarantine.

    ``accepted`` starts as the materialized ``first_deliveries``, one per event ID, and shrinks as IDs already
    in the store are filtered out. After a write conflict, only IDs stored since the previous check are read.
    """

    def __init__(self, first_deliveries: DataFrame, rejected: TableChanges):
        self.accepted = first_deliveries
        self.stranded = 0
        self._refused = rejected
        self._checked_through = -1

    def check_against(self, tables: Snapshot) -> None:
        if tables.position(EVENT_IDS) > self._checked_through:
            stored_ids = tables.added_since(EVENT_IDS, self._checked_through)
            self.accepted = materialize(
                first_write.filter_new_events(self.accepted, stored_ids)
            )
            self._checked_through = tables.position(EVENT_IDS)

    def changes(self, tables: Snapshot) -> TableChanges:
        """Return the rows to append to ``tables``, keyed by table.

        Events received by a close's cutoff are assumed to be billed, so later closes never pick up one that is
        committed after that close. Such events are still stored, and are also recorded in ``STRANDED_EVENTS``.
        """
        self.check_against(tables)
        appends = {USAGE_EVENTS: self.accepted, **self._refused}
        closes = tables.calendar().closes
        stranded_events = USAGE_EVENTS.conform(self.accepted).filter(
            covered_by(closes[-1]) if closes else lit(False)
        )
        self.stranded = stranded_events.count()
        if self.stranded:
            _log.warning(
                "%d new events were received before their month was closed",
                self.stranded,
            )
            appends[STRANDED_EVENTS] = stranded_events
        return appends

    def store(self, warehouse: Warehouse) -> Snapshot:
        def attempt_commit(base: Snapshot) -> Snapshot:
            return warehouse.commit(base, add=self.changes(base), stale=has_closed)

        return warehouse.retrying_in_turn(attempt_commit)


@dataclass(frozen=True)
class IngestionBatch:
    """A batch's validated requests (``checked``) and their staged events (``intake``)."""

    checked: DataFrame
    intake: StagedEvents

    def report(self) -> DataFrame:
        return first_write.request_report(self.checked, self.intake.accepted)


@dataclass(frozen=True)
class FileLoadResult:
    """Line counts for a file load, in total and by outcome. ``accepted`` includes ``stranded``."""

    received: int
    refused: int
    accepted: int
    duplicates: int
    stranded: int


def has_closed(base: Snapshot, head: Snapshot) -> bool:
    """Return whether a period was closed between two snapshots, which changes which events count as stranded."""
    return head.position(BILLING_PERIODS) != base.position(BILLING_PERIODS)


def parse_requests(
    requests: DataFrame, max_events: int = MAX_BATCH_EVENTS
) -> IngestionBatch:
    """Validate ``requests`` and deduplicate events by ID, keeping the first delivery. Each body is parsed once."""
    validated = validate_requests(deduplicate_requests(requests), max_events)
    validated = materialize(
        validated.withColumn("body", expr("if(outcome = 'ok', null, body)"))
    )
    first_deliveries = materialize(
        first_per_key(deliveries(validated), ["event_id"], first_write.ARRIVAL_ORDER)
    )
    return IngestionBatch(
        validated,
        StagedEvents(
            first_deliveries, {REFUSED_REQUESTS: get_rejected_requests(validated)}
        ),
    )


def ingest_requests(
    warehouse: Warehouse, requests: DataFrame, max_events: int = MAX_BATCH_EVENTS
) -> IngestionBatch:
    """Store new events from valid requests and quarantine rejected requests in a single commit."""
    batch = parse_requests(requests, max_events)
    batch.intake.store(warehouse)
    return batch


def count_acknowledgements(batches: Sequence[IngestionBatch]) -> DataFrame:
    """Count each event ID's ``deliveries`` across ``batches`` and how often it was ``accepted`` as new."""
    ack_dfs = [
        deliveries(batch.checked).select("event_id", lit(False).alias("is_new"))
        for batch in batches
    ]
    ack_dfs += [
        batch.intake.accepted.select("event_id", lit(True)) for batch in batches
    ]
    count_exprs = count_if(~col("is_new")).alias("deliveries"), count_if(
        "is_new"
    ).alias("accepted")
    return reduce(DataFrame.union, ack_dfs).groupBy("event_id").agg(*count_exprs)


def load_event_files(
    warehouse: Warehouse, path: str, received_at: datetime | None = None
) -> FileLoadResult:
    """Load JSON Lines event files and quarantine invalid lines. ``received_at`` defaults to now.

    Lines are deduplicated by event ID, keeping the first by file name and then position in the file. This
    happens as they are read, so only one row per ID or distinct invalid line is ever written.
    """
    lines = validate_event_lines(read_event_lines(warehouse.spark, path)).select(
        expr("if(faults is null, event.event_id, null)").alias("event_id"),
        when(col("faults").isNotNull(), struct(*REFUSED_LINES.columns)).alias(
            "refusal"
        ),
        *(f"event.{name}" for name in first_write.CONTENT_COLUMNS),
        *LINE_ORDER_COLUMNS,
    )
    deduplicated = first_per_key(
        lines, ["event_id", "refusal"], LINE_ORDER_COLUMNS, lines=count("*")
    )
    deduplicated = materialize(deduplicated.drop(*LINE_ORDER_COLUMNS))
    valid_events = deduplicated.filter("refusal is null").select(*EVENT_FIELDS)
    invalid_lines = deduplicated.filter("refusal is not null").select("refusal.*")
    timestamped_events = valid_events.withColumn(
        "received_at", timestamp_literal(received_at or utc_now())
    )
    staged = StagedEvents(timestamped_events, {REFUSED_LINES: invalid_lines})
    staged.store(warehouse)
    rejected_line_count = when(col("refusal").isNotNull(), col("lines"))
    received, rejected = deduplicated.agg(
        sum_or_zero("lines"), sum_or_zero(rejected_line_count)
    ).first()
    accepted = staged.accepted.count()
    return FileLoadResult(
        received, rejected, accepted, received - rejected - accepted, staged.stranded
    )

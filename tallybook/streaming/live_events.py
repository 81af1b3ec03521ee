"""A low-latency, deduplicated view of incoming events that does not read the event store."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    sequence,
    transform,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.times import day_of
from tallybook.operators.first_write import ARRIVAL_ORDER
from tallybook.operators.groups import first_per_key
from tallybook.operators.requests import validate_requests, deliveries
from tallybook.sources.scratch import materialize
from tallybook.sources.skipping import InListFilter
from tallybook.sources.tables import LIVE_EVENTS, Table
from tallybook.sources.warehouse import Snapshot, Warehouse
from tallybook.streaming import runner

DEDUP_WINDOW = timedelta(hours=24)


def start_live_events(
    warehouse: Warehouse,
    requests: DataFrame,
    interval: timedelta | None = None,
    horizon: timedelta = DEDUP_WINDOW,
) -> StreamingQuery:
    """Append a request stream's valid events to ``LIVE_EVENTS``, deduplicating by ID within ``horizon``.

    The first delivery of each ID in a micro-batch is written, unless the table already has one received
    within ``horizon`` of it. Only written rows suppress duplicates, and there is no watermark, so every ID
    appears at least once regardless of arrival order. The table itself is the deduplication state, and each
    micro-batch reads only the days within its horizon. A duplicate outside the horizon is written again,
    which is acceptable for live views; billing must use the ingestion stream.
    """

    def process_batch(batch_df: DataFrame) -> list[Table]:
        events = materialize(
            first_per_key(
                deliveries(validate_requests(batch_df)), ["event_id"], ARRIVAL_ORDER
            )
        )
        warehouse.retrying(
            lambda base: warehouse.commit(
                base, add={LIVE_EVENTS: deduplicate(events, base)}
            )
        )
        return [LIVE_EVENTS]

    def deduplicate(events: DataFrame, snapshot: Snapshot) -> DataFrame:
        earliest = col("received_at") - horizon
        latest = col("received_at") + horizon
        epoch_days = sequence(unix_date(day_of(earliest)), unix_date(day_of(latest)))
        days = events.select(
            explode(transform(epoch_days, date_from_unix_date)).alias("received_day")
        )
        existing = snapshot.lookup(
            LIVE_EVENTS, events.select("event_id"), InListFilter(days)
        )
        candidates = existing.selectExpr(
            "event_id as copy_id", "received_at as copy_received_at"
        )
        is_duplicate = expr("event_id = copy_id") & col("copy_received_at").between(
            earliest, latest
        )
        return events.join(candidates, is_duplicate, "left_anti")

    return runner.start(
        warehouse, "live_event_stream", requests, process_batch, interval
    )

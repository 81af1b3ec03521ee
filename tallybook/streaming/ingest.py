"""Streaming ingestion of requests."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallybook.jobs.ingest import ingest_requests
from tallybook.sources.tables import EVENT_IDS, REFUSED_REQUESTS, USAGE_EVENTS, Table
from tallybook.sources.warehouse import Warehouse
from tallybook.streaming import runner


def start_ingestion(
    warehouse: Warehouse, requests: DataFrame, interval: timedelta | None = None
) -> StreamingQuery:
    """Store every event in a request stream exactly once, and quarantine rejected requests.

    Event IDs are deduplicated against the event store itself, so duplicates are detected however late
    they arrive. This also makes it safe to replay a micro-batch or lose the checkpoint.
    """

    def process_batch(batch_df: DataFrame) -> list[Table]:
        ingest_requests(warehouse, batch_df)
        return [USAGE_EVENTS, EVENT_IDS, REFUSED_REQUESTS]

    return runner.start(warehouse, "ingest_stream", requests, process_batch, interval)

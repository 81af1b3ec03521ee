"""Queries on raw requests and the event store."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.jobs.ingest import ingest_requests, parse_requests
from tallybook.operators import first_write, requests
from tallybook.sources.tables import EVENT_IDS, INGEST_REQUESTS, USAGE_EVENTS
from tallybook.sources.warehouse import open_tables, create_working_copy


def ingest_event_batches(spark: SparkSession, location: str) -> DataFrame:
    """Ingest each pending request atomically and report its outcome."""
    warehouse = create_working_copy(spark, location)
    ingestion = ingest_requests(warehouse, warehouse.snapshot().read(INGEST_REQUESTS))
    return ingestion.report().drop("received_at")


def event_validation_errors(spark: SparkSession, location: str) -> DataFrame:
    """Return all validation errors in pending requests, so that producers can fix them."""
    pending_requests = requests.deduplicate_requests(
        open_tables(spark, location).read(INGEST_REQUESTS)
    )
    return requests.explode_validation_errors(
        requests.validate_requests(pending_requests)
    )


def event_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Look up the event ID of each single-event request in the event store."""
    tables = open_tables(spark, location)
    event_ids = requests.extract_single_event_ids(tables.read(INGEST_REQUESTS))
    return first_write.lookup_events(
        event_ids, tables.read(EVENT_IDS), tables.read(USAGE_EVENTS)
    )


def ingest_throughput(spark: SparkSession, location: str) -> DataFrame:
    """Return request, rejection, event and duplicate counts and the peak event rate per arrival hour."""
    tables = open_tables(spark, location)
    ingestion = parse_requests(tables.read(INGEST_REQUESTS))
    ingestion.intake.check_against(tables)
    return first_write.hourly_throughput(ingestion.report())


def conflicting_resends(spark: SparkSession, location: str) -> DataFrame:
    """Find event IDs resent with different content. Ingestion silently drops these resends."""
    tables = open_tables(spark, location)
    validated_requests = requests.validate_requests(
        requests.deduplicate_requests(tables.read(INGEST_REQUESTS))
    )
    return first_write.conflicts(
        requests.deliveries(validated_requests), tables.read(USAGE_EVENTS)
    )


def suspected_double_counts(spark: SparkSession, location: str) -> DataFrame:
    """Group stored events with duplicate content, which suggests a producer retried with new IDs."""
    return first_write.group_content_duplicates(
        open_tables(spark, location).read(USAGE_EVENTS)
    )


def double_counted_events(spark: SparkSession, location: str) -> DataFrame:
    """Return each event that duplicates an earlier one under a new ID, with the original event's ID."""
    return first_write.find_content_duplicates(
        open_tables(spark, location).read(USAGE_EVENTS)
    )

"""Validate producer input: request bodies and lines of event files.

The checks work row by row, without a shuffle, so they apply to both streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    explode_outer,
    expr,
    forall,
    lit,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from tallybook.functions.event_json import (
    EVENT_FIELDS,
    parse_raw_events,
    faults,
    is_valid,
    typed_event,
)

MAX_BATCH_EVENTS = 5000


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Rows that share an id are copies, so any one can be kept."""
    return requests.dropDuplicates(["request_id"])


def validate_requests(
    requests: DataFrame, max_events: int = MAX_BATCH_EVENTS
) -> DataFrame:
    """Add each request's typed ``events`` and its ``outcome``: ok, invalid or too_large.

    Requests are atomic: one invalid event rejects the entire request. ``events`` is null if the body
    is malformed.
    """
    endpoint = col("endpoint")
    raw_events = when(
        endpoint.isin("single", "batch"),
        parse_raw_events(col("body"), endpoint == "batch"),
    )
    outcome = (
        when(col("events").isNull() | ~forall("events", is_valid), "invalid")
        .when(size("events") > max_events, "too_large")
        .otherwise("ok")
    )
    parsed = _with_column_evaluated_once(
        requests, "events", transform(raw_events, typed_event)
    )
    return parsed.withColumn("outcome", outcome)


def deliveries(validated: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per event, with its position in the body as ``event_no``."""
    return (
        validated.filter("outcome = 'ok'")
        .select(
            "request_id", "received_at", posexplode("events").alias("index", "event")
        )
        .selectExpr(
            *(f"event.{name}" for name in EVENT_FIELDS),
            "received_at",
            "request_id",
            "index + 1 as event_no",
        )
    )


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests in full, with the rejection ``reason``."""
    return validated.filter("outcome != 'ok'").withColumnRenamed("outcome", "reason")


def explode_validation_errors(validated: DataFrame) -> DataFrame:
    """Return one row per validation error. ``event_no`` is 1-based; a malformed body is reported as event 0."""
    return (
        validated.filter("outcome = 'invalid'")
        .select("request_id", posexplode_outer("events").alias("index", "event"))
        .select(
            "request_id",
            expr("coalesce(index + 1, 0)").alias("event_no"),
            explode(faults(col("event"))).alias("fault"),
        )
    )


def extract_single_event_ids(requests: DataFrame) -> DataFrame:
    """Extract the ``event_id`` from every single-event request that has one, including invalid requests."""
    events = explode(parse_raw_events(col("body"), lit(False))).alias("event")
    return (
        requests.filter("endpoint = 'single'")
        .select(events)
        .select("event.event_id")
        .dropna()
    )


def validate_event_lines(lines: DataFrame) -> DataFrame:
    """Parse each JSON ``line`` into a typed ``event`` and add its errors as ``faults`` (null if valid)."""
    typed_events = transform(parse_raw_events(col("line"), lit(False)), typed_event)
    event = col("event")
    parsed = lines.withColumn("event", explode_outer(typed_events))
    return parsed.withColumn("faults", when(~is_valid(event), faults(event)))


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Predicate pushdown inlines a projected expression into every filter on it, but not a generator's output.
    """
    return df.withColumn(name, explode(array(value)))

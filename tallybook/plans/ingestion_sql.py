"""DuckDB specifications of the ingestion queries."""

from tallybook.plans.shared_sql import REQUEST_CTES

_OUTCOME_CTES = f"""{REQUEST_CTES},
outcomes AS (
    SELECT request_id, r.received_at, outcome, count(event_id) AS received,
        count(*) FILTER (is_new) AS accepted, count(*) FILTER (NOT is_new) AS duplicates
    FROM requests r LEFT JOIN deliveries USING (request_id) GROUP BY ALL)"""

INGEST_EVENT_BATCHES = (
    f"WITH {_OUTCOME_CTES} SELECT * EXCLUDE (received_at) FROM outcomes"
)

EVENT_VALIDATION_ERRORS = f"WITH {REQUEST_CTES} SELECT * FROM faults"

EVENT_LOOKUP = f"""WITH {REQUEST_CTES}
SELECT asked.event_id, e.event_id IS NOT NULL AS is_stored, e.* EXCLUDE (event_id)
FROM (SELECT DISTINCT f[1] AS event_id FROM offered_texts WHERE f[1] IS NOT NULL
    AND request_id IN (SELECT request_id FROM ingest_requests WHERE endpoint = 'single')) asked
LEFT JOIN usage_events e ON e.event_id = asked.event_id"""

INGEST_THROUGHPUT = f"""WITH {_OUTCOME_CTES}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS requests,
    count(*) FILTER (outcome != 'ok') AS refused, sum(received)::BIGINT AS received,
    sum(accepted)::BIGINT AS accepted, sum(duplicates)::BIGINT AS duplicates,
    max(in_second)::BIGINT AS peak_events_per_second
FROM (SELECT *, sum(received) OVER (PARTITION BY date_trunc('second', received_at)) AS in_second
    FROM outcomes)
GROUP BY ALL"""

CONFLICTING_RESENDS = f"""WITH {REQUEST_CTES}
SELECT event_id, NOT k.is_new AS was_stored, k.customer_id AS kept_customer_id,
    k.quantity AS kept_quantity, count(*) AS deliveries,
    count(*) FILTER (d.customer_id != k.customer_id OR d.meter != k.meter
        OR d.quantity != k.quantity OR d.occurred_at != k.occurred_at) AS conflicts
FROM deliveries d JOIN grown_store k USING (event_id)
GROUP BY ALL HAVING conflicts > 0"""

SUSPECTED_DOUBLE_COUNTS = """
SELECT customer_id, meter, occurred_at, quantity, count(*) AS copies,
    first(event_id ORDER BY received_at, event_id) AS first_event_id,
    list(event_id ORDER BY received_at, event_id)[2:] AS extra_event_ids,
    (sum(quantity) - quantity)::DECIMAL(38, 6) AS excess_quantity
FROM usage_events WHERE quantity > 0
GROUP BY customer_id, meter, occurred_at, quantity HAVING copies > 1"""

DOUBLE_COUNTED_EVENTS = """
SELECT event_id,
    first_value(event_id) OVER (PARTITION BY customer_id, meter, occurred_at, quantity
        ORDER BY received_at, event_id) AS first_event_id,
    customer_id, meter, occurred_at, quantity, received_at
FROM usage_events WHERE quantity > 0 QUALIFY event_id != first_event_id"""

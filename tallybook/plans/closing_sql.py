"""DuckDB specifications of the closing queries."""

from tallybook.plans.shared_sql import (
    BILLING_CTES,
    REQUEST_CTES,
    charge,
    invoice_lines_cte,
    documents,
    join_effective_plan,
)

_NEXT_CLOSE_CTES = f"{BILLING_CTES},\n{invoice_lines_cte('lines', 'upcoming')}"

CLOSE_MONTH = f"""WITH {_NEXT_CLOSE_CTES}, {documents("issued", "lines", "lines")}
SELECT invoice_id, customer_id, billing_period, 'finalized' AS status, line_count, total_cents,
    content_hash
FROM issued"""

CLOSE_BACKLOG_MONTHS = f"""WITH RECURSIVE {BILLING_CTES},
overdue AS (
    SELECT * FROM upcoming WHERE cutoff <= (SELECT max(received_at) FROM usage_events)
    UNION ALL
    SELECT strftime((billing_period || '-01')::DATE + INTERVAL 1 MONTH, '%Y-%m'),
        cutoff + INTERVAL 1 MONTH, cutoff
    FROM overdue WHERE cutoff + INTERVAL 1 MONTH <= (SELECT max(received_at) FROM usage_events)),
{invoice_lines_cte("lines", "overdue")}, {documents("issued", "lines", "lines")}
SELECT invoice_id, customer_id, billing_period, total_cents, adjustment_cents, content_hash
FROM issued"""

CLOSE_DURING_INGEST = f"""WITH {BILLING_CTES}, {REQUEST_CTES},
hasty AS (
    SELECT * REPLACE ((SELECT max(received_at) FROM ingest_requests) - INTERVAL 60 SECOND AS cutoff)
    FROM upcoming),
arrived AS (
    SELECT *, strftime(occurred_at, '%Y-%m') AS usage_period FROM (
        SELECT *, request_id IN (SELECT request_id FROM ingest_requests
            WHERE endpoint = 'single' AND received_at <= (SELECT cutoff FROM hasty)) AS before_close
        FROM deliveries ANTI JOIN usage_events USING (event_id))
    QUALIFY row_number() OVER (PARTITION BY event_id
        ORDER BY NOT before_close, received_at, request_id, event_no) = 1),
at_close AS (FROM events UNION ALL BY NAME FROM arrived WHERE before_close),
{invoice_lines_cte("lines", "hasty", "at_close")}
SELECT event_id, customer_id, meter, usage_period, quantity,
    CASE WHEN usage_period > billing_period OR received_at > cutoff THEN 'pending'
        WHEN before_close THEN 'billed' ELSE 'stranded' END AS fate,
    (SELECT sum(amount_cents)::BIGINT FROM lines l WHERE l.customer_id = a.customer_id) AS invoice_cents
FROM arrived a, hasty"""

DRAFT_INVOICE_LINES = (
    f"WITH {_NEXT_CLOSE_CTES} SELECT * EXCLUDE (customer_id, billing_period) FROM lines"
)

LATE_USAGE_ADJUSTMENTS = f"""WITH {_NEXT_CLOSE_CTES}
SELECT *, charge_after_cents - charge_before_cents AS amount_cents FROM (
    SELECT customer_id, u.meter, usage_period, quantity AS late_quantity, billed AS billed_quantity,
        {charge("billed")} AS charge_before_cents,
        {charge("(billed + quantity)")} AS charge_after_cents
    FROM lines_usage u {join_effective_plan()} WHERE usage_period < billing_period)"""

BILLING_WINDOWS = f"""WITH {BILLING_CTES}
SELECT billing_period, (billing_period || '-01')::TIMESTAMP AS period_start,
    period_start + INTERVAL 1 MONTH AS period_end, strftime(period_end, '%Y-%m') AS next_period,
    previous_cutoff, cutoff AS closed_at,
    (SELECT count(*) FROM events WHERE usage_period = billing_period AND received_at <= cutoff)
        AS on_time_events,
    (SELECT count(*) FROM events WHERE usage_period < billing_period AND received_at <= cutoff
        AND (previous_cutoff IS NULL OR received_at > previous_cutoff)) AS late_events,
    (SELECT count(*) FROM events WHERE usage_period = billing_period AND received_at > cutoff)
        AS deferred_events
FROM closes"""

EVENT_INVOICE_LINEAGE = f"""WITH {BILLING_CTES}
SELECT event_id, usage_period, billing_period,
    'inv_' || billing_period || '_' || customer_id AS invoice_id,
    CASE WHEN billing_period IS NULL THEN 'unbilled'
        WHEN billing_period = usage_period THEN 'usage' ELSE 'adjustment' END AS billed_as
FROM (SELECT *, (SELECT min(billing_period) FROM closes
    WHERE billing_period >= usage_period AND cutoff >= received_at) AS billing_period FROM events)"""

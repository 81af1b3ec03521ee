"""DuckDB reference SQL for the re-rating queries."""

from tallybook.plans.shared_sql import BILLING_CTES, invoice_lines_cte, documents

_RERATING_CTES = f"""{BILLING_CTES}, {invoice_lines_cte("lines", "closes")},
{documents("rebuilt", "lines", "lines")}, {documents("stored", "invoices", "invoice_lines")},
compared AS (
    SELECT invoice_id, customer_id, billing_period, s.content_hash AS stored_hash,
        r.content_hash AS recomputed_hash, coalesce(s.total_cents, 0) AS stored_total_cents,
        coalesce(r.total_cents, 0) AS recomputed_total_cents,
        stored_hash IS NOT DISTINCT FROM recomputed_hash AS identical,
        recomputed_total_cents - stored_total_cents AS delta_cents
    FROM stored s FULL JOIN rebuilt r USING (invoice_id, customer_id, billing_period)),
line_changes AS (
    SELECT invoice_id, kind, meter, usage_period, description, s.quantity::DECIMAL(38, 6)
        AS stored_quantity, r.quantity AS recomputed_quantity, s.amount_cents AS stored_cents,
        r.amount_cents AS recomputed_cents
    FROM (SELECT * FROM invoice_lines QUALIFY row_number() OVER (
        PARTITION BY invoice_id, kind, meter, usage_period, description ORDER BY line_no DESC) = 1) s
    FULL JOIN lines r USING (invoice_id, kind, meter, usage_period, description)
    WHERE s.quantity IS DISTINCT FROM r.quantity OR s.amount_cents IS DISTINCT FROM r.amount_cents)"""

RERATE_CLOSED_MONTHS = f"""WITH {_RERATING_CTES}
SELECT * EXCLUDE (identical),
    (SELECT count(*) FROM line_changes l WHERE l.invoice_id = c.invoice_id) AS changed_lines
FROM compared c WHERE NOT identical"""

RERATE_CHANGED_LINES = f"WITH {_RERATING_CTES} SELECT * FROM line_changes"

RERATE_SUMMARY = f"""WITH {_RERATING_CTES}
SELECT billing_period, count(invoice_id) AS invoices, count(*) FILTER (c.identical) AS identical,
    count(*) FILTER (NOT c.identical) AS changed, coalesce(sum(delta_cents), 0)::BIGINT AS delta_cents
FROM billing_periods LEFT JOIN compared c USING (billing_period) GROUP BY billing_period"""

RERATE_ONE_INVOICE = f"""WITH {_RERATING_CTES}
SELECT * EXCLUDE (customer_id, billing_period) FROM compared
WHERE invoice_id = (SELECT invoice_id FROM stored ORDER BY line_count DESC, invoice_id LIMIT 1)"""

RERATE_DELTA_CAUSES = f"""WITH {BILLING_CTES}, {invoice_lines_cte("lines", "closes")},
{invoice_lines_cte("lines_as_known", "closes", usable="created_at <= cutoff")}
SELECT *, as_known_cents - stored_cents AS data_effect_cents,
    current_cents - as_known_cents AS price_effect_cents
FROM (
    SELECT invoice_id, sum(a)::BIGINT AS stored_cents, sum(b)::BIGINT AS as_known_cents,
        sum(c)::BIGINT AS current_cents
    FROM (SELECT invoice_id, amount_cents AS a, 0 AS b, 0 AS c FROM invoice_lines
        UNION ALL SELECT invoice_id, 0, amount_cents, 0 FROM lines_as_known
        UNION ALL SELECT invoice_id, 0, 0, amount_cents FROM lines)
    GROUP BY ALL)
WHERE data_effect_cents != 0 OR price_effect_cents != 0"""

REPLAY_EVENT_LOG = f"""WITH {_RERATING_CTES}
SELECT unnest([1, 2]) AS run_no, * FROM (
    SELECT (SELECT count(*) FROM usage_events) AS events_replayed,
        count(r.content_hash) AS invoices_rebuilt, count(i.content_hash) AS stored_invoices,
        count(*) FILTER (r.content_hash IS DISTINCT FROM i.content_hash) AS mismatched,
        coalesce(list(invoice_id ORDER BY invoice_id)
            FILTER (r.content_hash IS DISTINCT FROM i.content_hash), [])[:20] AS mismatched_ids,
        sha256(coalesce(string_agg(invoice_id || '=' || r.content_hash || chr(10), ''
            ORDER BY invoice_id), '')) AS set_digest
    FROM rebuilt r FULL JOIN invoices i USING (invoice_id))"""

"""DuckDB reference SQL for the ledger queries."""

from tallybook.plans.shared_sql import (
    BILLING_CTES,
    IS_BILLED,
    cents,
    charge,
    documents,
    join_effective_plan,
)


def _format_cents(column: str) -> str:
    return f"format('${{:,}}.{{:02d}}', {column} // 100, {column} % 100)"


def _audit_rule_sql(rule_name: str, id_column: str, violations_sql: str) -> str:
    return f"""SELECT '{rule_name}' AS rule_name, count(*) AS violations, min({id_column}) AS first_id
    FROM (SELECT * FROM {violations_sql})"""


_LEDGER_CTE = "ledger AS (SELECT * FROM invoice_lines JOIN invoices USING (invoice_id))"
_CORRELATED_INVOICE_LINES = "FROM invoice_lines l WHERE l.invoice_id = i.invoice_id"
_DIGEST_LINE = "invoice_id || '=' || content_hash || chr(10)"

_DUE_AND_BILLED_CTES = f"""{BILLING_CTES}, {_LEDGER_CTE},
due AS (
    SELECT customer_id, meter, usage_period, sum(quantity) AS used
    FROM events WHERE {IS_BILLED} GROUP BY ALL),
billed AS (
    SELECT customer_id, meter, usage_period, sum(amount_cents)::BIGINT AS paid,
        sum(quantity) FILTER (kind IN ('usage', 'adjustment')) AS invoiced
    FROM ledger GROUP BY ALL)"""

INVOICE_DOCUMENTS = f"""WITH {documents("stored", "invoices", "invoice_lines")}
SELECT invoice_id, document_json, line_count, s.content_hash = i.content_hash AS hash_matches
FROM stored s JOIN invoices i USING (invoice_id)"""

INVOICE_STATEMENTS = f"""WITH {_LEDGER_CTE}
SELECT invoice_id, line_no, customer_id, rtrim(rtrim(quantity::VARCHAR, '0'), '.') AS quantity_text,
    unit_price::VARCHAR AS unit_price_text, {_format_cents("amount_cents")} AS amount_text,
    {_format_cents("total_cents")} AS total_text
FROM ledger"""

LIST_INVOICES = """
SELECT billing_period,
    row_number() OVER (PARTITION BY billing_period ORDER BY customer_id)::INT AS list_no,
    invoice_id, customer_id, i.status, total_cents, l.status AS sync_status, synced_at
FROM invoices i LEFT JOIN crm_sync_log l ON entity = 'Invoice__c' AND external_id = invoice_id
QUALIFY list_no <= 500"""

INVOICE_SET_DIGEST = f"""
SELECT coalesce(billing_period, 'all') AS billing_period, count(*) AS invoices,
    sha256(coalesce(string_agg({_DIGEST_LINE}, '' ORDER BY invoice_id), '')) AS set_digest
FROM invoices i GROUP BY ROLLUP (i.billing_period)"""

INVOICE_BUCKET_CHECKSUMS = f"""
SELECT billing_period, ('0x' || sha256(invoice_id)[1:7])::INT % 256 AS bucket, count(*) AS invoices,
    sum(('0x' || sha[1:10])::BIGINT::HUGEINT * 1099511627776
        + ('0x' || sha[11:20])::BIGINT)::DECIMAL(38, 0) AS checksum
FROM (SELECT *, sha256({_DIGEST_LINE}) AS sha FROM invoices) GROUP BY ALL"""

_EVENT_RULES = {
    "event_repeated": "usage_events QUALIFY count(*) OVER (PARTITION BY event_id) > 1",
    "event_negative": "usage_events WHERE quantity < 0",
}
_INVOICE_RULES = {
    "invoice_repeated": "invoices QUALIFY count(*) OVER (PARTITION BY customer_id, billing_period) > 1",
    "unknown_period": "invoices ANTI JOIN billing_periods USING (billing_period)",
    "no_lines": "invoices ANTI JOIN invoice_lines USING (invoice_id)",
    "total_not_sum": f"""invoices i
        WHERE total_cents != (SELECT coalesce(sum(amount_cents), 0) {_CORRELATED_INVOICE_LINES})""",
    "line_gaps": f"""invoices i
        WHERE (SELECT list_sort(list(line_no)) != range(1, count(*) + 1) {_CORRELATED_INVOICE_LINES})""",
    "orphan_line": "invoice_lines ANTI JOIN invoices USING (invoice_id)",
    "bad_line": """invoice_lines
        WHERE amount_cents < 0 OR kind NOT IN ('usage', 'minimum', 'adjustment')""",
    "line_arithmetic": f"invoice_lines WHERE amount_cents != {cents('quantity', 'unit_price')}",
}
AUDIT_LEDGER = "\nUNION ALL\n".join(
    [
        _audit_rule_sql(name, "event_id", violations_sql)
        for name, violations_sql in _EVENT_RULES.items()
    ]
    + [
        _audit_rule_sql(name, "invoice_id", violations_sql)
        for name, violations_sql in _INVOICE_RULES.items()
    ]
)

_CONSTRAINTS = {
    ("price_plans", "meter, effective_from"): {
        "bad_model": """(pricing_model, unit_price IS NULL, tiers IS NULL)
            NOT IN (('flat', false, true), ('graduated', true, false))""",
        "negative_minimum": "min_commit_cents < 0",
    },
    ("billing_periods", "billing_period"): {
        "bad_month": "len(billing_period) != 7 OR try_strptime(billing_period, '%Y-%m') IS NULL",
        "closed_early": "closed_at < try_strptime(billing_period, '%Y-%m') + INTERVAL 1 MONTH",
    },
    ("invoices", "invoice_id"): {
        "bad_id": "invoice_id != 'inv_' || billing_period || '_' || customer_id",
        "negative_total": "total_cents < 0",
    },
    ("invoice_lines", "invoice_id, line_no"): {"negative_quantity": "quantity < 0"},
    ("crm_sync_log", "entity, external_id"): {
        "bad_status": "status NOT IN ('ok', 'failed')"
    },
    ("crm_accounts", "external_id"): {"no_crm_id": "coalesce(crm_id, '') = ''"},
    ("crm_usage_summaries", "external_id"): {"no_crm_id": "coalesce(crm_id, '') = ''"},
    ("crm_invoices", "external_id"): {"no_crm_id": "coalesce(crm_id, '') = ''"},
}
AUDIT_TABLE_CONSTRAINTS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS rule_name, count(*) AS violations,
        min(concat_ws('/', {key})) AS first_id
    FROM (SELECT *, count(*) OVER (PARTITION BY {key}) AS copies FROM {table}) WHERE {violation_predicate}"""
    for (table, key), rules in _CONSTRAINTS.items()
    for name, violation_predicate in {"key_repeated": "copies > 1", **rules}.items()
)

BILLED_QUANTITY_PROOF = f"""WITH {_DUE_AND_BILLED_CTES}
SELECT customer_id, meter, usage_period, coalesce(used, 0) AS event_quantity,
    coalesce(invoiced, 0) AS ledger_quantity, event_quantity - ledger_quantity AS gap_quantity
FROM due FULL JOIN billed USING (customer_id, meter, usage_period) WHERE gap_quantity != 0"""

BILLING_TRUE_UP = f"""WITH {_DUE_AND_BILLED_CTES}
SELECT customer_id, meter, usage_period, coalesce(owed, 0) AS due_cents,
    coalesce(paid, 0) AS billed_cents, due_cents - billed_cents AS true_up_cents
FROM (SELECT u.*, {charge("used")} AS owed FROM due u {join_effective_plan()})
FULL JOIN billed USING (customer_id, meter, usage_period) WHERE true_up_cents != 0"""

REVENUE_BY_USAGE_MONTH = f"""WITH {_LEDGER_CTE}
SELECT meter, usage_period, billing_period, count(DISTINCT customer_id) AS customers,
    sum(if(kind = 'usage', amount_cents, 0))::BIGINT AS usage_cents,
    sum(if(kind = 'minimum', amount_cents, 0))::BIGINT AS minimum_cents,
    sum(if(kind = 'adjustment', amount_cents, 0))::BIGINT AS adjustment_cents,
    sum(sum(amount_cents)) OVER (PARTITION BY meter, usage_period ORDER BY billing_period)::BIGINT
        AS cumulative_cents
FROM ledger GROUP BY meter, usage_period, billing_period"""

MINIMUM_COMMIT_REPORT = f"""WITH RECURSIVE {_LEDGER_CTE},
short AS (
    SELECT DISTINCT customer_id, meter, (billing_period || '-01')::TIMESTAMP AS month
    FROM ledger WHERE kind = 'minimum'),
runs AS (
    SELECT *, 1::BIGINT AS months FROM short
    UNION ALL
    SELECT s.*, months + 1 FROM runs r JOIN short s USING (customer_id, meter)
    WHERE s.month = r.month + INTERVAL 1 MONTH)
SELECT customer_id, meter, count(DISTINCT invoice_id) AS billed_months,
    count(DISTINCT invoice_id) FILTER (kind = 'minimum') AS short_months,
    sum(if(kind = 'usage', amount_cents, 0))::BIGINT AS usage_cents,
    sum(if(kind = 'minimum', amount_cents, 0))::BIGINT AS shortfall_cents, longest_short_run
FROM ledger JOIN (SELECT customer_id, meter, max(months) AS longest_short_run FROM runs GROUP BY ALL)
USING (customer_id, meter) WHERE kind IN ('usage', 'minimum') GROUP BY ALL"""

TOP_CUSTOMERS_BY_REVENUE = """
SELECT i.billing_period, row_number() OVER (PARTITION BY i.billing_period
        ORDER BY i.total_cents DESC, i.customer_id)::INT AS place,
    i.customer_id, i.total_cents,
    i.total_cents / nullif(sum(i.total_cents) OVER (PARTITION BY i.billing_period), 0)
        AS revenue_share,
    i.total_cents - before.total_cents AS change_cents
FROM invoices i LEFT JOIN invoices before ON before.customer_id = i.customer_id
    AND before.billing_period = strftime((i.billing_period || '-01')::DATE - 1, '%Y-%m')
QUALIFY place <= 20"""

TRACE_DISPUTED_EVENTS = f"""WITH {BILLING_CTES},
disputed AS (
    SELECT *, sum(quantity) OVER (PARTITION BY customer_id, meter, hour_start) AS hour_quantity,
        sum(quantity) OVER (PARTITION BY customer_id, meter, usage_period) AS month_quantity
    FROM events
    QUALIFY row_number() OVER (PARTITION BY meter, usage_period ORDER BY quantity DESC, event_id) = 1),
due AS (
    SELECT *, (SELECT min(billing_period) FROM closes
        WHERE billing_period >= usage_period AND cutoff >= received_at) AS billing_period
    FROM disputed),
sums AS (
    SELECT invoice_id, meter, usage_period, sum(amount_cents)::BIGINT AS cents,
        sum(quantity) FILTER (kind IN ('usage', 'adjustment')) AS units
    FROM invoice_lines GROUP BY ALL)
SELECT event_id, customer_id, meter, usage_period, quantity, hour_quantity, month_quantity, invoice_id,
    if(invoice_id IS NULL, NULL, coalesce(units, 0)) AS billed_quantity,
    if(invoice_id IS NULL, NULL, coalesce(cents, 0)) AS billed_cents
FROM due LEFT JOIN invoices USING (customer_id, billing_period)
LEFT JOIN sums USING (invoice_id, meter, usage_period)"""

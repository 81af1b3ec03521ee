"""DuckDB specifications of the CRM queries."""

from tallybook.plans.shared_sql import (
    BILLING_CTES,
    CRM_COMPARISON_CTES,
    REQUEST_CTES,
    SYNC_STATE_CTES,
    invoice_lines_cte,
    documents,
    ledger_records_ctes,
)

_STATE_CTES = f"{ledger_records_ctes()}, {CRM_COMPARISON_CTES}, {SYNC_STATE_CTES}"
_IS_LATEST_MONTH = "month = (SELECT max(billing_period) FROM billing_periods)"

_UPLOAD_CTES = r"""jobs AS (SELECT DISTINCT * FROM crm_bulk_jobs),
file_rows AS (
    SELECT job_id, entity, failed, generate_subscripts(lines, 1) AS row_no, unnest(lines) AS line
    FROM (SELECT job_id, entity, failed,
        regexp_extract_all(if(failed, failed_csv, success_csv), '("[^"]*"|[^"\r\n])+') AS lines
        FROM (SELECT *, unnest([false, true]) AS failed FROM jobs))),
file_cells AS (
    SELECT *, [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line || ',', '(("[^"]*")+|[^",]*),', 1)] AS cells
    FROM file_rows),
results AS (
    SELECT job_id, failed, r.cells[list_position(h.cells, CASE r.entity
            WHEN 'Account' THEN 'Billing_Customer_Id__c'
            WHEN 'Usage_Summary__c' THEN 'External_Key__c' ELSE 'Invoice_Ext_Id__c' END)]
            AS external_id,
        r.cells[list_position(h.cells, 'sf__Id')] AS id,
        r.cells[list_position(h.cells, 'sf__Created')] AS is_new,
        r.cells[list_position(h.cells, 'sf__Error')] AS message
    FROM file_cells r JOIN file_cells h USING (job_id, failed) WHERE h.row_no = 1 AND r.row_no > 1
    QUALIFY row_number() OVER (PARTITION BY job_id, external_id
        ORDER BY failed DESC, r.row_no DESC) = 1),
uploads AS (
    SELECT job_id, external_id, entity, failed IS FALSE AS success,
        coalesce(success AND lower(is_new) = 'true', false) AS created,
        if(success, id, nullif(id, '')) AS crm_id,
        CASE WHEN failed THEN message WHEN failed IS NULL THEN 'not processed' END AS error_text,
        payload_hash, finished_at
    FROM (SELECT job_id, entity, finished_at, unnest(sent, recursive := true) FROM jobs)
    LEFT JOIN results USING (job_id, external_id))"""

CRM_PENDING_RECORDS = f"""WITH {ledger_records_ctes()}
SELECT entity, external_id, payload, r.payload_hash,
    CASE WHEN l.status IS NULL THEN 'new' WHEN l.status = 'failed' THEN 'failed'
        ELSE 'changed' END AS reason
FROM records r LEFT JOIN crm_sync_log l USING (entity, external_id)
WHERE (l.status = 'ok' AND l.payload_hash = r.payload_hash) IS NOT TRUE"""

SYNC_LEDGER_TO_CRM = f"""WITH {_STATE_CTES},
steps AS (
    SELECT month, entity, is_orphan, NOT is_current AND NOT EXISTS (FROM sync_state e
        WHERE e.entity = s.entity AND e.external_id = s.external_id AND e.month < s.month
        AND NOT e.is_orphan) AS goes
    FROM sync_state s)
SELECT month AS billing_period, entity, count(*) FILTER (goes) AS sent,
    count(*) FILTER (NOT goes) AS skipped, count(*) FILTER (goes AND is_orphan) AS failed
FROM (SELECT billing_period AS month, unnest((SELECT list(entity) FROM entities)) AS entity
    FROM billing_periods)
LEFT JOIN steps USING (month, entity) GROUP BY ALL"""

FORCE_RESYNC_CRM = f"""WITH {_STATE_CTES}
SELECT DISTINCT entity, external_id, crm_id IS NULL AS created, crm_id AS kept_crm_id,
    is_current AS logged_current
FROM sync_state"""

SYNC_RESUME_AFTER_OUTAGE = f"""WITH {_STATE_CTES},
due AS (SELECT * FROM sync_state WHERE {_IS_LATEST_MONTH}),
steps AS (
    SELECT * FROM (SELECT entity, unnest([1, 2, 3, 4, 5]) AS attempt_no,
        if(entity = 'Account', 1, 2) AS first_attempt FROM entities)
    WHERE attempt_no >= first_attempt
        AND (attempt_no <= 2 OR EXISTS (FROM due WHERE is_orphan AND NOT is_current)))
SELECT attempt_no, entity, count(*) FILTER (goes) AS sent,
    count(external_id) FILTER (NOT goes) AS skipped, count(*) FILTER (goes AND is_orphan) AS failed
FROM (SELECT *, NOT is_current AND (is_orphan OR attempt_no = first_attempt) AS goes
    FROM steps LEFT JOIN due USING (entity))
GROUP BY ALL"""

CRM_UPSERT_RECORDS = f"""WITH {ledger_records_ctes()}
SELECT external_id,
    CASE WHEN r.entity IS NULL THEN 'untouched' WHEN parent_id IS NULL THEN 'failed'
        WHEN c.crm_id IS NULL THEN 'created' ELSE 'updated' END AS outcome,
    c.crm_id AS kept_crm_id, coalesce(parent_id, c.account_id) AS account_id,
    if(parent_id IS NULL, c.meter, r.meter) AS meter,
    if(parent_id IS NULL, c.usage_period, r.usage_period) AS usage_period,
    if(parent_id IS NULL, c.quantity, r.quantity)::DECIMAL(38, 6) AS quantity
FROM (SELECT *, (SELECT crm_id FROM crm_accounts a WHERE a.external_id = parent_customer) AS parent_id
    FROM records WHERE entity = 'Usage_Summary__c') r
FULL JOIN crm_usage_summaries c USING (external_id)"""

CRM_EXPORT_CSV = f"""WITH {ledger_records_ctes()}
SELECT entity, external_id, array_to_string([if(contains(v, ','), '"' || v || '"', v) FOR v IN
    CASE entity WHEN 'Account' THEN [external_id, account_name]
        WHEN 'Usage_Summary__c' THEN [external_id, parent_customer, meter, usage_period, quantity]
        ELSE [external_id, parent_customer, billing_period, total, status] END], ',') AS csv_line
FROM monthly_records WHERE {_IS_LATEST_MONTH}"""

CRM_FETCH_RECORDS = """
SELECT c.external_id, c.crm_id, billing_period, status, total::DECIMAL(38, 2) AS total,
    a.external_id AS parent_customer, account_name AS parent_name
FROM crm_invoices c LEFT JOIN crm_accounts a ON a.crm_id = c.account_id
WHERE c.external_id IN (SELECT invoice_id FROM invoices)"""

CRM_BULK_OUTCOMES = (
    f"WITH {_UPLOAD_CTES} SELECT * EXCLUDE (payload_hash, finished_at) FROM uploads"
)

SYNC_LOG_MERGE = f"""WITH {_UPLOAD_CTES}
SELECT * EXCLUDE (job_id) FROM (
    SELECT * FROM crm_sync_log UNION ALL BY NAME
    SELECT entity, external_id, payload_hash, if(success, 'ok', 'failed') AS status, crm_id,
        error_text, finished_at AS synced_at, job_id FROM uploads)
QUALIFY row_number() OVER (PARTITION BY entity, external_id
    ORDER BY synced_at DESC, job_id DESC NULLS LAST) = 1"""

CRM_DEAD_LETTERS = f"""WITH {_UPLOAD_CTES}
SELECT entity, external_id, count(*) AS failed_attempts, min(finished_at) AS first_failed_at,
    max(finished_at) AS last_failed_at, last(error_text ORDER BY finished_at, job_id) AS last_error
FROM (SELECT * FROM uploads QUALIFY NOT bool_or(success)
    OVER (PARTITION BY entity, external_id ORDER BY finished_at DESC, job_id DESC))
GROUP BY ALL HAVING failed_attempts >= 5"""

RECONCILE_CRM = f"""WITH {_STATE_CTES}
SELECT b.billing_period, count(external_id) AS checked,
    count(*) FILTER (drifted AND crm_id IS NULL) AS missing,
    count(crm_id) FILTER (drifted) AS mismatched, count(*) FILTER (drifted) AS drift,
    coalesce(sum(ledger_cents), 0)::BIGINT AS ledger_total_cents,
    coalesce(sum(crm_cents), 0)::BIGINT AS crm_total_cents
FROM billing_periods b LEFT JOIN standing ON month = b.billing_period GROUP BY ALL"""

REPAIR_CRM_DRIFT = f"""WITH {_STATE_CTES}
SELECT entity, count(external_id) AS checked, count(*) FILTER (drifted) AS drift_before,
    count(synced_at) FILTER (drifted) AS log_rows_removed,
    count(*) FILTER (drifted OR NOT is_current) AS sent,
    count(*) FILTER (drifted AND s.crm_id IS NULL) AS created, 0::BIGINT AS drift_after
FROM entities LEFT JOIN (SELECT DISTINCT * EXCLUDE (month) FROM logged) s USING (entity)
LEFT JOIN crm_sync_log USING (entity, external_id) GROUP BY entity"""

CRM_FIELD_DIFFERENCES = f"WITH {_STATE_CTES} SELECT * FROM differences"

LEDGER_VS_CRM_TOTALS = """
SELECT coalesce(b.billing_period, 'all') AS billing_period,
    coalesce(sum(total_cents), 0)::BIGINT AS ledger_cents,
    coalesce(sum(held), 0)::BIGINT AS crm_cents,
    coalesce(sum(total_cents) FILTER (held IS NULL), 0)::BIGINT AS missing_cents,
    coalesce(sum(total_cents - held), 0)::BIGINT AS edited_cents,
    ledger_cents = crm_cents AS totals_match
FROM billing_periods b LEFT JOIN invoices i ON i.billing_period = b.billing_period
LEFT JOIN (SELECT external_id, (total::DECIMAL(36, 2) * 100)::BIGINT AS held FROM crm_invoices)
    ON external_id = invoice_id
GROUP BY ROLLUP (b.billing_period)"""

CRM_RECORD_COUNTS = f"""WITH {_STATE_CTES}
SELECT entity, (SELECT count(*) FROM crm WHERE entity = e.entity) AS records,
    (SELECT count(*) FROM crm ANTI JOIN records USING (entity, external_id)
        WHERE entity = e.entity) AS not_in_ledger,
    (SELECT count(*) FROM crm
        WHERE entity = e.entity AND entity != 'Account' AND parent_customer IS NULL) AS without_parent,
    (SELECT count(*) FROM crm_sync_log ANTI JOIN crm USING (entity, external_id)
        WHERE entity = e.entity AND status = 'ok') AS lost
FROM entities e"""

MONTH_END_RUN = f"""WITH {BILLING_CTES}, {invoice_lines_cte("lines", "upcoming")},
{documents("issued", "lines", "lines")},
all_invoices AS (FROM invoices UNION ALL BY NAME SELECT *, 'finalized' AS status FROM issued),
all_lines AS (FROM invoice_lines UNION ALL BY NAME FROM lines),
{ledger_records_ctes("all_invoices", "all_lines")}, {CRM_COMPARISON_CTES}, {SYNC_STATE_CTES}
SELECT (SELECT billing_period FROM upcoming) AS billing_period,
    (SELECT count(*) FROM issued) AS invoices,
    (SELECT coalesce(sum(total_cents), 0)::BIGINT FROM issued) AS total_cents,
    (SELECT count(*) FROM lines WHERE kind = 'adjustment') AS adjustment_lines,
    count(*) FILTER (NOT is_current) AS sent, count(*) FILTER (is_current) AS skipped,
    count(*) FILTER (NOT is_current AND is_orphan) AS failed,
    count(*) FILTER (NOT written AND crm_id IS NULL) AS missing,
    count(crm_id) FILTER (NOT written AND drifted) AS mismatched,
    coalesce(sum(if(written, ledger_cents, crm_cents)), 0)::BIGINT AS crm_total_cents
FROM (SELECT *, NOT is_current AND NOT is_orphan AS written FROM sync_state
    WHERE month = (SELECT billing_period FROM upcoming))"""

REQUESTS_TO_CRM_END_TO_END = f"""WITH {BILLING_CTES}, {REQUEST_CTES},
now AS (SELECT * REPLACE ((SELECT max(received_at) FROM grown_store) AS cutoff) FROM upcoming),
{invoice_lines_cte("lines", "now", events="grown_store")}, {documents("issued", "lines", "lines")}
SELECT invoice_id, customer_id, total_cents, adjustment_cents, content_hash,
    total_cents AS crm_total_cents
FROM issued"""

CRM_UPLOAD_PREFLIGHT = f"""WITH {ledger_records_ctes()},
fields AS (
    SELECT entity, external_id, field_name, payload ->> field_name AS field_value
    FROM (SELECT *, unnest(json_keys(payload)) AS field_name FROM records))
SELECT entity, external_id, field_name, CASE
        WHEN field_name IN ('Billing_Customer_Id__c', 'Meter__c') AND length(field_value) > 64
            OR field_name = 'External_Key__c' AND length(field_value) > 255
            OR field_name = 'Invoice_Ext_Id__c' AND length(field_value) > 100
            OR field_name = 'Period__c' AND length(field_value) > 7 THEN 'too_long'
        WHEN field_name = 'Quantity__c' AND abs(try_cast(field_value AS DECIMAL(38, 6))) >= 1000000000000
            OR field_name = 'Total__c' AND abs(try_cast(field_value AS DECIMAL(38, 2))) >= 100000000000000
            THEN 'out_of_range'
        WHEN field_name = 'Status__c' AND field_value NOT IN ('Draft', 'Finalized', 'Void') THEN 'not_allowed'
    END AS fault, field_value
FROM fields WHERE fault IS NOT NULL"""

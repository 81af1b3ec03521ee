"""Shared CTEs and expressions for the DuckDB reference SQL.

These implement the billing rules directly, per month and per tier, without the optimizations
used by the Spark operators. Monetary arithmetic uses integer millionths.
"""


def cents(quantity: str, price: str) -> str:
    """Return SQL for quantity times price, rounded half up to cents."""
    return f"(({cost_in_trillionths(quantity, price)} + 5000000000) // 10000000000)::BIGINT"


def cost_in_trillionths(quantity: str, price: str) -> str:
    return f"(({quantity}) * 1000000)::HUGEINT * (({price}) * 1000000)::HUGEINT"


def share(quantity: str, tier: str = "t") -> str:
    """Return SQL for the portion of a quantity that falls within a tier."""
    return (
        f"greatest(least({quantity}, coalesce({tier}.hi, {quantity})) - {tier}.lo, 0)"
    )


def usage_cost(quantity: str, plan_alias: str = "p") -> str:
    return f"list_sum([{cents(share(quantity, 'x'), 'x.price')} FOR x IN {plan_alias}.tiers])"


def charge(quantity: str, plan_alias: str = "p") -> str:
    """Return SQL for a quantity's charge in cents under the joined plan (null if no plan matched)."""
    return f"""(CASE WHEN {plan_alias}.meter IS NULL THEN NULL WHEN {quantity} = 0 THEN 0
        ELSE greatest({plan_alias}.min_commit_cents, {usage_cost(quantity, plan_alias)}) END)::BIGINT"""


def join_effective_plan(
    usage_alias: str = "u", plans: str = "plans", alias: str = "p"
) -> str:
    """Build an as-of join to the plan in effect at the start of each row's ``usage_period``."""
    return f"""ASOF LEFT JOIN {plans} {alias} ON {usage_alias}.meter = {alias}.meter
        AND ({usage_alias}.usage_period || '-01')::DATE >= {alias}.effective_from"""


def typed_plans_cte(
    name: str, source: str, only: str = "spelled[1].unit_price IS NOT NULL"
) -> str:
    """Build a plans CTE with ``tiers`` parsed into a numbered list, excluding unpriced plans by default."""
    return f"""{name} AS (
    SELECT * EXCLUDE (spelled, tiers), [{{
        'tier_no': i::INT,
        'lo': (CASE WHEN i = 1 THEN '0' ELSE spelled[i - 1].up_to END)::DECIMAL(20, 6),
        'hi': spelled[i].up_to::DECIMAL(20, 6),
        'price': spelled[i].unit_price::DECIMAL(20, 6),
        'label': CASE WHEN pricing_model = 'flat' THEN 'flat' ELSE 'tier ('
            || CASE WHEN i = 1 THEN '0' ELSE spelled[i - 1].up_to END
            || ', ' || coalesce(spelled[i].up_to, 'inf') || ']' END
    }} FOR i IN range(1, len(spelled) + 1)] AS tiers
    FROM (SELECT *, CASE WHEN pricing_model = 'flat'
        THEN [{{'up_to': NULL::VARCHAR, 'unit_price': unit_price::VARCHAR}}]
        ELSE from_json(tiers, '[{{"up_to": "VARCHAR", "unit_price": "VARCHAR"}}]') END AS spelled
        FROM {source})
    WHERE {only})"""


def invoice_lines_cte(
    name: str, closes: str, events: str = "events", usable: str = "true"
) -> str:
    """Build the invoice line CTEs for ``closes (billing_period, cutoff, previous_cutoff)``.

    Only plans that satisfy the ``usable`` predicate are considered.
    """
    return f"""{name}_usage AS (
    SELECT c.billing_period, c.cutoff, customer_id, meter, usage_period,
        coalesce(sum(quantity) FILTER (was_billed), 0) AS billed,
        sum(quantity) FILTER (NOT was_billed) AS quantity
    FROM {closes} c
    JOIN {events} e ON usage_period <= c.billing_period AND received_at <= cutoff,
    LATERAL (SELECT usage_period < c.billing_period
        AND coalesce(received_at <= previous_cutoff, false) AS was_billed)
    GROUP BY ALL HAVING bool_or(NOT was_billed)),
{name}_priced AS (
    SELECT u.*, p FROM {name}_usage u
    JOIN plans p ON p.meter = u.meter AND effective_from <= (usage_period || '-01')::DATE
        AND {usable}
    QUALIFY row_number() OVER (PARTITION BY billing_period, customer_id, u.meter, usage_period
        ORDER BY effective_from DESC) = 1),
{name} AS (
    SELECT 'inv_' || billing_period || '_' || customer_id AS invoice_id, customer_id, billing_period,
        row_number() OVER (PARTITION BY billing_period, customer_id
            ORDER BY kind = 'adjustment', usage_period, meter, kind = 'minimum', tier_no)::INT
            AS line_no,
        kind, meter, usage_period, meter || ': ' || label AS description,
        part::DECIMAL(38, 6) AS quantity, price::DECIMAL(20, 6) AS unit_price,
        amount::BIGINT AS amount_cents
    FROM (
        SELECT *, 'usage' AS kind, t.tier_no, t.label, {share("quantity")} AS part, t.price,
            {cents(share("quantity"), "t.price")} AS amount
        FROM (SELECT *, unnest(p.tiers) AS t FROM {name}_priced)
        WHERE usage_period = billing_period AND quantity > t.lo
        UNION ALL BY NAME
        SELECT *, 'minimum' AS kind, 'minimum commit shortfall' AS label, 1 AS part,
            (p.min_commit_cents - {usage_cost("quantity")})::BIGINT AS amount, amount * 0.01 AS price
        FROM {name}_priced WHERE usage_period = billing_period AND amount > 0
        UNION ALL BY NAME
        SELECT *, 'adjustment' AS kind, 'late usage for ' || usage_period AS label, quantity AS part,
            {charge("(billed + quantity)")} - {charge("billed")} AS amount
        FROM {name}_priced WHERE usage_period < billing_period))"""


def documents(name: str, headers: str, lines: str) -> str:
    """Build a CTE with the totals, JSON document and content hash of each invoice in ``headers``."""
    return f"""{name} AS (
    SELECT *, sha256(document_json) AS content_hash FROM (
        SELECT invoice_id, h.customer_id, h.billing_period, count(line_no) AS line_count,
            coalesce(sum(amount_cents), 0)::BIGINT AS total_cents,
            coalesce(sum(amount_cents) FILTER (kind = 'adjustment'), 0)::BIGINT AS adjustment_cents,
            '{{"currency":"USD","customer_id":"' || h.customer_id || '","id":"' || invoice_id
            || '","lines":[' || coalesce(string_agg(
                '{{"amount_cents":' || amount_cents || ',"description":"' || description
                || '","kind":"' || kind || '","line_no":' || place || ',"meter":"' || meter
                || '","quantity":"' || quantity || '","unit_price":'
                || coalesce('"' || unit_price || '"', 'null')
                || ',"usage_period":"' || usage_period || '"}}', ',' ORDER BY line_no), '')
            || '],"period":"' || h.billing_period || '","total_cents":'
            || coalesce(sum(amount_cents), 0) || '}}' AS document_json
        FROM (SELECT DISTINCT invoice_id, customer_id, billing_period FROM {headers}) h
        LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY line_no) AS place
            FROM {lines}) l USING (invoice_id)
        GROUP BY invoice_id, h.customer_id, h.billing_period))"""


def ledger_records_ctes(
    invoices: str = "invoices", lines: str = "invoice_lines"
) -> str:
    """Build the CTEs ``monthly_records`` (one row per month and record) and ``records`` (deduplicated)."""
    parent_json_prefix = (
        """'{"Account__r": {"Billing_Customer_Id__c": "' || customer_id || '"}, '"""
    )
    return f"""measured AS (
    SELECT i.billing_period AS month, i.customer_id, meter, usage_period,
        sum(quantity) OVER (PARTITION BY i.customer_id, meter, usage_period)::VARCHAR AS quantity
    FROM {lines} l JOIN {invoices} i USING (invoice_id) WHERE kind IN ('usage', 'adjustment')),
monthly_records AS (
    SELECT *, sha256(payload) AS payload_hash FROM (
        SELECT DISTINCT billing_period AS month, 'Account' AS entity, customer_id AS external_id,
            customer_id AS account_name,
            '{{"Billing_Customer_Id__c": "' || customer_id || '", "Name": "' || customer_id || '"}}'
                AS payload
        FROM {invoices}
        UNION ALL BY NAME
        SELECT DISTINCT month, 'Usage_Summary__c' AS entity,
            customer_id || ':' || meter || ':' || usage_period AS external_id,
            customer_id AS parent_customer, meter, usage_period, quantity,
            {parent_json_prefix} || '"External_Key__c": "' || external_id || '", "Meter__c": "' || meter
                || '", "Period__c": "' || usage_period || '", "Quantity__c": "' || quantity || '"}}'
                AS payload
        FROM measured
        UNION ALL BY NAME
        SELECT month, 'Invoice__c' AS entity, invoice_id AS external_id,
            customer_id AS parent_customer, month AS billing_period, total, shown AS status,
            {parent_json_prefix} || '"Invoice_Ext_Id__c": "' || invoice_id || '", "Period__c": "' || month
                || '", "Status__c": "' || shown || '", "Total__c": "' || total || '"}}' AS payload
        FROM (SELECT *, billing_period AS month,
            printf('%d.%02d', total_cents // 100, total_cents % 100) AS total,
            upper(status[1]) || lower(status[2:]) AS shown FROM {invoices}))),
records AS (SELECT DISTINCT * EXCLUDE (month) FROM monthly_records)"""


EVENTS_CTE = """events AS (
    SELECT *, strftime(occurred_at, '%Y-%m') AS usage_period,
        date_trunc('hour', occurred_at) AS hour_start, occurred_at::DATE AS usage_day
    FROM usage_events)"""

MONTHLY_USAGE_CTE = """usage AS (
    SELECT customer_id, meter, usage_period, sum(quantity) AS quantity, count(*) AS events
    FROM events GROUP BY ALL)"""

PLANS_CTE = typed_plans_cte("plans", "price_plans")

PERIOD_CLOSE_CTES = """closes AS (
    SELECT billing_period, closed_at AS cutoff,
        lag(closed_at) OVER (ORDER BY billing_period) AS previous_cutoff
    FROM billing_periods),
latest AS (
    SELECT *, (billing_period || '-01')::TIMESTAMP AS start FROM closes
    ORDER BY billing_period DESC LIMIT 1),
upcoming AS (
    SELECT strftime(start + INTERVAL 1 MONTH, '%Y-%m') AS billing_period,
        start + INTERVAL 2 MONTH + INTERVAL 48 HOUR AS cutoff, latest.cutoff AS previous_cutoff
    FROM latest)"""

BILLING_CTES = f"{EVENTS_CTE},\n{MONTHLY_USAGE_CTE},\n{PLANS_CTE},\n{PERIOD_CLOSE_CTES}"

IS_BILLED = """(usage_period <= (SELECT billing_period FROM latest)
    AND received_at <= (SELECT cutoff FROM latest))"""

REQUEST_CTES = r"""bodies AS (
    SELECT request_id, received_at, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN NULL
        WHEN endpoint = 'single' THEN [doc]
        WHEN json_keys(doc) = ['events'] AND json_array_length(doc, '$.events') > 0
            THEN json_extract(doc, '$.events[*]') END AS offered
    FROM (SELECT DISTINCT request_id, received_at, endpoint, CASE WHEN json_valid(body)
        THEN regexp_replace(body, '("quantity"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '\1"\2"', 'g')::JSON
        END AS doc FROM ingest_requests)),
offered_texts AS (
    SELECT request_id, received_at, event_no, coalesce(json_type(e) = 'OBJECT', false) AS is_object,
        NOT list_has_all(names, json_keys(e)) AS has_unknown,
        [CASE WHEN json_type(e, n) = 'VARCHAR' THEN json_extract_string(e, n) END FOR n IN names] AS f
    FROM (SELECT request_id, received_at, unnest(offered) AS e,
        generate_subscripts(offered, 1)::INT AS event_no,
        ['event_id', 'customer_id', 'meter', 'quantity', 'occurred_at'] AS names FROM bodies)),
offered_events AS (
    SELECT request_id, received_at, event_no, is_object, has_unknown,
        CASE WHEN regexp_full_match(f[1], '[A-Za-z0-9_.:-]{1,200}') THEN f[1] END AS event_id,
        CASE WHEN regexp_full_match(f[2], '[A-Za-z0-9_.-]{1,64}') THEN f[2] END AS customer_id,
        CASE WHEN regexp_full_match(f[3], '[A-Za-z0-9_.-]{1,64}') THEN f[3] END AS meter,
        CASE WHEN regexp_full_match(f[4], '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND try_cast(f[4] AS DECIMAL(38, 22)) = try_cast(f[4] AS DECIMAL(20, 6))
            AND try_cast(f[4] AS DECIMAL(20, 6)) >= 0 THEN f[4]::DECIMAL(20, 6) END AS quantity,
        CASE WHEN regexp_full_match(f[5],
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)')
            THEN make_timestamp(epoch_us(try_cast(f[5] AS TIMESTAMPTZ))) END AS occurred_at
    FROM offered_texts),
faults AS (
    SELECT request_id, 0 AS event_no, 'body' AS fault FROM bodies WHERE offered IS NULL
    UNION ALL
    SELECT * FROM (SELECT request_id, event_no, unnest(CASE WHEN NOT is_object THEN ['not_object']
        ELSE [if(has_unknown, 'unknown_field', NULL), if(event_id IS NULL, 'event_id', NULL),
            if(customer_id IS NULL, 'customer_id', NULL), if(meter IS NULL, 'meter', NULL),
            if(quantity IS NULL, 'quantity', NULL), if(occurred_at IS NULL, 'occurred_at', NULL)]
        END) AS fault FROM offered_events) WHERE fault IS NOT NULL),
requests AS (
    SELECT request_id, received_at,
        CASE WHEN request_id IN (SELECT request_id FROM faults) THEN 'invalid'
            WHEN len(offered) > 5000 THEN 'too_large' ELSE 'ok' END AS outcome
    FROM bodies),
deliveries AS (
    SELECT event_id, customer_id, meter, quantity, occurred_at, received_at, request_id, event_no,
        row_number() OVER (PARTITION BY event_id ORDER BY received_at, request_id, event_no) = 1
            AND event_id NOT IN (SELECT event_id FROM usage_events) AS is_new
    FROM offered_events WHERE request_id IN (SELECT request_id FROM requests WHERE outcome = 'ok')),
new_events AS (SELECT * EXCLUDE (request_id, event_no, is_new) FROM deliveries WHERE is_new),
grown_store AS (
    SELECT *, strftime(occurred_at, '%Y-%m') AS usage_period
    FROM (SELECT *, false AS is_new FROM usage_events UNION ALL BY NAME
        SELECT *, true AS is_new FROM new_events))"""

# Requires the ``records`` CTE. ``differences`` has one row per missing record and per mismatched field.
CRM_COMPARISON_CTES = """entities AS (
    SELECT unnest(['Account', 'Usage_Summary__c', 'Invoice__c']) AS entity),
crm AS (
    SELECT 'Account' AS entity, * FROM crm_accounts
    UNION ALL BY NAME
    SELECT c.*, a.external_id AS parent_customer FROM (
        SELECT 'Usage_Summary__c' AS entity,
            * REPLACE (quantity::DECIMAL(38, 6)::VARCHAR AS quantity) FROM crm_usage_summaries
        UNION ALL BY NAME
        SELECT 'Invoice__c' AS entity,
            * REPLACE (total::DECIMAL(38, 2)::VARCHAR AS total) FROM crm_invoices) c
    LEFT JOIN crm_accounts a ON a.crm_id = c.account_id),
differences AS (
    SELECT entity, external_id, 'missing' AS field_name, NULL AS ledger_value, NULL AS crm_value
    FROM records ANTI JOIN crm USING (entity, external_id)
    UNION ALL
    SELECT * FROM (
        SELECT entity, external_id,
            unnest(['account_name', 'parent_customer', 'meter', 'usage_period', 'quantity',
                'billing_period', 'total', 'status']),
            unnest([r.account_name, r.parent_customer, r.meter, r.usage_period, r.quantity,
                r.billing_period, r.total, r.status]) AS ours,
            unnest([c.account_name, c.parent_customer, c.meter, c.usage_period, c.quantity,
                c.billing_period, c.total, c.status]) AS theirs
        FROM records r JOIN crm c USING (entity, external_id))
    WHERE ours IS DISTINCT FROM theirs),
standing AS (
    SELECT r.*, c.crm_id, (c.total::DECIMAL(36, 2) * 100)::BIGINT AS crm_cents,
        (r.total::DECIMAL(36, 2) * 100)::BIGINT AS ledger_cents,
        EXISTS (FROM differences d WHERE d.entity = r.entity AND d.external_id = r.external_id)
            AS drifted
    FROM monthly_records r LEFT JOIN crm c USING (entity, external_id))"""

# Requires ``CRM_COMPARISON_CTES``. Flags whether each record is up to date in the sync log, and
# whether sending it would fail because its parent account is missing.
SYNC_STATE_CTES = """logged AS (
    SELECT *, EXISTS (FROM crm_sync_log l WHERE l.entity = s.entity AND l.external_id = s.external_id
        AND l.status = 'ok' AND l.payload_hash = s.payload_hash) AS is_current
    FROM standing s),
sync_state AS (
    SELECT *, entity != 'Account'
        AND NOT EXISTS (FROM crm_accounts a WHERE a.external_id = s.parent_customer)
        AND NOT EXISTS (FROM logged a WHERE a.entity = 'Account' AND NOT a.is_current
            AND a.external_id = s.parent_customer AND a.month <= s.month) AS is_orphan
    FROM logged s)"""

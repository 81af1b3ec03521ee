"""DuckDB reference SQL for the pricing queries."""

from tallybook.plans.shared_sql import (
    BILLING_CTES,
    EVENTS_CTE,
    IS_BILLED,
    PLANS_CTE,
    cents,
    charge,
    join_effective_plan,
    share,
    cost_in_trillionths,
    typed_plans_cte,
    usage_cost,
)


def _parse_amount(column: str) -> str:
    is_amount = rf"regexp_full_match({column}, '[0-9]{{1,14}}(\.[0-9]{{1,6}})?')"
    return f"(CASE WHEN {is_amount} THEN try_cast({column} AS DECIMAL(20, 6)) END)"


def _format_json_amount(column: str) -> str:
    return (
        f"""('"' || rtrim(rtrim({_parse_amount(column)}::VARCHAR, '0'), '.') || '"')"""
    )


_SUBMISSION_CTES = f"""submitted_tiers AS (
    SELECT submission_id, i, len(tiers) AS n, tiers[i].up_to AS up_to,
        tiers[i].unit_price AS price, tiers[i + 1].up_to AS next_up_to
    FROM (SELECT *, generate_subscripts(tiers, 1) AS i FROM plan_submissions)),
violations AS (
    SELECT submission_id, 'missing_key' AS rule_name FROM plan_submissions
    WHERE meter IS NULL OR effective_from IS NULL
    UNION SELECT submission_id, 'bad_model' FROM plan_submissions
    WHERE (pricing_model = 'flat' AND unit_price IS NOT NULL AND tiers IS NULL
        OR pricing_model = 'graduated' AND unit_price IS NULL AND tiers IS NOT NULL) IS NOT TRUE
    UNION SELECT submission_id, 'bad_amount' FROM plan_submissions
    WHERE unit_price IS NOT NULL AND {_parse_amount("unit_price")} IS NULL
    UNION SELECT submission_id, 'bad_amount' FROM submitted_tiers
    WHERE {_parse_amount("price")} IS NULL OR up_to IS NOT NULL AND coalesce({_parse_amount("up_to")}, 0) = 0
    UNION SELECT submission_id, 'bad_last_tier' FROM plan_submissions WHERE len(tiers) = 0
    UNION SELECT submission_id, 'bad_last_tier' FROM submitted_tiers WHERE (up_to IS NULL) != (i = n)
    UNION SELECT submission_id, 'bad_order' FROM submitted_tiers
    WHERE {_parse_amount("next_up_to")} <= {_parse_amount("up_to")}
    UNION SELECT submission_id, 'bad_minimum' FROM plan_submissions
    WHERE coalesce(min_commit_cents, -1) < 0),
inserted AS (
    SELECT * REPLACE ({_parse_amount("unit_price")} AS unit_price,
        (SELECT '[' || string_agg('{{"up_to":' || coalesce({_format_json_amount("up_to")}, 'null')
            || ',"unit_price":' || {_format_json_amount("price")} || '}}', ',' ORDER BY i) || ']'
        FROM submitted_tiers t WHERE t.submission_id = s.submission_id) AS tiers)
    FROM plan_submissions s ANTI JOIN violations USING (submission_id)
    ANTI JOIN price_plans USING (meter, effective_from)
    QUALIFY row_number() OVER (PARTITION BY meter, effective_from ORDER BY submission_id) = 1)"""

_TIERED_USAGE_CTES = f"""{BILLING_CTES},
tiered AS (SELECT u.*, unnest(p.tiers) AS t FROM usage u {join_effective_plan()})"""

SEED_DEFAULT_PLANS = """
SELECT meter, effective_from, pricing_model, unit_price,
    coalesce(json_array_length(tiers), 0)::INT AS tier_count, min_commit_cents, false AS inserted
FROM price_plans
UNION ALL
SELECT *, true FROM (VALUES ('api_calls', DATE '2020-01-01', 'graduated', NULL, 3, 0),
    ('gb_stored', DATE '2020-01-01', 'flat', 0.023, 0, 5000)) defaults(meter, effective_from)
ANTI JOIN price_plans USING (meter, effective_from)"""

LOAD_PLAN_VERSIONS = f"""WITH {_SUBMISSION_CTES}
SELECT submission_id, CASE WHEN submission_id IN (SELECT submission_id FROM violations) THEN 'invalid'
    WHEN i.meter IS NULL THEN 'exists' ELSE 'inserted' END AS outcome, i.unit_price, i.tiers
FROM plan_submissions LEFT JOIN inserted i USING (submission_id)"""

PLAN_RULE_VIOLATIONS = f"WITH {_SUBMISSION_CTES} SELECT * FROM violations"

PLAN_TIER_TABLE = f"""WITH {typed_plans_cte("plans", "price_plans", only="true")}
SELECT plan_id, t.tier_no, meter, effective_from,
    (SELECT min(effective_from) FROM price_plans n
        WHERE n.meter = p.meter AND n.effective_from > p.effective_from) AS superseded_on,
    t.lo AS lower_bound, t.hi AS upper_bound, t.price AS unit_price, min_commit_cents
FROM (SELECT *, unnest(tiers) AS t FROM plans) p"""

PLANS_IN_EFFECT = f"""WITH {EVENTS_CTE}, {PLANS_CTE}
SELECT u.*, p.plan_id, p.effective_from,
    (SELECT arg_max(k.plan_id, k.effective_from) FROM plans k
        JOIN billing_periods b ON k.created_at <= b.closed_at
        WHERE b.billing_period = u.usage_period AND k.meter = u.meter
        AND k.effective_from <= (u.usage_period || '-01')::DATE) AS plan_id_at_close
FROM (SELECT meter, usage_period, count(*) AS events FROM events GROUP BY ALL) u
{join_effective_plan()}"""

UNPRICED_USAGE = f"""WITH {BILLING_CTES}
SELECT u.meter, usage_period, sum(events)::BIGINT AS events, count(*) AS customers,
    sum(quantity) AS quantity,
    (SELECT min(effective_from) FROM plans n WHERE n.meter = u.meter) AS next_effective_from
FROM usage u {join_effective_plan()} WHERE p.meter IS NULL GROUP BY u.meter, usage_period"""

RATE_OPEN_USAGE = f"""WITH {_TIERED_USAGE_CTES}
SELECT customer_id, meter, usage_period,
    row_number() OVER (PARTITION BY customer_id, meter, usage_period
        ORDER BY tier_no NULLS LAST)::INT AS item_no,
    kind, part::DECIMAL(38, 6) AS quantity, price::DECIMAL(20, 6) AS unit_price, amount_cents
FROM (
    SELECT *, t.tier_no, 'usage' AS kind, {share("quantity")} AS part, t.price,
        {cents("part", "t.price")} AS amount_cents
    FROM tiered WHERE part > 0
    UNION ALL BY NAME
    SELECT u.*, 'minimum' AS kind, 1 AS part,
        (min_commit_cents - coalesce({usage_cost("quantity")}, 0))::BIGINT AS amount_cents,
        amount_cents * 0.01 AS price
    FROM usage u {join_effective_plan()} WHERE amount_cents > 0)
WHERE usage_period > (SELECT billing_period FROM latest)"""

TIER_USAGE_BREAKDOWN = f"""WITH {_TIERED_USAGE_CTES}
SELECT meter, usage_period, t.tier_no, count(*) FILTER (part > 0) AS customers,
    sum(part) AS quantity, sum({cents("part", "t.price")})::BIGINT AS amount_cents
FROM (SELECT *, {share("quantity")} AS part FROM tiered) GROUP BY ALL"""

ROUNDING_DRIFT = f"""WITH {_TIERED_USAGE_CTES}
SELECT meter, usage_period, count(*) AS line_count,
    (sum(exact)::DECIMAL(38, 0) * 0.000000000001)::DECIMAL(38, 12) AS exact_dollars,
    sum((exact + 5000000000) // 10000000000)::BIGINT AS half_up_cents,
    sum((exact + 5000000000) // 10000000000
        - (exact % 20000000000 = 5000000000)::INT)::BIGINT AS half_even_cents,
    ((sum(exact) + 5000000000) // 10000000000)::BIGINT AS rounded_once_cents
FROM (SELECT *, {cost_in_trillionths(share("quantity"), "t.price")} AS exact FROM tiered
    WHERE quantity > t.lo)
GROUP BY ALL"""

PRICE_CHANGE_PREVIEW = f"""WITH {BILLING_CTES}, {_SUBMISSION_CTES},
{typed_plans_cte("proposed", "(FROM price_plans UNION ALL BY NAME FROM inserted)")}
SELECT meter, usage_period, count(*) AS customers, sum(was)::BIGINT AS current_cents,
    sum(would_be)::BIGINT AS proposed_cents, count(*) FILTER (would_be > was) AS paying_more,
    count(*) FILTER (would_be < was) AS paying_less
FROM (SELECT u.*, {charge("quantity")} AS was, {charge("quantity", "n")} AS would_be
    FROM usage u {join_effective_plan()} {join_effective_plan(plans="proposed", alias="n")})
GROUP BY ALL"""

CUTOFF_GRACE_WHAT_IF = f"""WITH {BILLING_CTES},
waits AS (SELECT billing_period, unnest([0, 1, 6, 24, 72, 168]) AS grace_hours FROM billing_periods),
split AS (
    SELECT usage_period, grace_hours, customer_id, meter, sum(quantity) AS whole,
        coalesce(sum(quantity) FILTER (NOT is_deferred), 0) AS in_time,
        count(*) FILTER (is_deferred) AS missed
    FROM (SELECT *, received_at > (usage_period || '-01')::TIMESTAMP + INTERVAL 1 MONTH
        + to_hours(grace_hours) AS is_deferred FROM events JOIN waits ON billing_period = usage_period)
    GROUP BY ALL)
SELECT billing_period, w.grace_hours, coalesce(sum(missed), 0)::BIGINT AS deferred_events,
    count(DISTINCT customer_id) FILTER (missed > 0) AS customers,
    coalesce(sum(cents), 0)::BIGINT AS deferred_cents
FROM waits w LEFT JOIN (
    SELECT u.*, {charge("whole")} - {charge("in_time")} AS cents FROM split u {join_effective_plan()}) s
ON usage_period = billing_period AND s.grace_hours = w.grace_hours
GROUP BY ALL"""

CUSTOMER_USAGE_ESTIMATES = f"""WITH {BILLING_CTES}
SELECT *, coalesce(sum(estimate_cents) OVER (PARTITION BY customer_id, usage_period), 0)::BIGINT
        AS month_estimate_cents,
    (SELECT max(received_at) FROM events e WHERE e.customer_id = c.customer_id) AS aggregated_through
FROM (SELECT u.* EXCLUDE (events), {charge("quantity")} AS estimate_cents
    FROM usage u {join_effective_plan()}) c"""

UNBILLED_USAGE_ACCRUAL = f"""WITH {BILLING_CTES}
SELECT customer_id, u.meter, usage_period,
    usage_period <= (SELECT billing_period FROM latest) AS is_late, unbilled_quantity,
    oldest_received_at, {charge("whole")} - {charge("(whole - unbilled_quantity)")} AS accrued_cents
FROM (
    SELECT customer_id, meter, usage_period, sum(quantity) AS whole,
        sum(quantity) FILTER (NOT is_billed) AS unbilled_quantity,
        min(received_at) FILTER (NOT is_billed) AS oldest_received_at
    FROM (SELECT *, {IS_BILLED} AS is_billed FROM events)
    GROUP BY ALL HAVING bool_or(NOT is_billed)) u {join_effective_plan()}"""

DAILY_CHARGE_ACCRUAL = f"""WITH {BILLING_CTES},
to_date AS (
    SELECT customer_id, usage_period, d.usage_day, meter, sum(quantity) AS quantity
    FROM (SELECT DISTINCT customer_id, usage_period, usage_day FROM events) d
    JOIN (SELECT customer_id, usage_period, usage_day, meter, sum(quantity) AS quantity
        FROM events GROUP BY ALL) e USING (customer_id, usage_period)
    WHERE e.usage_day <= d.usage_day GROUP BY ALL)
SELECT customer_id, usage_day, month_to_date_cents, month_to_date_cents - lag(month_to_date_cents, 1, 0)
    OVER (PARTITION BY customer_id, usage_period ORDER BY usage_day) AS day_cents
FROM (SELECT customer_id, usage_period, usage_day,
    coalesce(sum({charge("quantity")}), 0)::BIGINT AS month_to_date_cents
    FROM to_date u {join_effective_plan()} GROUP BY ALL)"""

EVENT_COST_ATTRIBUTION = f"""WITH {BILLING_CTES}
SELECT event_id, running_quantity,
    {charge("running_quantity")} - {charge("(running_quantity - quantity)")} AS marginal_cents
FROM (SELECT *, sum(quantity) OVER (PARTITION BY customer_id, meter, usage_period
    ORDER BY received_at, event_id) AS running_quantity FROM events) u {join_effective_plan()}"""

TIER_CROSSINGS = f"""WITH {BILLING_CTES}
SELECT customer_id, meter, usage_period, t.tier_no, event_id, received_at, running_quantity
FROM (SELECT u.*, unnest(p.tiers[2:]) AS t
    FROM (SELECT *, sum(quantity) OVER (PARTITION BY customer_id, meter, usage_period
        ORDER BY received_at, event_id) AS running_quantity FROM events) u {join_effective_plan()})
WHERE running_quantity > t.lo
QUALIFY row_number() OVER (PARTITION BY customer_id, meter, usage_period, t.tier_no
    ORDER BY received_at, event_id) = 1"""

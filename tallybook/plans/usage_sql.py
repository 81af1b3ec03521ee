"""DuckDB reference SQL for the usage queries, including exact baselines for the approximate ones."""

from tallybook.plans.shared_sql import PERIOD_CLOSE_CTES, EVENTS_CTE, MONTHLY_USAGE_CTE

HOURLY_USAGE = f"""WITH {EVENTS_CTE}
SELECT customer_id, meter, hour_start, sum(quantity) AS quantity, count(*) AS events
FROM events GROUP BY ALL"""

INCREMENTAL_HOURLY_ROLLUP = f"""WITH {EVENTS_CTE}
SELECT customer_id, meter, hour_start, sum(quantity) AS quantity,
    coalesce(max(seen_at) FILTER (quantity > 0), min(seen_at)) AS updated_at
FROM (SELECT *, CASE
    WHEN received_at <= TIMESTAMP '2026-04-01 00:00' THEN TIMESTAMP '2026-04-01 00:00'
    WHEN received_at <= TIMESTAMP '2026-05-15 12:30' THEN TIMESTAMP '2026-05-15 12:30'
    ELSE TIMESTAMP '2026-07-01 00:00' END AS seen_at FROM events)
GROUP BY ALL"""

DAILY_USAGE = f"""WITH {EVENTS_CTE}
SELECT customer_id, meter, usage_day, sum(quantity) AS quantity,
    count(DISTINCT hour_start) AS active_hours, max(received_at) AS updated_at
FROM events GROUP BY ALL"""

ROLLUP_PASS_REPORT = f"""WITH {EVENTS_CTE},
dirty AS (
    SELECT DISTINCT customer_id, meter, hour_start, pass_at
    FROM (SELECT *, (received_at::DATE + unnest([0, 1, 2]))::TIMESTAMP AS pass_at FROM events)
    WHERE received_at > pass_at - INTERVAL 86430 SECOND AND received_at <= pass_at)
SELECT pass_at, count(*) AS dirty_cells, count(*) FILTER (changed) AS rows_changed
FROM (
    SELECT pass_at, sum(quantity) FILTER (received_at <= pass_at) IS DISTINCT FROM
        sum(quantity) FILTER (received_at <= pass_at - INTERVAL 1 DAY) AS changed
    FROM dirty JOIN events USING (customer_id, meter, hour_start)
    GROUP BY pass_at, customer_id, meter, hour_start)
GROUP BY ALL"""

CUSTOMER_USAGE_SERIES = f"""WITH {EVENTS_CTE}, {PERIOD_CLOSE_CTES},
own AS (
    SELECT * FROM events WHERE usage_period = (SELECT billing_period FROM upcoming)
    AND customer_id = (SELECT customer_id FROM events GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1))
SELECT customer_id, 'hourly' AS granularity, hour_start AS bucket_start, meter,
    sum(quantity) AS quantity FROM own GROUP BY ALL
UNION ALL
SELECT customer_id, 'daily', usage_day::TIMESTAMP, meter, sum(quantity) FROM own GROUP BY ALL"""

CUSTOMER_OVERVIEW = """
WITH traces AS (
    SELECT customer_id, meter, max(received_at) AS last_arrival FROM usage_events GROUP BY ALL
    UNION ALL BY NAME
    SELECT customer_id, invoice_id FROM invoices)
SELECT customer_id, count(meter) AS meters, max(last_arrival) AS updated_at, count(invoice_id) AS invoices
FROM traces GROUP BY customer_id HAVING meters > 0"""


def _nearest_rank(percentile: int) -> str:
    """Build SQL that selects a percentile from the sorted ``lags``, rounding the index half to even."""
    scaled_index = f"({percentile} * (events - 1))"
    return f"lags[1 + {scaled_index} // 100 + ({scaled_index} % 100 > 50 OR {scaled_index} % 200 = 150)::INT]"


ARRIVAL_LAG_REPORT = f"""
SELECT meter, received_period, events,
    ((lags[(events + 1) // 2] + lags[events // 2 + 1]) * 0.5)::DECIMAL(20, 1) AS p50_us,
    {_nearest_rank(95)} AS p95_us, {_nearest_rank(99)} AS p99_us, lags[events] AS max_us
FROM (SELECT meter, strftime(received_at, '%Y-%m') AS received_period, count(*) AS events,
    list_sort(list(epoch_us(received_at) - epoch_us(occurred_at))) AS lags
    FROM usage_events GROUP BY ALL)"""

SORTED_DAILY_LAGS = """
SELECT received_at::DATE, list_sort(list(epoch_us(received_at) - epoch_us(occurred_at)))
FROM usage_events GROUP BY ALL"""

SORTED_MONTHLY_USAGE = f"""WITH {EVENTS_CTE}, {MONTHLY_USAGE_CTE}
SELECT meter, list_sort(list(quantity)) FROM usage GROUP BY ALL"""

EXACT_ACTIVE_CUSTOMERS = f"""WITH {EVENTS_CTE}
SELECT meter, d.usage_day, d.events,
    [count(DISTINCT customer_id) FILTER (e.usage_day = d.usage_day), count(DISTINCT customer_id)]
FROM (SELECT meter, usage_day, count(*) AS events FROM events GROUP BY ALL) d
JOIN (SELECT DISTINCT meter, usage_day, customer_id FROM events) e USING (meter)
WHERE e.usage_day BETWEEN d.usage_day - 29 AND d.usage_day GROUP BY ALL"""

"""DuckDB reference SQL for the deterministic columns returned alongside each prediction."""

from tallybook.plans.shared_sql import PERIOD_CLOSE_CTES, EVENTS_CTE

SEEN_AND_ACTUAL_QUANTITIES = f"""WITH {EVENTS_CTE}, {PERIOD_CLOSE_CTES}
SELECT customer_id, meter,
    sum(quantity) FILTER (received_at < (billing_period || '-11')::TIMESTAMP) AS seen_quantity,
    sum(quantity) AS actual_quantity
FROM events JOIN upcoming ON usage_period = billing_period
GROUP BY ALL HAVING seen_quantity IS NOT NULL"""

ON_TIME_AND_LATE_USAGE = f"""WITH {EVENTS_CTE}, {PERIOD_CLOSE_CTES}
SELECT customer_id, count(*) FILTER (received_at <= cutoff) AS on_time_events,
    bool_or(received_at > cutoff) AS had_late_usage
FROM events JOIN latest ON usage_period = billing_period
GROUP BY ALL HAVING on_time_events > 0"""

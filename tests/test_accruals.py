"""Test per-event pricing when a customer's monthly usage is too large for one task."""

import pytest

from tallybook.operators import accruals
from tallybook.operators.price_plans import build_price_list
from tallybook.operators.rollup import monthly_usage
from tallybook.plans.pricing_sql import EVENT_COST_ATTRIBUTION, TIER_CROSSINGS
from tallybook.sources.tables import PRICE_PLANS, USAGE_EVENTS
from tallybook.sources.warehouse import open_tables
from tests.specification import assert_matches_sql

ROWS_PER_TASK = 8


@pytest.fixture
def events_and_prices(spark, awkward):
    tables = open_tables(spark, awkward)
    return tables.read(USAGE_EVENTS), build_price_list(tables.read(PRICE_PLANS))


def test_event_costs_do_not_depend_on_partitioning(awkward, events_and_prices):
    assert_matches_sql(
        accruals.event_costs(*events_and_prices, ROWS_PER_TASK),
        EVENT_COST_ATTRIBUTION,
        awkward,
    )


def test_tier_crossings_include_prior_usage_across_partitions(
    awkward, events_and_prices
):
    events, prices = events_and_prices
    is_recent = "received_at >= '2026-03-08 02:30:00'"
    prior_usage = monthly_usage(events.filter(f"not {is_recent}"))
    crossings = accruals.tier_crossings(
        events.filter(is_recent), prior_usage, prices, ROWS_PER_TASK
    )
    assert_matches_sql(crossings, f"FROM ({TIER_CROSSINGS}) WHERE {is_recent}", awkward)

from datetime import date
from decimal import Decimal

from tallybook.jobs.price_plans import load_submissions, seed_defaults
from tallybook.operators.price_plans import with_rule_violations
from tallybook.sources.tables import PLAN_SUBMISSIONS, PRICE_PLANS, REFUSED_PLANS
from tests.builders import make_table_df, plan, make_submission, tiers, to_sorted_tuples

RULE_CASES = [
    ({}, []),
    ({"tiers": tiers((None, "0"))}, []),
    ({"effective_from": None}, ["missing_key"]),
    ({"pricing_model": "Flat"}, ["bad_model"]),
    ({"unit_price": "1", "tiers": tiers((None, "1"))}, ["bad_model"]),
    ({"unit_price": "0.0000001"}, ["bad_amount"]),
    ({"unit_price": "1e3", "min_commit_cents": -1}, ["bad_amount", "bad_minimum"]),
    ({"tiers": []}, ["bad_last_tier"]),
    ({"tiers": [None]}, ["bad_amount"]),
    ({"tiers": tiers(("0.0", "1"), (None, "1"))}, ["bad_amount"]),
    ({"tiers": tiers((None, "1"), (None, "1"))}, ["bad_last_tier"]),
    ({"tiers": tiers(("9", "1"), ("10", "1"))}, ["bad_last_tier"]),
    ({"tiers": tiers(("7", "1"), ("7.0", "1"), (None, "1"))}, ["bad_order"]),
    (
        {"tiers": tiers(("7", "1"), ("NaN", "1"), ("3", "1"), (None, "1"))},
        ["bad_amount"],
    ),
]


def test_validation_rules_are_evaluated_independently(spark):
    rows = [
        make_submission(i, **overrides) for i, (overrides, _) in enumerate(RULE_CASES)
    ]
    validated = with_rule_violations(make_table_df(spark, PLAN_SUBMISSIONS, rows))
    assert to_sorted_tuples(validated, "submission_id", "broken_rules") == list(
        enumerate(r for _, r in RULE_CASES)
    )


def test_seeding_inserts_only_missing_defaults(warehouse_of):
    warehouse = warehouse_of(price_plans=[plan("gb_stored", "9")])
    assert (seed_defaults(warehouse), seed_defaults(warehouse)) == (1, 0)
    stored_tiers = (
        '[{"up_to":"1000","unit_price":"0.1"},{"up_to":"10000","unit_price":"0.08"},'
        '{"up_to":null,"unit_price":"0.05"}]'
    )
    assert to_sorted_tuples(
        warehouse.snapshot().read(PRICE_PLANS), "meter", "unit_price", "tiers"
    ) == [
        ("api_calls", None, stored_tiers),
        ("gb_stored", 9, None),
    ]


def test_loading_inserts_versions_with_new_ids_and_preserves_existing_plans(
    spark, warehouse_of
):
    existing = plan("calls", "9", start="2026-01-01") | {"plan_id": 40}
    warehouse = warehouse_of(price_plans=[existing])
    later_date = date(2026, 2, 1)
    rows = [
        make_submission(1),
        make_submission(2, effective_from=later_date, unit_price="-1"),
        make_submission(3, effective_from=later_date, unit_price="0.30"),
        make_submission(4, effective_from=later_date),
        make_submission(5, meter="Calls"),
    ]
    submissions = make_table_df(spark, PLAN_SUBMISSIONS, rows)

    first_outcomes = to_sorted_tuples(
        load_submissions(warehouse, submissions), "submission_id", "outcome"
    )
    second_outcomes = to_sorted_tuples(
        load_submissions(warehouse, submissions), "submission_id", "outcome"
    )

    assert [outcome for _, outcome in first_outcomes] == [
        "exists",
        "invalid",
        "inserted",
        "exists",
        "inserted",
    ]
    assert "inserted" not in dict(second_outcomes).values()
    tables = warehouse.snapshot()
    expected_prices = [(40, 9), (41, Decimal("0.3")), (42, Decimal("0.5"))]
    assert (
        to_sorted_tuples(tables.read(PRICE_PLANS), "plan_id", "unit_price")
        == expected_prices
    )
    assert to_sorted_tuples(
        tables.read(REFUSED_PLANS), "submission_id", "broken_rules"
    ) == [(2, ["bad_amount"])]

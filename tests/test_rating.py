"""Test pricing against hand-computed amounts and a brute-force reference model using exact fractions."""

import math
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col

from tallybook.functions import money
from tallybook.operators.price_plans import build_price_list
from tallybook.operators.rating import build_priced_lines, with_charges
from tallybook.periods import Period
from tallybook.sources.literal import create_literal_df
from tallybook.sources.tables import PRICE_PLANS
from tests.builders import STANDARD_PLANS, make_table_df, plan, to_sorted_tuples


def make_usage_df(spark, cases, period="2026-01"):
    month = Period.parse(period).first_day
    rows = [
        (i, meter, month, Decimal(quantity))
        for i, (meter, quantity) in enumerate(cases)
    ]
    return create_literal_df(
        spark,
        rows,
        "case_no int, meter string, usage_month date, quantity decimal(38,6)",
    )


def compute_charges(spark, plans, cases, period="2026-01"):
    prices = build_price_list(make_table_df(spark, PRICE_PLANS, plans))
    charges = with_charges(
        make_usage_df(spark, cases, period), prices, cents=col("quantity")
    )
    return [cents for _, cents in to_sorted_tuples(charges, "case_no", "cents")]


def lines(spark, plans, cases):
    priced_lines = build_priced_lines(
        make_usage_df(spark, cases),
        build_price_list(make_table_df(spark, PRICE_PLANS, plans)),
    )
    lines_by_case = defaultdict(list)
    for case_no, *line in to_sorted_tuples(
        priced_lines, "case_no", "item_no", "kind", "quantity", "amount_cents"
    ):
        lines_by_case[case_no].append(tuple(line))
    return [lines_by_case[i] for i in range(len(cases))]


def test_graduated_pricing_at_and_around_tier_boundaries(spark):
    expected = {
        "0": 0,
        "1": 10,
        "999": 9990,
        "1000": 10000,
        "1000.000001": 10000,
        "1001": 10008,
        "9999": 81992,
        "10000": 82000,
        "10001": 82005,
        "12345.5": 93728,
    }
    assert compute_charges(
        spark, STANDARD_PLANS, [("calls", q) for q in expected]
    ) == list(expected.values())


def test_each_line_is_rounded_half_up_and_only_once(spark):
    plans = [
        plan("unit", "1"),
        plan("tiny", "0.000001"),
        plan("halves", [("1", "0.005"), (None, "0.005")]),
    ]
    expected = {
        ("unit", "0.005"): 1,
        ("unit", "0.015"): 2,
        ("unit", "0.025"): 3,
        ("unit", "1234567.894999"): 123456789,
        ("tiny", "4999.999999"): 0,
        ("tiny", "100000000000000004999.999999"): 10**16,
        ("halves", "2"): 2,
    }
    assert compute_charges(spark, plans, list(expected)) == list(expected.values())


def test_minimum_commitment_adds_shortfall_line_but_zero_usage_has_no_charge(spark):
    cases = [("storage", "0"), ("storage", "100"), ("storage", "10000"), ("calls", "0")]
    assert lines(spark, STANDARD_PLANS, cases) == [
        [(1, "minimum", 1, 5000)],
        [(1, "usage", 100, 230), (2, "minimum", 1, 4770)],
        [(1, "usage", 10000, 23000)],
        [],
    ]
    assert compute_charges(spark, STANDARD_PLANS, cases) == [0, 5000, 23000, 0]


def test_uses_plan_version_effective_at_month_start(spark):
    plans = [plan("m", "1", start="2026-01-01"), plan("m", "2", start="2026-01-02")]
    by_month = [
        compute_charges(spark, plans, [("m", "1"), ("M", "0")], p)
        for p in ("2025-12", "2026-01", "2026-02")
    ]
    assert by_month == [[None, None], [100, None], [200, None]]


def test_cents_overflow_raises_only_when_usage_reaches_overflowing_tier(spark):
    max_amount = "99999999999999"
    plans = [plan("m", [("10", "1"), (max_amount, max_amount), (None, "0")])]
    assert compute_charges(spark, plans, [("m", "10")]) == [1000]
    with pytest.raises(ArithmeticException):
        compute_charges(spark, plans, [("m", "1" + max_amount)])


def test_amount_formatting_preserves_precision(spark):
    rows = [
        (0, Decimal(0)),
        (123405, Decimal(1000)),
        (2**63 - 1, Decimal("10000000.000010")),
    ]
    amounts = create_literal_df(spark, rows, "cents bigint, q decimal(38,6)")
    columns = [
        money.format_money(col("cents")),
        money.format_plain_decimal(col("q")),
        money.format_six_decimals(col("q")),
    ]
    assert to_sorted_tuples(amounts, *columns) == [
        ("$0.00", "0", "0.000000"),
        ("$1,234.05", "1000", "1000.000000"),
        ("$92,233,720,368,547,758.07", "10000000.00001", "10000000.000010"),
    ]


def amount_strategy(max_value, min_value="0"):
    return st.decimals(Decimal(min_value), Decimal(max_value), places=6)


@st.composite
def plans_with_quantities(draw):
    bounds = sorted(draw(st.sets(amount_strategy("1e9", "0.000001"), max_size=6)))
    tiers = [(bound, draw(amount_strategy("1000"))) for bound in [*bounds, None]]
    near_bounds = [
        bound + step * Decimal("0.000001") for bound in bounds for step in (-1, 0, 1)
    ]
    quantities = sorted(
        {
            Decimal(0),
            *near_bounds,
            *draw(st.lists(amount_strategy("1e12"), max_size=10)),
        }
    )
    return tiers, draw(st.integers(0, 10**7)), quantities


def compute_expected_lines(tiers, minimum, quantity):
    result, billed_quantity = [], Decimal(0)
    for bound, price in tiers:
        tier_quantity = (
            quantity if bound is None else min(quantity, bound)
        ) - billed_quantity
        if tier_quantity > 0:
            exact_cents = Fraction(tier_quantity) * Fraction(price) * 100
            result.append(
                ("usage", tier_quantity, math.floor(exact_cents + Fraction(1, 2)))
            )
            billed_quantity += tier_quantity
    if (shortfall := minimum - sum(line[2] for line in result)) > 0:
        result.append(("minimum", 1, shortfall))
    return [(item_no, *line) for item_no, line in enumerate(result, start=1)]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(plans_with_quantities(), min_size=12, max_size=12))
def test_pricing_matches_reference_model_for_any_plan(spark, generated_plans):
    plans, cases, expected = [], [], []
    for i, (tiers, minimum, quantities) in enumerate(generated_plans):
        formatted_tiers = [
            (bound and f"{bound:f}", f"{price:f}") for bound, price in tiers
        ]
        plans.append(plan(f"m{i}", formatted_tiers, minimum))
        cases += [(f"m{i}", quantity) for quantity in quantities]
        expected += [
            compute_expected_lines(tiers, minimum, quantity) for quantity in quantities
        ]

    assert lines(spark, plans, cases) == expected
    charges = compute_charges(spark, plans, cases)
    assert charges == [
        sum(line[3] for line in case_lines) if q else 0
        for case_lines, (_, q) in zip(expected, cases)
    ]
    adjacent_pairs = zip(cases, charges, cases[1:], charges[1:])
    assert all(
        before <= after for a, before, b, after in adjacent_pairs if a[0] == b[0]
    )

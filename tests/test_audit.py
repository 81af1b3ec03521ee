"""Test the audits on synthetic tables that violate the constraints all other tests satisfy."""

from decimal import Decimal

import pytest

from tallybook.operators.rollup import compare_with_events
from tallybook.plans import ledger, ledger_sql
from tallybook.sources.tables import USAGE_EVENTS, USAGE_HOURLY
from tests.builders import (
    at,
    closed,
    event,
    make_table_df,
    plan,
    to_sorted_tuples,
    write_tables,
)
from tests.specification import assert_matches_sql


def invoice(invoice_id, period, total_cents):
    header = {"invoice_id": invoice_id, "customer_id": "a", "billing_period": period}
    return header | {"status": "finalized", "total_cents": total_cents}


def line(invoice_id, line_no, kind="usage", quantity=1, cents=50):
    amounts = {
        "quantity": Decimal(quantity),
        "unit_price": Decimal("0.495"),
        "amount_cents": cents,
    }
    return {"invoice_id": invoice_id, "line_no": line_no, "kind": kind} | amounts


@pytest.fixture(scope="module")
def broken(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("broken"),
        usage_events=[event(1, id="twice"), event(-1, id="twice"), event(0)],
        price_plans=[plan("m", "1", minimum=-1), plan("m", "1") | {"tiers": "[]"}],
        billing_periods=[
            closed("2026-01", "2026-01-31"),
            closed("2026-13", "2027-02-01"),
        ],
        invoices=[
            invoice("inv_2026-01_a", "2026-01", 100),
            invoice("second", "2026-01", -1),
            invoice("inv_2026-05_a", "2026-05", 150),
        ],
        invoice_lines=[
            line("inv_2026-01_a", 1),
            line("inv_2026-01_a", 2, kind="refund"),
            *(line("inv_2026-05_a", line_no) for line_no in (1, 1, 3)),
            line("nowhere", 1, quantity=-1, cents=49),
        ],
        crm_sync_log=[{"entity": "Account", "external_id": "a", "status": "pending"}],
        crm_accounts=[
            {"crm_id": None, "external_id": "a"},
            {"crm_id": "1", "external_id": "a"},
        ],
    )


def test_every_ledger_rule_reports_violations(spark, broken):
    report = ledger.audit_ledger(spark, broken)
    assert to_sorted_tuples(report) == [
        ("bad_line", 1, "inv_2026-01_a"),
        ("event_negative", 1, "twice"),
        ("event_repeated", 2, "twice"),
        ("invoice_repeated", 2, "inv_2026-01_a"),
        ("line_arithmetic", 1, "nowhere"),
        ("line_gaps", 1, "inv_2026-05_a"),
        ("no_lines", 1, "second"),
        ("orphan_line", 1, "nowhere"),
        ("total_not_sum", 1, "second"),
        ("unknown_period", 1, "inv_2026-05_a"),
    ]


def test_every_table_constraint_reports_violations(spark, broken):
    report = ledger.audit_table_constraints(spark, broken)
    assert_matches_sql(report, ledger_sql.AUDIT_TABLE_CONSTRAINTS, broken)
    rows = report.collect()
    assert {row.rule_name for row in rows if row.violations} == {
        row.rule_name for row in rows
    }


def test_rollup_cell_without_events_is_stale(spark):
    events = make_table_df(spark, USAGE_EVENTS, [event(5)])
    cell = event(5) | {
        "hour_start": at("2026-01-10 13:00"),
        "events": 1,
        "updated_at": at("2026-01-11"),
    }
    comparison = compare_with_events(make_table_df(spark, USAGE_HOURLY, [cell]), events)
    assert to_sorted_tuples(
        comparison, "missing_cells", "stale_cells", "totals_match"
    ) == [(1, 1, True)]

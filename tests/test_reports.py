"""Test reports against small synthetic datasets with hand-calculated expected results."""

from decimal import Decimal

import pytest

from tallybook.plans import crm, ingestion, ledger, rerating, usage
from tests.builders import (
    at,
    closed,
    event,
    plan,
    make_request,
    sent_event,
    to_sorted_tuples,
    write_tables,
)

JANUARY = [closed("2026-01", "2026-02-02")]
TEN_CENT_PLANS = [plan("calls", "0.10")]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns its sorted rows."""
    return lambda query, **tables: to_sorted_tuples(
        query(spark, write_tables(tmp_path, **tables))
    )


def issued(*lines, status="finalized"):
    """Build the ledger tables for one customer's calls meter from (month, kind, quantity, cents) tuples."""
    header = {"customer_id": "acme", "status": status, "total_cents": 0}
    return {
        "invoices": [
            header | {"invoice_id": f"inv_{month}_acme", "billing_period": month}
            for month in {line[0] for line in lines}
        ],
        "invoice_lines": [
            {
                "invoice_id": f"inv_{month}_acme",
                "line_no": line_no,
                "kind": kind,
                "meter": "calls",
            }
            | {"usage_period": "2026-01" if kind == "adjustment" else month}
            | {"quantity": Decimal(quantity), "amount_cents": cents}
            for line_no, (month, kind, quantity, cents) in enumerate(lines)
        ],
    }


def test_nightly_pass_reports_overlap_and_zero_quantities_as_unchanged(run):
    events = [
        event(5, received="2026-01-10 23:59:45"),
        event(0, "2026-01-10 13:00"),
        event(0, "2026-01-10 13:30", received="2026-01-13"),
        event(1, received="2026-01-13"),
    ]
    assert run(usage.rollup_pass_report, usage_events=events) == [
        (at("2026-01-11"), 2, 2),
        (at("2026-01-12"), 1, 0),
        (at("2026-01-13"), 2, 1),
        (at("2026-01-14"), 2, 0),
    ]


def test_record_is_dead_lettered_after_five_failures_since_last_success(run):
    sent_records = [
        {"external_id": external_id, "payload_hash": "h"}
        for external_id in ("dead", "recovered")
    ]
    jobs = [
        {
            "job_id": day,
            "entity": "Account",
            "finished_at": at(f"2026-02-0{day}"),
            "sent": sent_records,
        }
        for day in range(1, 7)
    ]
    jobs[0]["success_csv"] = "sf__Id,sf__Created,Billing_Customer_Id__c\n1,true,dead\n"
    jobs[1][
        "success_csv"
    ] = "sf__Id,sf__Created,Billing_Customer_Id__c\n2,true,recovered\n"
    jobs[5]["failed_csv"] = "sf__Id,sf__Error,Billing_Customer_Id__c\n,locked,dead\n"
    expected = ("Account", "dead", 5, at("2026-02-02"), at("2026-02-06"), "locked")
    assert run(crm.crm_dead_letters, crm_bulk_jobs=jobs) == [expected]


def test_conflicting_resends_ignore_formatting_differences(run):
    reformatted = sent_event(
        "new", quantity="1.0", occurred_at="2026-01-10T13:00:00+01:00"
    )
    body = [
        *map(sent_event, ("old", "once", "new")),
        reformatted,
        sent_event("new", meter="disk"),
    ]
    tables = {
        "ingest_requests": [make_request(1, body)] * 2,
        "usage_events": [event(5, id="old")],
    }
    expected = [("new", False, "acme", 1, 3, 1), ("old", True, "acme", 5, 1, 1)]
    assert run(ingestion.conflicting_resends, **tables) == expected


def test_throughput_reports_hourly_counts_and_peak_per_second(run):
    requests = [
        make_request(1, [sent_event("a"), sent_event("old")], "2026-01-10 12:00:01.1"),
        make_request(2, sent_event("a"), "2026-01-10 12:00:01.9"),
        make_request(3, sent_event("b"), "2026-01-10 12:01:01"),
        make_request(4, None, "2026-01-10 13:00"),
    ]
    assert run(
        ingestion.ingest_throughput,
        ingest_requests=requests,
        usage_events=[event(1, id="old")],
    ) == [
        (at("2026-01-10 12:00"), 3, 0, 4, 2, 2, 3),
        (at("2026-01-10 13:00"), 1, 1, 0, 0, 0, 0),
    ]


def test_true_up_equals_amount_due_minus_amount_billed(run):
    events = [event(10), event(7, received="2026-02-03"), event(2, customer="beta")]
    tables = issued(("2026-01", "usage", 12, 120)) | {
        "price_plans": TEN_CENT_PLANS,
        "billing_periods": JANUARY,
    }
    assert run(ledger.billing_true_up, usage_events=events, **tables) == [
        ("acme", "calls", "2026-01", 100, 120, -20),
        ("beta", "calls", "2026-01", 20, 0, 20),
    ]


def test_unbilled_month_resets_consecutive_shortfall_count(run):
    lines = [(month, "minimum", 1, 40) for month in ("2025-12", "2026-01", "2026-03")]
    lines += [
        ("2026-01", "usage", 1, 10),
        ("2026-04", "usage", 9, 90),
        ("2026-05", "adjustment", 1, 7),
    ]
    assert run(ledger.minimum_commit_report, **issued(*lines)) == [
        ("acme", "calls", 4, 3, 100, 120, 2)
    ]


def test_rerating_separates_data_and_price_effects_that_net_to_zero(run):
    backdated = plan("calls", "0.08", start="2026-01-01", created="2026-03-01")
    tables = issued(("2026-01", "usage", 8, 80)) | {
        "usage_events": [event(10)],
        "billing_periods": JANUARY,
    }
    rows = run(
        rerating.rerate_delta_causes, price_plans=[*TEN_CENT_PLANS, backdated], **tables
    )
    assert rows == [("inv_2026-01_acme", 80, 100, 80, 20, -20)]


def test_retries_with_new_ids_are_listed_in_arrival_order(run):
    occurred_at = at("2026-01-10 12:00")
    retried_at = at("2026-01-11")
    events = [
        event(2, id="z"),
        event(2, received=retried_at, id="b"),
        event(2, received=retried_at, id="B"),
    ]
    events += [event(3), event(2, customer="Acme"), event(0), event(0)]
    payload = ("acme", "calls", occurred_at, 2)
    assert run(ingestion.suspected_double_counts, usage_events=events) == [
        (*payload, 3, "z", ["B", "b"], 4)
    ]
    duplicates = run(ingestion.double_counted_events, usage_events=events)
    assert duplicates == [(event_id, "z", *payload, retried_at) for event_id in "Bb"]


def test_crm_preflight_flags_summary_with_out_of_range_total(run):
    lines = [("2026-01", "usage", 10**12 - 1, 0), ("2026-02", "adjustment", 1, 0)]
    assert run(crm.crm_upload_preflight, **issued(*lines, status="on hold")) == [
        ("Invoice__c", "inv_2026-01_acme", "Status__c", "not_allowed", "On hold"),
        ("Invoice__c", "inv_2026-02_acme", "Status__c", "not_allowed", "On hold"),
        (
            "Usage_Summary__c",
            "acme:calls:2026-01",
            "Quantity__c",
            "out_of_range",
            "1000000000000.000000",
        ),
    ]


def test_traces_disputed_event_to_usage_and_invoice(run):
    events = [
        event(5, id="large"),
        event(1),
        event(2, "2026-01-20"),
        event(1, "2026-02-05", id="open"),
    ]
    tables = issued(("2026-01", "usage", 8, 80), ("2026-01", "minimum", 1, 20)) | {
        "billing_periods": JANUARY
    }
    assert run(ledger.trace_disputed_events, usage_events=events, **tables) == [
        ("large", "acme", "calls", "2026-01", 5, 6, 8, "inv_2026-01_acme", 8, 100),
        ("open", "acme", "calls", "2026-02", 1, 1, 1, None, None, None),
    ]

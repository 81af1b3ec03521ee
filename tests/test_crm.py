import csv
import hashlib
import json
from dataclasses import astuple, replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from tallybook.errors import ConsistencyCheckError
from tallybook.jobs import bulk_upload, retries, sync
from tallybook.jobs.close import close_period
from tallybook.jobs.month_end import bill_from_requests, run_month_end
from tallybook.jobs.reconcile import reconcile, repair
from tallybook.periods import Period
from tallybook.sources.entities import ACCOUNT, INVOICE
from tallybook.sources.tables import (
    CRM_ACCOUNTS,
    CRM_BULK_JOBS,
    CRM_INVOICES,
    CRM_SYNC_LOG,
    CRM_USAGE_SUMMARIES,
    INGEST_REQUESTS,
    RECONCILIATION_RUNS,
)
from tallybook.sources.warehouse import create_working_copy
from tests.builders import (
    STANDARD_PLANS,
    at,
    closed,
    event,
    make_table_df,
    make_request,
    sent_event,
    to_sorted_tuples,
    write_tables,
)

JANUARY = Period(2026, 1)
FEBRUARY = Period(2026, 2)
NO_DELAY = timedelta(0)
EVENTS = [
    event(900),
    event(100, customer="beta", meter="storage"),
    event(200, received="2026-02-10"),
]


@pytest.fixture(scope="module")
def closed_january(spark, tmp_path_factory):
    source = write_tables(
        tmp_path_factory.mktemp("crm"), usage_events=EVENTS, price_plans=STANDARD_PLANS
    )
    warehouse = create_working_copy(spark, source)
    close_period(warehouse, JANUARY, at("2026-02-02"))
    return warehouse.root


@pytest.fixture(scope="module")
def synced_january(spark, closed_january):
    warehouse = create_working_copy(spark, closed_january)
    sync.sync(warehouse)
    return warehouse.root


@pytest.fixture
def synced(spark, synced_january):
    return create_working_copy(spark, synced_january)


def simulate_manual_edit(warehouse, table, transform):
    """Simulate a manual CRM edit by overwriting the table with its transformed rows."""
    snapshot = warehouse.snapshot()
    warehouse.commit(snapshot, replace={table: transform(snapshot.read(table))})


def header(customer, status="finalized"):
    return {
        "invoice_id": f"inv_2026-01_{customer}",
        "customer_id": customer,
        "billing_period": "2026-01",
        "status": status,
        "total_cents": 123456,
        "content_hash": "-",
        "created_at": at("2026-02-02"),
    }


def test_payloads_are_json_with_sorted_keys(synced):
    records = sync.get_ledger_records(synced.snapshot()).collect()
    for record in records:
        assert record.payload == json.dumps(json.loads(record.payload), sort_keys=True)
        assert (
            record.payload_hash == hashlib.sha256(record.payload.encode()).hexdigest()
        )
    assert {record.external_id: json.loads(record.payload) for record in records}[
        "beta:storage:2026-01"
    ] == {
        "Account__r": {"Billing_Customer_Id__c": "beta"},
        "External_Key__c": "beta:storage:2026-01",
        "Meter__c": "storage",
        "Period__c": "2026-01",
        "Quantity__c": "100.000000",
    }


def test_second_sync_sends_nothing_and_forced_sync_creates_no_records(synced):
    before = to_sorted_tuples(synced.snapshot().read(CRM_INVOICES))
    assert sync.sync(synced).sent == 0
    forced = sync.sync(synced, force=True)
    assert to_sorted_tuples(forced.outcomes, "created") == [(False,)] * 6
    assert len({row.crm_id for row in forced.outcomes.collect()}) == 6
    assert to_sorted_tuples(synced.snapshot().read(CRM_INVOICES)) == before


def test_month_end_updates_summary_for_late_usage_and_is_idempotent(synced):
    first_run = run_month_end(synced, FEBRUARY, at("2026-03-02"))
    assert astuple(first_run) == ("2026-02", 1, 1800, 1, 2, 1, 0, 0, 0, 1800, [])
    assert run_month_end(synced, FEBRUARY) == replace(first_run, sent=0, skipped=3)
    assert to_sorted_tuples(
        synced.snapshot().read(CRM_USAGE_SUMMARIES), "external_id", "quantity"
    ) == [
        ("acme:calls:2026-01", "1100.000000"),
        ("beta:storage:2026-01", "100.000000"),
    ]


def test_manual_edits_are_reported_as_drift_until_repaired(synced):
    totals = when(col("total") == "90.00", "1.00").otherwise("5E1")
    simulate_manual_edit(
        synced, CRM_INVOICES, lambda df: df.withColumn("total", totals)
    )
    simulate_manual_edit(
        synced, CRM_USAGE_SUMMARIES, lambda df: df.filter("meter = 'calls'")
    )

    assert to_sorted_tuples(repair(synced, [JANUARY])) == [
        ("Account", 2, 0, 0, 0, 0, 0),
        ("Invoice__c", 2, 1, 1, 1, 0, 0),
        ("Usage_Summary__c", 2, 1, 1, 1, 1, 0),
    ]
    before, after = (
        synced.snapshot().read(RECONCILIATION_RUNS).orderBy("run_no").collect()
    )
    assert [
        (run.drift, run.ledger_total_cents, run.crm_total_cents)
        for run in (before, after)
    ] == [
        (2, 14000, 5100),
        (0, 14000, 14000),
    ]
    difference = {"field_name": "total", "ledger_value": "90.00", "crm_value": "1.00"}
    assert json.loads(before.details) == {
        "missing": [
            {"entity": "Usage_Summary__c", "external_id": "beta:storage:2026-01"}
        ],
        "mismatched": [
            {
                "entity": "Invoice__c",
                "external_id": "inv_2026-01_acme",
                "differences": [difference],
            }
        ],
    }


def test_report_counts_all_drift_and_lists_first_100_records(warehouse_of):
    warehouse = warehouse_of(invoices=[header(f"c{i:03d}") for i in range(120)])
    report = reconcile(warehouse, [JANUARY]).reports.first()
    reported_ids = [
        record["external_id"] for record in json.loads(report.details)["missing"]
    ]
    assert (report.missing, reported_ids) == (240, [f"c{i:03d}" for i in range(100)])


def test_sync_is_dead_lettered_after_max_attempts_and_can_be_replayed(
    spark, closed_january
):
    warehouse = create_working_copy(spark, closed_january)
    interrupted = next(
        retries.run_sync_attempt(
            warehouse, JANUARY, sync.get_ledger_records(warehouse.snapshot())
        )
    )
    simulate_manual_edit(
        warehouse, CRM_ACCOUNTS, lambda df: df.filter("external_id = 'acme'")
    )

    resumed = retries.sync_with_retries(
        warehouse, JANUARY, max_attempts=2, pause=NO_DELAY
    )
    assert list(map(astuple, [interrupted, *resumed])) == [
        (1, "Account", 2, 0, 0),
        (2, "Account", 0, 2, 0),
        (2, "Usage_Summary__c", 2, 0, 1),
        (2, "Invoice__c", 2, 0, 1),
    ]
    assert retries.parked_syncs(warehouse.snapshot()) == [JANUARY]
    assert sync.sync(warehouse).errors() == [
        "Invoice__c inv_2026-01_beta: no account for customer beta",
        "Usage_Summary__c beta:storage:2026-01: no account for customer beta",
    ]

    assert (
        sync.upsert_account(warehouse, "", "Nobody").first().error_text
        == "missing external id"
    )
    assert sync.upsert_account(warehouse, "beta", "beta").first().created
    replayed = retries.sync_with_retries(warehouse, JANUARY, pause=NO_DELAY)
    assert [(step.sent, step.failed) for step in replayed] == [(0, 0), (1, 0), (1, 0)]
    assert retries.parked_syncs(warehouse.snapshot()) == []


def test_export_respects_file_size_limit_and_supersedes_previous_export(warehouse_of):
    invoices = [header(f"c{i:03d}", "on HOLD, disputed") for i in range(40)]
    warehouse = warehouse_of(
        invoices=invoices, billing_periods=[closed("2026-01", "2026-02-02")]
    )
    previous_dir = bulk_upload.export_period_files(warehouse, JANUARY)
    export_dir = bulk_upload.export_period_files(warehouse, JANUARY, max_bytes=800)
    assert (
        bulk_upload.get_current_export_dir(warehouse.snapshot(), JANUARY)
        == export_dir
        != previous_dir
    )
    exports_root = Path(warehouse.root.removeprefix("file:"), "exports")
    assert [path.name for path in exports_root.glob("2*")] == ["2026-01.json"]

    files = list(Path(export_dir.removeprefix("file:"), INVOICE.name).glob("*.csv"))
    contents = [list(csv.reader(file.read_text().splitlines())) for file in files]
    assert len(files) > 1 and all(file.stat().st_size <= 800 for file in files)
    assert all(rows[0] == list(INVOICE.fields) for rows in contents)
    assert sorted(row for rows in contents for row in rows[1:]) == [
        [
            row["invoice_id"],
            row["customer_id"],
            "2026-01",
            "1234.56",
            "On hold, disputed",
        ]
        for row in invoices
    ]


def test_logging_bulk_results_is_idempotent(spark, warehouse_of):
    # The result files are synthetic test data.
    job = {
        "job_id": 1,
        "entity": ACCOUNT.name,
        "finished_at": at("2026-02-03"),
        "sent": [
            {"external_id": external_id, "payload_hash": "h"} for external_id in "abc"
        ],
        "success_csv": "sf__Id,sf__Created,Name,Billing_Customer_Id__c\r\n"
        "1,true,b,a\r\n2,true,x,b\r\n3,true,,z",
        "failed_csv": '"sf__Id","sf__Error","Billing_Customer_Id__c"\n"","no, ""b""\r\nfailed\\","b"\n',
    }
    warehouse = warehouse_of()
    jobs = make_table_df(spark, CRM_BULK_JOBS, [job, job])
    first, second = (
        bulk_upload.log_bulk_results(warehouse, jobs).read(CRM_SYNC_LOG)
        for _ in range(2)
    )
    assert to_sorted_tuples(first) == to_sorted_tuples(second)
    assert to_sorted_tuples(first, "external_id", "status", "crm_id", "error_text") == [
        ("a", "ok", "1", None),
        ("b", "failed", None, 'no, "b"\r\nfailed\\'),
        ("c", "failed", None, "not processed"),
    ]


def test_bill_from_requests_fails_if_closed_month_has_unbilled_requests(spark, synced):
    unbilled_requests = make_table_df(
        spark,
        INGEST_REQUESTS,
        [make_request(1, sent_event("overlooked"), "2026-01-20")],
    )
    with pytest.raises(
        ConsistencyCheckError, match="re-rating would change 1 invoices"
    ):
        bill_from_requests(synced, unbilled_requests, JANUARY)

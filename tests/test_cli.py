"""End-to-end CLI tests, from an empty directory through the first month-end close."""

import json
import re
from pathlib import Path

import pytest

from tallybook.cli import main
from tallybook.cli.maintenance import QUERIES
from tests.builders import make_request, sent_event


@pytest.fixture
def tallybook(spark, tmp_path, capsys):
    """Run a command on a new warehouse, check its exit status and return the parsed JSON output."""

    def run(command, *args, status=0):
        assert main([command, str(tmp_path / "warehouse"), *args], spark) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    run("init")
    return run


def write_json_lines(directory, *rows):
    directory.mkdir()
    (directory / "rows.jsonl").write_text("\n".join(map(json.dumps, rows)))
    return str(directory)


def column(rows, name):
    return [row[name] for row in rows]


def make_raw_request(request_id, **overrides):
    return make_request(request_id, sent_event(f"r{request_id}", **overrides)) | {
        "received_at": "2026-01-10T12:01"
    }


def test_ingests_events_and_aggregates_usage(tallybook, tmp_path):
    requests = write_json_lines(
        tmp_path / "requests", make_raw_request(1), make_raw_request(2, quantity="x")
    )
    assert column(tallybook("ingest", requests, "--format", "json"), "outcome") == [
        "ok",
        "invalid",
    ]
    tallybook(
        "stream",
        "ingest",
        write_json_lines(tmp_path / "inbox", make_raw_request(3)),
        "--format",
        "json",
    )
    assert column(tallybook("event", "r3"), "quantity") == ["1.000000"]
    tallybook("event", "r2", status=1)
    tallybook("ingest", str(tmp_path / "nowhere"), status=1)

    tallybook("rollup-check", status=3)
    rebuilt = tallybook("rollup-range", "2026-01-10T13:00+01:00", "2026-01-11")
    assert column(rebuilt, "new_quantity") == ["2.000000"]
    assert column(tallybook("rollup"), "dirty_cells") == [1]
    assert tallybook("rollup-rebuild") == [{"cells": 1}]
    assert tallybook("rollup-repair") == []
    tallybook("compact", "usage_events")
    assert column(tallybook("rollup-check"), "totals_match") == [True]
    assert tallybook("usage", "nobody") == []
    hourly_usage = tallybook("usage", "acme", "2026-01", "--granularity", "hourly")
    assert column(hourly_usage, "bucket_start") == ["2026-01-10 12:00:00"]

    plan = {
        "submission_id": 1,
        "meter": "calls",
        "pricing_model": "flat",
        "unit_price": "0.25",
    }
    plans = write_json_lines(
        tmp_path / "plans",
        plan | {"min_commit_cents": 0, "effective_from": "2026-01-01"},
    )
    assert column(tallybook("load-plans", plans, "--format", "json"), "outcome") == [
        "inserted"
    ]
    assert column(tallybook("estimate", "acme", "2026-01"), "estimate_cents") == [50]
    tallybook("follow", "estimates")
    assert column(tallybook("read", "running_estimates"), "estimate_cents") == [50]
    assert len(tallybook("read", "usage_events", "--limit", "1")) == 1


def test_invoices_usage_and_syncs_to_crm(spark, tallybook, tmp_path):
    invoice_id = "inv_2026-01_acme"
    assert tallybook("seed-plans") == [{"inserted": 2}]
    files = write_json_lines(
        tmp_path / "files", sent_event(meter="api_calls", quantity=1001)
    )
    tallybook("backfill", files, "--received-at", "2026-01-11")
    tallybook("close", "2026-01", "--cutoff", "2100-01-01", status=1)
    tallybook("month-end", "2026-01", "--cutoff", "2100-01-01", status=1)
    tallybook("close", "2026-01", "--cutoff", "2026-01-31", status=1)
    tallybook("sync", "2026-01", status=1)
    assert column(
        tallybook("close", "2026-01", "--cutoff", "2026-02-02"), "total_cents"
    ) == [10008]
    assert tallybook("close-overdue") == [{"closed": []}]
    assert column(tallybook("trace", "e1", "unknown", status=3), "billed_cents") == [
        10008,
        None,
    ]
    assert tallybook("preflight") == []

    assert column(tallybook("reconcile", status=3), "missing") == [3]
    assert column(tallybook("sync"), "sent") == [1, 1, 1]
    assert column(tallybook("month-end", "2026-01"), "crm_total_cents") == [10008]
    assert tallybook("sync-retry") == []
    assert column(
        tallybook("periods") + tallybook("drift-report", "2026-01"), "drift"
    ) == [0, 0]
    assert column(
        tallybook("invoices", "--customer", "acme", "--month", "2026-01"), "sync_status"
    ) == ["ok"]
    assert tallybook("invoices", "--customer", "Acme") == []
    assert column(tallybook("invoice", invoice_id)[0]["lines"], "amount_cents") == [
        10000,
        8,
    ]

    assert column(tallybook("account", "acme", "Acme Ltd"), "created") == [False]
    assert column(tallybook("crm-record", "Invoice__c", invoice_id), "parent_name") == [
        "Acme Ltd"
    ]
    assert column(tallybook("repair"), "drift_before") == [1, 0, 0]
    assert tallybook("rerate", "2026-01") == tallybook("rerate-lines") == []
    assert column(tallybook("rerate-summary", "2026-01"), "identical") == [1]
    assert column(tallybook("rerate-invoice", invoice_id), "identical") == [True]
    assert column(
        tallybook("replay", str(tmp_path / "scratch"), "--runs", "1"), "ledger_matches"
    ) == [True]
    tallybook("query", "invoice_documents", "--output", str(tmp_path / "documents"))
    assert spark.read.parquet(str(tmp_path / "documents")).first().hash_matches


def test_bills_requests_exports_files_and_logs_upload_results(tallybook, tmp_path):
    tallybook("seed-plans")
    late_request = make_raw_request(1, meter="gb_stored") | {
        "received_at": "2026-02-01T00:00"
    }
    tallybook(
        "backfill",
        write_json_lines(
            tmp_path / "files", sent_event(occurred_at="2026-03-01T00:00:00Z")
        ),
    )
    tallybook("follow", "rollup")
    summary = tallybook(
        "end-to-end",
        write_json_lines(tmp_path / "requests", late_request),
        "2026-01",
        "--format",
        "json",
    )
    assert column(summary, "crm_total_cents") == [5000]
    assert column(tallybook("freshness"), "events") == [1]

    export_dir = Path(tallybook("export", "2026-01")[0]["folder"].removeprefix("file:"))
    assert any(
        "acme,acme" in file.read_text() for file in export_dir.glob("Account/*.csv")
    )
    aborted_job = {"job_id": 1, "entity": "Account", "finished_at": "2100-01-01T00:00"}
    uploads = write_json_lines(
        tmp_path / "uploads", aborted_job | {"sent": [{"external_id": "acme"}]}
    )
    tallybook("log-uploads", uploads, "--format", "json")
    assert column(tallybook("sync-retry", "2026-01"), "sent") == [1, 0, 0]


def test_output_is_truncated_only_with_explicit_limit(tallybook, tmp_path):
    tallybook(
        "backfill",
        write_json_lines(
            tmp_path / "files", *(sent_event(f"e{i:04d}") for i in range(1001))
        ),
    )
    assert tallybook("read", "usage_events", status=1) == []
    assert column(tallybook("read", "usage_events", "--limit", "2"), "event_id") == [
        "e0000",
        "e0001",
    ]


def test_malformed_month_exits_with_usage_error(tallybook):
    with pytest.raises(SystemExit) as exc_info:
        tallybook("close", "2026-13")
    assert exc_info.value.code == 2


def test_documentation_lists_every_query():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", markdown, re.MULTILINE)) == sorted(QUERIES)

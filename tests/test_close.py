import hashlib
import json
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tallybook.errors import CloseRejectedError, LocationError, NotFound, PeriodError
from tallybook.functions.times import utc_now
from tallybook.jobs import close
from tallybook.jobs.close import (
    CUTOFF_LAG,
    CloseResult,
    process_close_calls,
    close_overdue,
    close_period,
    read_ledger,
)
from tallybook.jobs.replay import replay
from tallybook.jobs.rerate import rerate, rerate_changes, rerate_invoice
from tallybook.periods import Period
from tallybook.sources.files import HadoopFileSystem
from tallybook.sources.tables import INVOICE_LINES, INVOICES, PRICE_PLANS
from tallybook.sources.warehouse import Warehouse, create_working_copy
from tests.builders import (
    STANDARD_PLANS,
    at,
    closed,
    event,
    make_table_df,
    plan,
    store,
    to_sorted_tuples,
    write_tables,
)

JANUARY, FEBRUARY, MARCH = (Period(2026, month) for month in (1, 2, 3))
FIRST_CUTOFF = at("2026-02-02")
SECOND_CUTOFF = at("2026-03-02")
JUST_AFTER_CUTOFF = "2026-02-02 00:00:00.000001"
EVENTS = [
    event("12345.5"),
    event(100, meter="storage"),
    event(999, customer="beta", received=FIRST_CUTOFF),
    event(10000, customer="delta", meter="storage"),
    event(900, customer="gamma"),
    event(100, customer="gamma", meter="storage"),
    event(200, customer="gamma", received=JUST_AFTER_CUTOFF),
    event(10, customer="gamma", meter="storage", received=SECOND_CUTOFF),
    event(10, "2026-02-01", customer="gamma", received="2026-01-31"),
    event(0, customer="idle"),
    event(5, "2025-11-30", customer="old"),
    event(0, customer="zero", meter="storage"),
    event(1, customer="zero", meter="storage", received=JUST_AFTER_CUTOFF),
]


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("ledger")
    source = write_tables(
        base_dir / "source", usage_events=EVENTS, price_plans=STANDARD_PLANS
    )
    warehouse = Warehouse.create(spark, str(base_dir / "warehouse"), source)
    close_period(warehouse, JANUARY, FIRST_CUTOFF)
    close_period(warehouse, FEBRUARY, SECOND_CUTOFF)
    return warehouse


def get_invoice_lines(warehouse, invoice_id):
    lines = (
        warehouse.snapshot().read(INVOICE_LINES).filter(f"invoice_id = '{invoice_id}'")
    )
    return to_sorted_tuples(lines, "line_no", "description", "quantity", "amount_cents")


def get_invoice_totals(warehouse, period):
    return dict(
        to_sorted_tuples(
            read_ledger(warehouse.snapshot(), [period])[0], "customer_id", "total_cents"
        )
    )


def test_close_applies_tiered_pricing_and_minimum_commits(ledger):
    assert get_invoice_lines(ledger, "inv_2026-01_acme") == [
        (1, "calls: tier (0, 1000]", 1000, 10000),
        (2, "calls: tier (1000, 10000]", 9000, 72000),
        (3, "calls: tier (10000, inf]", Decimal("2345.5"), 11728),
        (4, "storage: flat", 100, 230),
        (5, "storage: minimum commit shortfall", 1, 4770),
    ]
    expected = {
        "acme": 98728,
        "beta": 9990,
        "delta": 23000,
        "gamma": 14000,
        "old": 50,
        "zero": 5000,
    }
    assert get_invoice_totals(ledger, JANUARY) == expected


def test_late_usage_is_billed_at_marginal_rate_of_usage_period(ledger):
    assert get_invoice_lines(ledger, "inv_2026-02_gamma") == [
        (1, "calls: tier (0, 1000]", 10, 100),
        (2, "calls: late usage for 2026-01", 200, 1800),
        (3, "storage: late usage for 2026-01", 10, 0),
    ]
    assert get_invoice_lines(ledger, "inv_2026-01_old") == [
        (1, "calls: late usage for 2025-11", 5, 50)
    ]


def test_late_usage_for_zero_usage_month_is_charged_minimum_again(ledger):
    assert get_invoice_totals(ledger, FEBRUARY)["zero"] == 5000


def test_content_hash_matches_canonical_document(ledger):
    line = {
        "line_no": 1,
        "kind": "adjustment",
        "meter": "calls",
        "usage_period": "2025-11",
    }
    line |= {"description": "calls: late usage for 2025-11", "quantity": "5.000000"}
    line |= {"unit_price": None, "amount_cents": 50}
    document = {
        "id": "inv_2026-01_old",
        "customer_id": "old",
        "period": "2026-01",
        "currency": "USD",
    }
    canonical_json = json.dumps(
        document | {"total_cents": 50, "lines": [line]},
        sort_keys=True,
        separators=(",", ":"),
    )
    header = ledger.snapshot().read(INVOICES).filter("customer_id = 'old'").first()
    assert header.content_hash == hashlib.sha256(canonical_json.encode()).hexdigest()


def test_repeated_and_rejected_closes_do_not_commit(ledger):
    version = ledger.snapshot().version
    assert close_period(ledger, FEBRUARY) == CloseResult(
        "2026-02", SECOND_CUTOFF, True, 2, 6900, 3
    )
    with pytest.raises(CloseRejectedError):
        close_period(ledger, MARCH.plus(1))
    assert ledger.snapshot().version == version


def test_empty_month_closes_with_default_cutoff_lag(warehouse_of):
    earliest_cutoff = utc_now() - CUTOFF_LAG
    result = close_period(warehouse_of(), Period.parse("2020-01"))
    assert earliest_cutoff <= result.closed_at <= utc_now() - CUTOFF_LAG
    assert (result.already_closed, result.invoices, result.total_cents) == (False, 0, 0)


def test_rejects_future_cutoff(warehouse_of):
    warehouse = warehouse_of()
    current_month = Period.parse("current")
    for period, cutoff in (
        (current_month, current_month.end),
        (Period(2020, 1), utc_now() + timedelta(hours=1)),
    ):
        with pytest.raises(CloseRejectedError, match="still to come"):
            close_period(warehouse, period, cutoff)
    assert warehouse.snapshot().version == 1


@pytest.mark.parametrize(
    ("received", "cents", "drafts"), [(FIRST_CUTOFF, 70, 2), (JUST_AFTER_CUTOFF, 30, 1)]
)
def test_event_ingested_during_close_is_billed_if_received_by_cutoff(
    warehouse_of, monkeypatch, received, cents, drafts
):
    warehouse = warehouse_of(usage_events=[event(3)], price_plans=STANDARD_PLANS)
    draft_lines, draft_calls = close.draft_lines, []

    def draft_while_ingesting(*args):
        if not draft_calls:
            store(warehouse, event(4, received=received))
        draft_calls.append(args)
        return draft_lines(*args)

    monkeypatch.setattr(close, "draft_lines", draft_while_ingesting)
    assert (
        close_period(warehouse, JANUARY, FIRST_CUTOFF).total_cents,
        len(draft_calls),
    ) == (cents, drafts)


def test_queued_close_calls_are_processed_in_order(warehouse_of):
    events = [event(3), event(4, received="2026-03-02 12:00")]
    warehouse = warehouse_of(usage_events=events, price_plans=STANDARD_PLANS)
    later_cutoff = at("2026-03-03")
    calls = [
        (JANUARY, at("2026-01-31")),
        (JANUARY, SECOND_CUTOFF),
        (JANUARY, later_cutoff),
        (MARCH, later_cutoff),
    ]
    calls += [(FEBRUARY, SECOND_CUTOFF), (FEBRUARY, later_cutoff)]
    assert [
        result[2:] for result in to_sorted_tuples(process_close_calls(warehouse, calls))
    ] == [
        ("not_over", None, None, None, None),
        ("closed", SECOND_CUTOFF, 1, 30, 0),
        ("already_closed", SECOND_CUTOFF, 1, 30, 0),
        ("out_of_order", None, None, None, None),
        ("cutoff_not_later", None, None, None, None),
        ("closed", later_cutoff, 1, 40, 1),
    ]


def test_close_commits_nothing_when_publish_fails(ledger, warehouse_of, monkeypatch):
    warehouse = warehouse_of(usage_events=EVENTS[::-1], price_plans=STANDARD_PLANS)

    def fail_publish(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(HadoopFileSystem, "publish_text", fail_publish)
        close_period(warehouse, JANUARY, FIRST_CUTOFF)
    assert warehouse.snapshot().read(INVOICE_LINES).isEmpty()

    close_period(warehouse, JANUARY, FIRST_CUTOFF)
    actual, expected = (
        read_ledger(w.snapshot(), [JANUARY])[0] for w in (warehouse, ledger)
    )
    assert to_sorted_tuples(actual, "content_hash") == to_sorted_tuples(
        expected, "content_hash"
    )


def test_close_overdue_stops_at_missing_plan_and_resumes(spark, warehouse_of):
    events = [event(1), event(1, "2026-02-10", meter="fax"), event(1, "2026-03-03")]
    warehouse = warehouse_of(
        usage_events=events,
        price_plans=STANDARD_PLANS,
        billing_periods=[closed("2025-12", "2026-01-02")],
    )
    with pytest.raises(
        SparkRuntimeException, match="no price plan for meter fax in 2026-02"
    ):
        close_overdue(warehouse)
    assert warehouse.snapshot().calendar().latest.period == JANUARY

    warehouse.commit(
        warehouse.snapshot(),
        add={PRICE_PLANS: make_table_df(spark, PRICE_PLANS, [plan("fax", "1")])},
    )
    assert (close_overdue(warehouse), close_overdue(warehouse)) == ([FEBRUARY], [])


def test_rerating_unchanged_ledger_reports_no_differences(ledger):
    assert (
        to_sorted_tuples(rerate(ledger.snapshot()), "identical", "delta_cents")
        == [(True, 0)] * 8
    )
    with pytest.raises(PeriodError):
        rerate(ledger.snapshot(), MARCH)
    with pytest.raises(NotFound):
        rerate_invoice(ledger.snapshot(), "inv_2026-01_nobody")


def test_rerating_detects_backdated_price_change(spark, ledger):
    warehouse = create_working_copy(spark, ledger.root)
    backdated_plan = make_table_df(
        spark, PRICE_PLANS, [plan("storage", "0.02", 5000, start="2026-01-01")]
    )
    snapshot = warehouse.commit(warehouse.snapshot(), add={PRICE_PLANS: backdated_plan})

    changes = rerate_changes(snapshot, JANUARY)
    assert to_sorted_tuples(changes, "customer_id", "delta_cents", "changed_lines") == [
        ("acme", 0, 2),
        ("delta", -3000, 1),
        ("gamma", 0, 2),
    ]
    rerated_invoice = rerate_invoice(snapshot, "inv_2026-01_delta")
    assert to_sorted_tuples(
        rerated_invoice, "stored_total_cents", "recomputed_total_cents"
    ) == [(23000, 20000)]


def test_replays_match_each_other_and_the_ledger(spark, ledger, tmp_path):
    report = replay(ledger.snapshot(), str(tmp_path), runs=2, seed=5)

    assert report.runs_agree and report.ledger_matches
    assert [(run.events_replayed, run.invoices_rebuilt) for run in report.runs] == [
        (len(EVENTS), 8)
    ] * 2
    first, second = (
        spark.read.parquet(str(path)).collect()
        for path in tmp_path.glob("*/usage_events.parquet")
    )
    assert first != second and sorted(first) == sorted(second)


@pytest.mark.parametrize("suffix", ["", "/", "/inside", "/../warehouse"])
def test_replay_rejects_live_warehouse_as_scratch_dir(ledger, suffix):
    with pytest.raises(LocationError):
        replay(ledger.snapshot(), ledger.root.removeprefix("file:") + suffix)

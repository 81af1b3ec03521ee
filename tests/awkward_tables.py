"""A small synthetic dataset of all tables that covers edge cases in the billing rules.

Timestamps fall on month boundaries, on cutoffs and in the daylight saving gap, or are centuries off.
Quantities are zero, on a tier boundary or the maximum value. One customer has a third of the events, one
closed month has no invoices, and the ledger, the CRM and the upload files are deliberately corrupted.
"""

import csv
import io
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

from tallybook.plans.shared_sql import (
    BILLING_CTES,
    invoice_lines_cte,
    documents,
    ledger_records_ctes,
)
from tallybook.sources.entities import ENTITIES
from tests.builders import (
    at,
    closed,
    event,
    plan,
    make_request,
    sent_event,
    make_submission,
    tiers,
    write_tables,
)
from tests.specification import run_sql

CUTOFFS = {
    "2025-12": "2026-01-01 00:00",
    "2026-01": "2026-03-08 02:15",
    "2026-02": "2026-03-08 02:30",
    "2026-03": "2026-04-02 23:59:45.000001",
}
PLANS = [
    plan("calls", [("10", "0.105"), ("25.50", "0.0845"), (None, "0.000005")]),
    plan(
        "calls",
        [("10", "0"), (None, "0.015")],
        40,
        start="2026-02-01",
        created="2026-03-08 02:30",
    ),
    plan("calls", "0.333333", start="2026-03-02"),
    plan("Calls", [(None, "0.005")], 3, start="0001-01-01"),
    plan("disk", "0.023", 500),
    plan("disk", "0.023001", 500, start="2026-01-01", created="2026-05-01"),
    plan("future", "1", start="2026-06-02"),
]
_BOUNDARY_TIMESTAMPS = [
    *(f"2026-{month:02d}-01" for month in range(1, 7)),
    *CUTOFFS.values(),
    *(
        "2025-10-31 23:00",
        "2025-12-01",
        "2026-03-10 06:30",
        "2026-04-11",
        "2026-04-20 18:15",
    ),
    *("2026-05-03", "2026-05-15 12:30", "2026-06-03"),
]
_TIME_OFFSETS = [
    timedelta(microseconds=us)
    for us in (0, 0, 1, -1, -30_000_000, -29_999_999, 3_600_000_000)
]
_CUSTOMERS = ["big", "big", "big", "Big", "a", "a.b", "a-b", "a_b", "Z" * 64]
_QUANTITIES = ["0", "0", "0.000001", "1", "1", "5", "10", "15.5", "3.333333", "1000"]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    events = _make_events(rng)
    tables = {
        "usage_events": events,
        "ingest_requests": _make_requests(rng, events),
        "price_plans": PLANS,
        "plan_submissions": _make_submissions(),
        "billing_periods": [
            closed(*period_cutoff) for period_cutoff in CUTOFFS.items()
        ],
    }
    tables |= _make_ledger_tables(rng, write_tables(folder / "unbilled", **tables))
    tables |= _make_crm_tables(rng, write_tables(folder / "unsynced", **tables))
    return write_tables(folder / "all", **tables)


def _random_boundary_timestamp(rng):
    return at(rng.choice(_BOUNDARY_TIMESTAMPS)) + rng.choice(_TIME_OFFSETS)


def _make_events(rng):
    rows = []
    for _ in range(700):
        occurred = _random_boundary_timestamp(rng)
        received = rng.choice(
            [
                occurred,
                occurred + rng.choice(_TIME_OFFSETS),
                _random_boundary_timestamp(rng),
            ]
        )
        customer = rng.choice([*_CUSTOMERS, f"rare{rng.randrange(25)}"])
        meter = rng.choice(["calls", "calls", "Calls", "disk"])
        rows.append(event(rng.choice(_QUANTITIES), occurred, received, customer, meter))
    rows += [
        event("99999999999999.999999", day, customer="huge")
        for day in ["2026-03-05", "2026-04-05"] * 2
    ]
    extreme_timestamps = (
        "0001-01-01",
        "1969-12-31 23:59:59.999999",
        "9999-11-30 23:59:59",
    )
    for arrival_date in ("2026-01-05", "2026-04-20"):
        rows += [
            event(1, timestamp, arrival_date, meter="Calls")
            for timestamp in extreme_timestamps
        ]
    return rows + [
        event(0, "2026-06-10", meter="future"),
        event(2, "2026-06-11", meter="planless"),
    ]


def _make_requests(rng, stored_events):
    def random_event():
        event_id = rng.choice(
            [f"new:{rng.randrange(40)}", rng.choice(stored_events[:15])["event_id"]]
        )
        timestamp = f"{_random_boundary_timestamp(rng).isoformat()}{rng.choice(['Z', '+05:30', '-00:00'])}"
        quantity = rng.choice(["2", "2.0", 2, 0.1, "1e2", *[0] * 10, "-1"])
        return sent_event(
            event_id,
            customer_id=rng.choice(_CUSTOMERS),
            quantity=quantity,
            occurred_at=timestamp,
        )

    bodies = [
        rng.choice([random_event(), [random_event() for _ in range(3)]])
        for _ in range(60)
    ]
    bodies += [
        None,
        "",
        "[]",
        "null",
        [],
        [7, None],
        sent_event(17),
        sent_event("x ", note=None),
    ]
    bodies += [[sent_event("twice", quantity="5"), sent_event("twice", quantity=5.0)]]
    timestamps = [
        at(f"2026-06-{day}") + offset
        for day in (20, 21, 22)
        for offset in _TIME_OFFSETS
    ]
    request_ids = rng.sample(range(1000), len(bodies))
    rows = [
        make_request(id, body, rng.choice(timestamps))
        for id, body in zip(request_ids, bodies)
    ]
    return rows + rows[:5] + [rows[0]] * 30


def _make_submissions():
    return [
        make_submission(1, tiers=tiers(("007.50", "0.10"), (None, "0.000"))),
        make_submission(2),
        make_submission(3, meter="disk"),
        make_submission(4, meter="planless", unit_price="100"),
        make_submission(5, tiers=[None]),
        make_submission(6, tiers=tiers(("5", "1"), None, ("4", "1"))),
        make_submission(7, tiers=[]),
        make_submission(
            8, unit_price="1\n", min_commit_cents=None, meter=None, pricing_model=None
        ),
    ]


def _make_ledger_tables(rng, location):
    ctes = f"WITH {BILLING_CTES}, {invoice_lines_cte('lines', 'closes', usable='created_at <= cutoff')}"
    predicate = "billing_period != '2026-02' AND customer_id != 'a_b'"
    lines = run_sql(
        f"{ctes} FROM lines WHERE {predicate} ORDER BY ALL", location
    ).to_pylist()
    headers_sql = f"{ctes}, {documents('issued', 'lines', 'lines')} FROM issued WHERE {predicate} ORDER BY ALL"
    invoices = run_sql(headers_sql, location).to_pylist()
    for header in invoices:
        header["status"] = rng.choice(["finalized"] * 5 + ["void", "ON HOLD, disputed"])
        header["created_at"] = at(CUTOFFS[header["billing_period"]])
        header["total_cents"] += rng.random() < 0.1
    empty_invoice_id = invoices[0]["invoice_id"]
    lines = [
        line
        for line in lines
        if line["invoice_id"] != empty_invoice_id and rng.random() > 0.03
    ]
    for line in rng.sample(lines, 4):
        line["quantity"] += Decimal("0.000001")
    duplicates = [
        line | {"line_no": line["line_no"] + 100, "amount_cents": 1}
        for line in rng.sample(lines, 4)
    ]
    return {"invoices": invoices, "invoice_lines": lines + duplicates}


def _make_crm_tables(rng, location):
    records = run_sql(
        f"WITH {ledger_records_ctes()} FROM records ORDER BY ALL", location
    ).to_pylist()
    tables = {"crm_sync_log": [], "crm_bulk_jobs": []}
    for entity in ENTITIES:
        entity_records = [r for r in records if r["entity"] == entity.name]
        crm_records = [r for r in entity_records if rng.random() > 0.2] + [
            entity_records[0] | {"external_id": "stray "}
        ]
        tables[entity.table.name] = [_make_crm_row(rng, entity, r) for r in crm_records]
        tables["crm_sync_log"] += [
            _make_sync_log_row(rng, r) for r in entity_records if rng.random() > 0.3
        ]
        tables["crm_bulk_jobs"] += [
            _make_bulk_job(rng, entity, entity_records[:5]) for _ in range(25)
        ]
    for job_id, job in zip(rng.sample(range(1000), 75), tables["crm_bulk_jobs"]):
        job["job_id"] = job_id
    tables["crm_bulk_jobs"] += tables["crm_bulk_jobs"][:9]
    return tables


def _make_crm_row(rng, entity, record):
    row = record | {
        "crm_id": f"id-{record['external_id']}",
        "account_id": f"id-{record['parent_customer']}",
    }
    for numeric_col in ("quantity", "total"):
        if row[numeric_col] and rng.random() < 0.5:
            row[numeric_col] = f"{Decimal(row[numeric_col]).normalize():E}"
    if rng.random() < 0.25:
        corrupted_col = rng.choice(list(entity.table.columns)[2:])
        row[corrupted_col] = rng.choice(
            [None, "7" if corrupted_col in ("quantity", "total") else "id-big"]
        )
    return row


def _make_sync_log_row(rng, record):
    status = rng.choice(["ok"] * 4 + ["failed"])
    payload_hash = rng.choice([record["payload_hash"]] * 4 + ["stale"])
    details = {
        "crm_id": None,
        "error_text": None,
        "synced_at": _random_upload_time(rng),
    }
    return record | details | {"status": status, "payload_hash": payload_hash}


def _random_upload_time(rng):
    return at("2026-04-03") + timedelta(minutes=20 * rng.randrange(10))


def _make_bulk_job(rng, entity, records):
    ids = [record["external_id"] for record in records]

    def make_result_csv(result_column, result_values, num_rows):
        columns = [
            "sf__Id",
            result_column,
            *rng.sample(list(entity.fields), len(entity.fields)),
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.DictWriter(
            buffer, columns, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writeheader()
        for id in rng.choices(ids, k=num_rows):
            result = {
                "sf__Id": rng.choice(["", "x1", "x2"]),
                result_column: rng.choice(result_values),
            }
            writer.writerow(result | {entity.external_id_field: id})
        return rng.choice(
            [buffer.getvalue()] * 3 + [buffer.getvalue().rstrip("\r\n"), "", None]
        )

    errors = [
        'a "quoted", word',
        "two\r\nlines\n",
        "ends in \\",
        " padded ",
        "",
        '"',
        "größer",
    ]
    return {
        "entity": entity.name,
        "finished_at": _random_upload_time(rng),
        "sent": [
            {"external_id": id, "payload_hash": f"h{rng.randrange(9)}"}
            for id in rng.sample(ids, 4)
        ],
        "success_csv": make_result_csv(
            "sf__Created", ["true", "TRUE", "false"], rng.randrange(3)
        ),
        "failed_csv": make_result_csv("sf__Error", errors, rng.randrange(5)),
    }

import gzip
import json
import random
from decimal import Decimal
from functools import partial
from threading import Barrier

import pytest

from tallybook.jobs import ingest
from tallybook.jobs.close import close_period
from tallybook.jobs.ingest import (
    FileLoadResult,
    StagedEvents,
    count_acknowledgements,
    ingest_requests,
    load_event_files,
)
from tallybook.periods import Period
from tallybook.sources.inputs import stream_input
from tallybook.sources.scratch import materialize
from tallybook.sources.tables import (
    INGEST_REQUESTS,
    REFUSED_LINES,
    REFUSED_REQUESTS,
    STRANDED_EVENTS,
    USAGE_EVENTS,
)
from tallybook.streaming.ingest import start_ingestion
from tallybook.threads import run_concurrently
from tests.builders import (
    at,
    closed,
    event,
    make_table_df,
    make_request,
    sent_event,
    to_sorted_tuples,
    write_rows,
)

COUNT_COLUMNS = ("request_id", "outcome", "received", "accepted", "duplicates")


def test_first_write_wins_and_rerun_is_idempotent(spark, warehouse_of):
    warehouse = warehouse_of(usage_events=[event(5, id="old")])
    invalid_request = make_request(
        1, [sent_event("a", quantity="1"), sent_event("")], "2026-01-10 08:00"
    )
    rows = [
        invalid_request,
        invalid_request,
        make_request(2, sent_event("a", quantity="4"), "2026-01-10 10:00"),
        make_request(
            3,
            [sent_event("a", quantity="2"), sent_event("a", quantity="3")],
            "2026-01-10 09:00",
        ),
        make_request(
            4, [sent_event("old", quantity="500"), sent_event("A")], "2026-01-10 09:00"
        ),
    ]
    requests = make_table_df(spark, INGEST_REQUESTS, rows)

    first_report = ingest_requests(warehouse, requests).report()
    second_report = ingest_requests(warehouse, requests).report()

    assert to_sorted_tuples(first_report, *COUNT_COLUMNS) == [
        (1, "invalid", 0, 0, 0),
        (2, "ok", 1, 0, 1),
        (3, "ok", 2, 1, 1),
        (4, "ok", 2, 1, 1),
    ]
    assert {row.accepted for row in second_report.collect()} == {0}
    tables = warehouse.snapshot()
    assert to_sorted_tuples(
        tables.read(USAGE_EVENTS), "event_id", "quantity", "received_at"
    ) == [
        ("A", 1, at("2026-01-10 09:00")),
        ("a", 2, at("2026-01-10 09:00")),
        ("old", 5, at("2026-01-10 12:00")),
    ]
    assert to_sorted_tuples(tables.read(REFUSED_REQUESTS), "body", "reason") == [
        (invalid_request["body"], "invalid")
    ]


def test_deduplicates_out_of_order_redeliveries(spark, warehouse_of):
    rng, warehouse = random.Random(42), warehouse_of()
    events = [sent_event(f"e{i}", quantity=str(i)) for i in range(9000)]
    events += rng.choices(events, k=1000)
    rng.shuffle(events)
    rows = [make_request(i, events[i::10]) for i in range(10)]

    report = ingest_requests(
        warehouse, make_table_df(spark, INGEST_REQUESTS, rows)
    ).report()

    assert to_sorted_tuples(report.groupBy().sum(*COUNT_COLUMNS[2:])) == [
        (10_000, 9000, 1000)
    ]
    assert to_sorted_tuples(warehouse.snapshot().read(USAGE_EVENTS), "quantity") == [
        (i,) for i in range(9000)
    ]


@pytest.mark.parametrize("as_stream", [False, True])
def test_event_missed_by_close_is_recorded_as_stranded_once(
    spark, warehouse_of, tmp_path, caplog, as_stream
):
    warehouse = warehouse_of(billing_periods=[closed("2026-01", "2026-02-02")])
    rows = [
        make_request(1, sent_event("missed"), "2026-02-02"),
        make_request(2, sent_event("late"), "2026-02-03"),
    ]
    for attempt in range(2):
        if as_stream:
            write_rows(tmp_path / f"{attempt}.parquet", INGEST_REQUESTS, rows)
            start_ingestion(
                warehouse, stream_input(spark, INGEST_REQUESTS, str(tmp_path))
            ).awaitTermination()
        else:
            ingest_requests(warehouse, make_table_df(spark, INGEST_REQUESTS, rows))
    assert to_sorted_tuples(warehouse.snapshot().read(STRANDED_EVENTS), "event_id") == [
        ("missed",)
    ]
    assert "1 new events were received before their month was closed" in caplog.text


def test_event_is_recorded_as_stranded_if_close_commits_during_ingestion(
    spark, warehouse_of, monkeypatch
):
    warehouse = warehouse_of()
    original_changes = StagedEvents.changes

    def plan_changes_then_close(*args):
        planned_changes = original_changes(*args)
        close_period(warehouse, Period(2026, 1), at("2026-02-02"))
        return planned_changes

    monkeypatch.setattr(StagedEvents, "changes", plan_changes_then_close)
    ingest_requests(
        warehouse,
        make_table_df(spark, INGEST_REQUESTS, [make_request(1, sent_event("missed"))]),
    )
    assert to_sorted_tuples(warehouse.snapshot().read(STRANDED_EVENTS), "event_id") == [
        ("missed",)
    ]


def test_concurrent_overlapping_batches_succeed_without_duplicates(spark, warehouse_of):
    warehouse = warehouse_of()
    batches = [
        [make_request(i, [sent_event(f"e{i + offset}") for offset in range(3)])]
        for i in range(4)
    ]
    jobs = (
        partial(ingest_requests, warehouse, make_table_df(spark, INGEST_REQUESTS, rows))
        for rows in batches
    )
    ack_counts = count_acknowledgements(run_concurrently(spark, *jobs))

    assert to_sorted_tuples(ack_counts) == [
        (f"e{i}", copies, 1) for i, copies in enumerate([1, 2, 3, 3, 2, 1])
    ]
    assert to_sorted_tuples(warehouse.snapshot().read(USAGE_EVENTS), "event_id") == [
        (f"e{i}",) for i in range(6)
    ]


def test_writers_retry_only_once_after_commit_conflict(
    spark, warehouse_of, monkeypatch
):
    warehouse = warehouse_of()
    original_changes = StagedEvents.changes
    barrier = Barrier(4)
    versions = []

    def plan_changes_with_barrier(staged_events, tables):
        versions.append(tables.version)
        if tables.version == 1:
            barrier.wait(timeout=300)
        return original_changes(staged_events, tables)

    monkeypatch.setattr(StagedEvents, "changes", plan_changes_with_barrier)
    batches = [
        make_table_df(spark, INGEST_REQUESTS, [make_request(i, sent_event(f"e{i}"))])
        for i in range(4)
    ]
    run_concurrently(
        spark, *(partial(ingest_requests, warehouse, batch) for batch in batches)
    )

    assert versions == [1, 1, 1, 1, 2, 3, 4]
    assert to_sorted_tuples(warehouse.snapshot().read(USAGE_EVENTS), "event_id") == [
        (f"e{i}",) for i in range(4)
    ]


def test_file_load_is_idempotent_and_quarantines_invalid_lines(warehouse_of, tmp_path):
    # The invalid lines are synthetic test data.
    invalid_lines = ["{not json", json.dumps(sent_event("c", quantity="-1"))]
    first_batch = [
        sent_event("a", quantity="12345678901234.000001"),
        sent_event("a", quantity="1"),
    ]
    second_batch = [sent_event("a", quantity="2"), sent_event("b")]
    (tmp_path / "1.jsonl").write_text(
        "\n".join([*map(json.dumps, first_batch), "", *invalid_lines, invalid_lines[0]])
    )
    (tmp_path / "2.jsonl").write_text("\r\n".join(map(json.dumps, second_batch)))
    warehouse = warehouse_of()
    received_at = at("2026-02-01")

    assert load_event_files(warehouse, str(tmp_path), received_at) == FileLoadResult(
        7, 3, 2, 2, 0
    )
    assert load_event_files(warehouse, str(tmp_path)) == FileLoadResult(7, 3, 0, 4, 0)

    tables = warehouse.snapshot()
    assert to_sorted_tuples(
        tables.read(USAGE_EVENTS), "event_id", "quantity", "received_at"
    ) == [
        ("a", Decimal("12345678901234.000001"), received_at),
        ("b", 1, received_at),
    ]
    assert to_sorted_tuples(tables.read(REFUSED_LINES), "faults", "line") == list(
        zip([["body"], ["quantity"]], invalid_lines)
    )


def test_duplicate_lines_are_counted_but_not_materialized(
    warehouse_of, tmp_path, monkeypatch
):
    # The invalid lines are synthetic test data.
    events = [
        sent_event("a", quantity="-1"),
        sent_event("a", quantity="2"),
        sent_event("a", quantity="1"),
    ]
    lines = [*map(json.dumps, events), "{not json"] * 50
    (tmp_path / "1.jsonl.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    warehouse, materialized_dfs = warehouse_of(), []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(ingest, "materialize", materialize_spy)
    assert load_event_files(warehouse, str(tmp_path)) == FileLoadResult(
        200, 100, 1, 99, 0
    )
    assert max(df.count() for df in materialized_dfs) == 3
    assert to_sorted_tuples(
        warehouse.snapshot().read(USAGE_EVENTS), "event_id", "quantity"
    ) == [("a", 2)]

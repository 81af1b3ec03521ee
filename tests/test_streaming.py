import itertools
from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallybook.jobs.close import close_period
from tallybook.jobs.rollup import rebuild, rebuild_range, repair, run_pass
from tallybook.periods import Period
from tallybook.sources.inputs import stream_input
from tallybook.sources.tables import (
    INGEST_REQUESTS,
    LATE_EVENTS,
    LIVE_EVENTS,
    REFUSED_REQUESTS,
    RUNNING_ESTIMATES,
    TIER_NOTICES,
    USAGE_EVENTS,
    USAGE_HOURLY,
)
from tallybook.sources.warehouse import Warehouse
from tallybook.streaming import charges
from tallybook.streaming.ingest import start_ingestion
from tallybook.streaming.late_events import start_late_routing
from tallybook.streaming.live_events import start_live_events
from tallybook.streaming.rollup import get_commit_latencies, start_rollup
from tests.builders import (
    STANDARD_PLANS,
    at,
    closed,
    event,
    make_request,
    sent_event,
    store,
    to_sorted_tuples,
    write_rows,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows to a new input file and runs a stream over all available data."""
    file_counter = itertools.count()

    def run_stream(start_stream, warehouse, table, rows, **options):
        if rows:
            write_rows(tmp_path / f"{next(file_counter)}.parquet", table, rows)
        start_stream(
            warehouse, stream_input(spark, table, str(tmp_path)), **options
        ).awaitTermination()

    return run_stream


def follow(start_stream, warehouse, *events, **options):
    """Append events to the event store, then run a stream that consumes all available data from it."""
    if events:
        store(warehouse, *events)
    start_stream(warehouse, **options).awaitTermination()


def test_ingestion_deduplicates_without_time_limit(deliver, warehouse_of):
    warehouse = warehouse_of(usage_events=[event(5, id="old")])
    deliver(
        start_ingestion,
        warehouse,
        INGEST_REQUESTS,
        [make_request(1, sent_event("a")), make_request(2, None)],
    )
    later_events = [
        sent_event(event_id, quantity="9") for event_id in ("a", "old", "b")
    ]
    deliver(
        start_ingestion,
        warehouse,
        INGEST_REQUESTS,
        [make_request(3, later_events, "2036-01-01")],
    )

    snapshot = warehouse.snapshot()
    assert to_sorted_tuples(snapshot.read(USAGE_EVENTS), "event_id", "quantity") == [
        ("a", 1),
        ("b", 9),
        ("old", 5),
    ]
    assert to_sorted_tuples(
        snapshot.read(REFUSED_REQUESTS), "request_id", "reason"
    ) == [(2, "invalid")]


@contextmanager
def crash_after_commit():
    """Fail a stream after the warehouse commit but before Spark checkpoints the micro-batch as complete."""
    original_commit = Warehouse.commit

    def commit_then_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("made-up failure")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException
    ):
        monkeypatch.setattr(Warehouse, "commit", commit_then_crash)
        yield


def test_batch_replayed_after_crash_is_counted_once(warehouse_of):
    warehouse = warehouse_of()
    follow(start_rollup, warehouse, event(5))
    store(warehouse, event(7, received="2031-01-01"))
    with crash_after_commit():
        follow(start_rollup, warehouse)
    follow(start_rollup, warehouse)

    assert to_sorted_tuples(
        warehouse.snapshot().read(USAGE_HOURLY), "quantity", "events"
    ) == [(12, 2)]
    assert (
        to_sorted_tuples(
            get_commit_latencies(warehouse).selectExpr(
                "events", "visible_at > stored_at"
            )
        )
        == [(1, True)] * 2
    )


def test_deduplication_state_is_recovered_after_crash(deliver, warehouse_of):
    warehouse = warehouse_of()
    with crash_after_commit():
        deliver(
            start_live_events,
            warehouse,
            INGEST_REQUESTS,
            [make_request(1, sent_event("a"))],
        )
    resend = make_request(
        2, [sent_event("a", quantity="9"), sent_event("b")], "2026-01-11"
    )
    deliver(start_live_events, warehouse, INGEST_REQUESTS, [resend])

    assert to_sorted_tuples(
        warehouse.snapshot().read(LIVE_EVENTS), "event_id", "quantity"
    ) == [("a", 1), ("b", 1)]


def test_stream_resumes_after_checkpoint_loss(warehouse_of):
    warehouse = warehouse_of(usage_events=[event(5)])
    follow(start_rollup, warehouse)
    follow(start_rollup, warehouse, event(7), checkpoint="another")
    assert to_sorted_tuples(warehouse.snapshot().read(USAGE_HOURLY), "quantity") == [
        (12,)
    ]


def test_stream_processes_each_commit_once_and_ignores_compaction(warehouse_of):
    warehouse = warehouse_of(usage_events=[event(5)])
    follow(start_rollup, warehouse)
    store(warehouse, event(7))
    warehouse.compact(USAGE_EVENTS)
    follow(start_rollup, warehouse)
    assert to_sorted_tuples(warehouse.snapshot().read(USAGE_HOURLY), "quantity") == [
        (12,)
    ]


def rebuild_one_day(warehouse):
    rebuild_range(warehouse, at("2026-01-10"), at("2026-01-11"))


@pytest.mark.parametrize("recompute", [rebuild, run_pass, repair, rebuild_one_day])
def test_batch_and_streaming_jobs_share_rollup_without_double_counting(
    warehouse_of, recompute
):
    warehouse = warehouse_of(usage_events=[event(1)])
    follow(start_rollup, warehouse)
    store(warehouse, event(2), event(8, "2026-01-20"))
    recompute(warehouse)
    follow(start_rollup, warehouse, event(4))
    assert to_sorted_tuples(warehouse.snapshot().read(USAGE_HOURLY), "quantity") == [
        (7,),
        (8,),
    ]


def test_repair_fixes_corrupted_streaming_rollup_and_is_idempotent(warehouse_of):
    warehouse = warehouse_of(
        usage_events=[event(day, f"2026-01-0{day}") for day in (1, 2, 3)]
    )
    follow(start_rollup, warehouse)
    base = warehouse.snapshot()
    corrupted_df = (
        base.read(USAGE_HOURLY).filter("quantity > 1").replace(2, 20, "quantity")
    )
    warehouse.commit(base, replace={USAGE_HOURLY: corrupted_df})
    assert to_sorted_tuples(repair(warehouse), "old_quantity", "new_quantity") == [
        (None, 1),
        (20, 2),
    ]
    assert repair(warehouse).isEmpty()


def test_estimates_retain_meters_absent_from_batch(warehouse_of):
    warehouse = warehouse_of(price_plans=STANDARD_PLANS)
    first_batch = [event(900), event(1, meter="storage"), event(1, meter="fax")]
    follow(charges.start_estimates, warehouse, *first_batch)
    follow(charges.start_estimates, warehouse, event(200))
    assert to_sorted_tuples(warehouse.snapshot().read(RUNNING_ESTIMATES)) == [
        ("acme", "2026-01", 4, 15800, 1)
    ]


def test_tier_notice_is_emitted_once_when_threshold_is_exceeded(warehouse_of):
    warehouse = warehouse_of(price_plans=STANDARD_PLANS)
    batches = [
        [event(1000)],
        [event(0, id="a"), event(9001, id="b"), event(1, id="c")],
        [event(50000)],
    ]
    for batch in batches:
        follow(charges.start_tier_notices, warehouse, *batch)
    notices_df = warehouse.snapshot().read(TIER_NOTICES)
    assert to_sorted_tuples(notices_df, "tier_no", "event_id", "running_quantity") == [
        (2, "b", 10001),
        (3, "b", 10001),
    ]


def test_late_events_are_appended_once_across_restarts(warehouse_of):
    periods = [closed("2026-01", "2026-02-02"), closed("2026-02", "2026-03-02")]
    warehouse = warehouse_of(billing_periods=periods)
    first_batch = [
        event(1, received="2026-02-02"),
        event(2, received="2026-02-02 00:00:00.000001"),
    ]
    second_batch = [
        event(3, received="2026-03-03"),
        event(4, "2026-03-01", received="2027-01-01"),
    ]
    for batch in (first_batch, second_batch, []):
        follow(start_late_routing, warehouse, *batch)
    late_df = warehouse.snapshot().read(LATE_EVENTS)
    assert to_sorted_tuples(late_df, "quantity", "closes_missed", "late_by_us") == [
        (2, 1, 1),
        (3, 2, 29 * 86_400_000_000),
    ]


def test_event_read_before_period_close_can_be_marked_late(warehouse_of):
    warehouse = warehouse_of()
    follow(start_late_routing, warehouse, event(2, received="2026-02-02 00:00:01"))
    close_period(warehouse, Period(2026, 1), at("2026-02-02"))
    follow(start_late_routing, warehouse)
    assert to_sorted_tuples(
        warehouse.snapshot().read(LATE_EVENTS), "quantity", "late_by_us"
    ) == [(2, 1_000_000)]


def test_live_events_deduplication_state_expires_after_horizon(deliver, warehouse_of):
    warehouse = warehouse_of()
    batches = [
        make_request(1, [sent_event("a"), sent_event("a")], "2026-05-01 00:00"),
        make_request(2, [sent_event("a"), sent_event("b")], "2026-05-01 00:59"),
        make_request(3, [sent_event("c")], "2026-05-01 06:00"),
        make_request(4, [sent_event("a"), sent_event("c")], "2026-05-01 06:01"),
    ]
    for batch in batches:
        deliver(
            start_live_events,
            warehouse,
            INGEST_REQUESTS,
            [batch],
            horizon=timedelta(hours=1),
        )

    emitted_rows = to_sorted_tuples(
        warehouse.snapshot().read(LIVE_EVENTS), "received_at", "event_id"
    )
    assert [event_id for _, event_id in emitted_rows] == ["a", "b", "c", "a"]


def test_out_of_order_live_events_are_not_dropped(deliver, warehouse_of):
    warehouse = warehouse_of()
    arrivals = zip(
        "abccd", ("05-02 01:05", "05-02 01:06", "05-01 23:59", "05-02 01:10", "01-11")
    )
    for request_id, (event_id, received_at) in enumerate(arrivals):
        batch = [make_request(request_id, sent_event(event_id), f"2026-{received_at}")]
        deliver(start_live_events, warehouse, INGEST_REQUESTS, batch)
    assert to_sorted_tuples(warehouse.snapshot().read(LIVE_EVENTS), "event_id") == [
        (event_id,) for event_id in "abcd"
    ]

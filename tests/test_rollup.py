from datetime import timedelta

import pytest

from tallybook.errors import ConsistencyCheckError
from tallybook.jobs.rollup import (
    PassReport,
    rebuild,
    rebuild_range,
    run_pass,
    run_rollup_passes,
    verify_total,
)
from tallybook.sources.tables import USAGE_HOURLY
from tests.builders import at, event, store, to_sorted_tuples


def cells(warehouse, *columns):
    return to_sorted_tuples(
        warehouse.snapshot().read(USAGE_HOURLY), "hour_start", "quantity", *columns
    )


def test_rebuild_aggregates_by_hour_and_overwrites_table(warehouse_of):
    events = [event(1, "2026-01-10 10:59:59.999999"), event(2, "2026-01-10 11:00")]
    warehouse = warehouse_of(usage_events=events)
    rebuild(warehouse)
    store(warehouse, event(4, "2026-01-10 11:30"))
    with pytest.raises(ConsistencyCheckError):
        verify_total(warehouse.snapshot())

    verify_total(rebuild(warehouse))
    assert cells(warehouse, "events") == [
        (at("2026-01-10 10:00"), 1, 1),
        (at("2026-01-10 11:00"), 6, 2),
    ]


def test_incremental_passes_recompute_past_hours_and_skip_unchanged_rows(warehouse_of):
    first_run_at = at("2026-02-01")
    second_run_at = at("2026-03-01")
    warehouse = warehouse_of(
        usage_events=[
            event(5, "2026-01-10 10:00"),
            event(7, "2026-01-10 10:30", received="2026-02-20"),
            event(1, "2026-01-10 11:00"),
            event(0, "2026-01-10 11:30", received="2026-02-20"),
            event(3, "2026-01-10 12:00", received="2026-01-31 23:59:31"),
            event(9, "2026-01-10 13:00", received="2026-01-31 23:59:30"),
        ]
    )
    assert run_pass(
        warehouse, first_run_at, received_through=first_run_at
    ) == PassReport(first_run_at, 4, 4)
    assert run_pass(warehouse, second_run_at) == PassReport(second_run_at, 3, 1)
    assert run_pass(warehouse, second_run_at) == PassReport(second_run_at, 0, 0)
    assert [row[1:] for row in cells(warehouse, "events", "updated_at")] == [
        (12, 2, second_run_at),
        (1, 2, first_run_at),
        (3, 1, first_run_at),
        (9, 1, first_run_at),
    ]


def test_incremental_pass_includes_events_stored_long_after_receipt(warehouse_of):
    warehouse = warehouse_of(usage_events=[event(5)])
    passes = run_rollup_passes(warehouse, pause=timedelta(0))
    next(passes)
    store(warehouse, event(7))
    assert next(passes).rows_changed == 1
    assert cells(warehouse) == [(at("2026-01-10 12:00"), 12)]


def test_rebuild_range_truncates_bounds_to_whole_hours(warehouse_of):
    event_times = ["09:50", "10:10", "10:30", "11:15", "11:45", "12:00"]
    events = [
        event(2**i, f"2026-01-10 {event_time}")
        for i, event_time in enumerate(event_times)
    ]
    warehouse = warehouse_of(usage_events=events)
    time_range = at("2026-01-10 10:30"), at("2026-01-10 11:15")

    assert to_sorted_tuples(
        rebuild_range(warehouse, *time_range), "old_quantity", "new_quantity"
    ) == [(None, 6)]
    assert rebuild_range(warehouse, *time_range).isEmpty()
    assert cells(warehouse) == [(at("2026-01-10 10:00"), 6)]

"""CLI commands for event ingestion, rollups and usage reporting."""

from tallybook.cli.commands import (
    FORMAT_ARG,
    NEEDS_ATTENTION,
    OK,
    OUTPUT_ARGS,
    Call,
    Commands,
    argument,
    month,
    seconds,
    time,
)
from tallybook.jobs import ingest as ingest_jobs
from tallybook.jobs import rollup as rollup_jobs
from tallybook.operators import dashboard, first_write, monitoring
from tallybook.operators.price_plans import build_price_list
from tallybook.operators.requests import MAX_BATCH_EVENTS
from tallybook.operators.rollup import CELL_KEY, compare_with_events
from tallybook.sources.inputs import read_input, stream_input
from tallybook.sources.literal import create_literal_df
from tallybook.sources.scratch import materialize
from tallybook.sources.tables import (
    EVENT_IDS,
    INGEST_REQUESTS,
    PRICE_PLANS,
    USAGE_EVENTS,
    USAGE_HOURLY,
)
from tallybook.streaming import charges
from tallybook.streaming.ingest import start_ingestion
from tallybook.streaming.late_events import start_late_routing
from tallybook.streaming.live_events import start_live_events
from tallybook.streaming.rollup import get_commit_latencies, start_rollup

REQUEST_STREAMS = {"ingest": start_ingestion, "live-events": start_live_events}
EVENT_STREAMS = {
    "rollup": start_rollup,
    "estimates": charges.start_estimates,
    "tier-notices": charges.start_tier_notices,
    "late-events": start_late_routing,
}
_INTERVAL_ARG = argument(
    "--every",
    "keep running, at this many seconds; default: stop when done",
    type=seconds,
)
_CUSTOMER_ARG = argument("customer", "a customer id")
_MONTH_ARG = argument(
    "month",
    "YYYY-MM; default: the current month",
    type=month,
    nargs="?",
    default="current",
)

commands = Commands()


@commands.add(
    argument("requests", "files of raw requests"),
    argument(
        "--max-events",
        "the largest batch to accept",
        type=int,
        default=MAX_BATCH_EVENTS,
    ),
    FORMAT_ARG,
    *OUTPUT_ARGS,
)
def ingest(call: Call) -> int:
    """Ingest raw requests and report each one's outcome."""
    requests_df = read_input(
        call.spark, INGEST_REQUESTS, call.args.requests, call.args.format
    )
    result = ingest_jobs.ingest_requests(
        call.warehouse, requests_df, call.args.max_events
    )
    call.show(result.report(), "request_id")
    return NEEDS_ATTENTION if result.intake.stranded else OK


@commands.add(
    argument("files", "JSON Lines files with one event per line"),
    argument(
        "--received-at", "the arrival time to stamp them with; default: now", type=time
    ),
)
def backfill(call: Call) -> int:
    """Load event files into the event store."""
    result = ingest_jobs.load_event_files(
        call.warehouse, call.args.files, call.args.received_at
    )
    call.report(result)
    return NEEDS_ATTENTION if result.stranded else OK


@commands.add(argument("event_id", "the id that the producer gave the event"))
def event(call: Call) -> None:
    """Show one stored event."""
    tables = call.tables()
    ids_df = create_literal_df(call.spark, [(call.args.event_id,)], "event_id string")
    events_df = first_write.fetch_events(
        ids_df, tables.read(EVENT_IDS), tables.read(USAGE_EVENTS)
    )
    call.show_one(
        events_df.select(*USAGE_EVENTS.columns), f"event {call.args.event_id}"
    )


@commands.add(_INTERVAL_ARG)
def rollup(call: Call) -> None:
    """Incrementally refresh hourly usage by recomputing the rollup cells that have new events."""
    if call.args.every is None:
        call.report(rollup_jobs.run_pass(call.warehouse))
        return
    for report in rollup_jobs.run_rollup_passes(call.warehouse, call.args.every):
        call.report(report)


@commands.add()
def rollup_rebuild(call: Call) -> None:
    """Fully rebuild hourly usage from all events."""
    call.report(
        {"cells": rollup_jobs.rebuild(call.warehouse).read(USAGE_HOURLY).count()}
    )


@commands.add(
    argument("start", "the first instant of the range", type=time),
    argument("end", "the first instant after the range", type=time),
    *OUTPUT_ARGS,
)
def rollup_range(call: Call) -> None:
    """Recompute hourly usage for a time range and show the rollup cells that changed."""
    call.show(
        rollup_jobs.rebuild_range(call.warehouse, call.args.start, call.args.end),
        *CELL_KEY,
    )


@commands.add(*OUTPUT_ARGS)
def rollup_repair(call: Call) -> None:
    """Repair the hourly rollup cells that differ from the raw events, and show the changes."""
    call.show(rollup_jobs.repair(call.warehouse), *CELL_KEY)


@commands.add(*OUTPUT_ARGS)
def rollup_check(call: Call) -> int:
    """Compare stored hourly usage with the raw events."""
    tables = call.tables()
    comparison_df = materialize(
        compare_with_events(tables.read(USAGE_HOURLY), tables.read(USAGE_EVENTS))
    )
    call.show(comparison_df, "usage_period", "meter")
    return (
        OK
        if comparison_df.filter("missing_cells + stale_cells > 0").isEmpty()
        else NEEDS_ATTENTION
    )


@commands.add(
    argument("job", "the job to run", choices=REQUEST_STREAMS),
    argument("inbox", "the folder in which files of requests appear"),
    argument("--max-bytes", "the most input to take in one micro-batch", type=int),
    FORMAT_ARG,
    _INTERVAL_ARG,
)
def stream(call: Call) -> None:
    """Run a streaming job on a directory of requests, resuming from its checkpoint."""
    args = call.args
    requests_df = stream_input(
        call.spark, INGEST_REQUESTS, args.inbox, args.format, args.max_bytes
    )
    REQUEST_STREAMS[args.job](
        call.warehouse, requests_df, args.every
    ).awaitTermination()


@commands.add(argument("job", "the job to run", choices=EVENT_STREAMS), _INTERVAL_ARG)
def follow(call: Call) -> None:
    """Run a streaming job on the warehouse's stored events, resuming from its checkpoint."""
    EVENT_STREAMS[call.args.job](
        call.warehouse, interval=call.args.every
    ).awaitTermination()


@commands.add(*OUTPUT_ARGS)
def freshness(call: Call) -> None:
    """Show the rollup stream's processing latency for stored events, by day."""
    call.show(
        monitoring.rollup_freshness(get_commit_latencies(call.warehouse)), "stored_day"
    )


@commands.add(
    _CUSTOMER_ARG,
    _MONTH_ARG,
    argument(
        "--granularity",
        "size of the buckets",
        choices=dashboard.GRANULARITIES,
        default="daily",
    ),
    *OUTPUT_ARGS,
)
def usage(call: Call) -> None:
    """Show one customer's usage in a month, by day or by hour."""
    usage_df = rollup_jobs.get_customer_hourly_usage(
        call.tables(), call.args.customer, call.args.month
    )
    call.show(
        dashboard.usage_series(usage_df, [call.args.granularity]),
        "bucket_start",
        "meter",
    )


@commands.add(_CUSTOMER_ARG, _MONTH_ARG, *OUTPUT_ARGS)
def estimate(call: Call) -> None:
    """Show one customer's estimated month-to-date charges."""
    tables = call.tables()
    usage_df = rollup_jobs.get_customer_hourly_usage(tables, call.args.customer)
    call.show(
        dashboard.month_to_date_usage(
            usage_df, build_price_list(tables.read(PRICE_PLANS)), call.args.month
        ),
        "meter",
    )

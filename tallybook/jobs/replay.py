"""Verify that invoices are reproducible from the event log alone, regardless of storage order."""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from tallybook.errors import LocationError
from tallybook.jobs.rerate import recompute_invoice_lines
from tallybook.operators.digest import compute_set_digests
from tallybook.operators.documents import assemble_invoices
from tallybook.operators.rerating import find_hash_mismatches
from tallybook.sources.files import HadoopFileSystem
from tallybook.sources.scratch import materialize
from tallybook.sources.tables import (
    BILLING_PERIODS,
    INVOICES,
    PRICE_PLANS,
    USAGE_EVENTS,
    Table,
)
from tallybook.sources.warehouse import Snapshot, open_tables
from tallybook.threads import run_concurrently

MAX_REPORTED_IDS = 20


@dataclass(frozen=True)
class ReplayRun:
    """Result of one rebuild, with the count and first IDs of invoices whose hash differs from the ledger's."""

    run_no: int
    events_replayed: int
    invoices_rebuilt: int
    stored_invoices: int
    mismatched: int
    mismatched_ids: list[str]
    set_digest: str


@dataclass(frozen=True)
class ReplayReport:
    runs: list[ReplayRun]
    runs_agree: bool
    ledger_matches: bool


def replay(
    live: Snapshot, scratch_dir: str, runs: int = 2, seed: int = 1
) -> ReplayReport:
    """Rebuild all invoices from differently shuffled copies of the event log and compare their hashes.

    Each run writes its copy to a new directory under ``scratch_dir`` and rebuilds from that copy only.
    """
    if runs < 1:
        raise ValueError("a replay needs at least one run")
    _validate_scratch_location(live, scratch_dir)

    def run_replay(run_no: int) -> ReplayRun:
        run_dir = f"{scratch_dir}/replay-{run_no}-{uuid.uuid4().hex}"
        return _rebuild_and_compare(
            run_no, live, _create_shuffled_copy(live, run_dir, f"{seed}/{run_no}")
        )

    results = run_concurrently(
        live.spark, *(partial(run_replay, run_no) for run_no in range(1, runs + 1))
    )
    return ReplayReport(
        results,
        runs_agree=len({result.set_digest for result in results}) == 1,
        ledger_matches=not any(result.mismatched for result in results),
    )


def _validate_scratch_location(live: Snapshot, scratch_dir: str) -> None:
    qualified_path = (
        f"{HadoopFileSystem(live.spark, scratch_dir).qualified(scratch_dir)}/"
    )
    live_dirs = [
        live.root,
        *(path for paths in live.folders.values() for path in paths),
    ]
    if any(qualified_path.startswith(f"{path}/") for path in live_dirs):
        raise LocationError(
            f"{scratch_dir} is part of the live store and cannot be used as scratch"
        )


def _create_shuffled_copy(live: Snapshot, output_dir: str, salt: str) -> Snapshot:
    def copy_table(table: Table) -> None:
        df = live.read(table).select(*table.columns)
        if table is USAGE_EVENTS:
            shuffle_key = xxhash64("event_id", lit(salt))
            df = df.repartition(shuffle_key).sortWithinPartitions(shuffle_key)
        df.write.parquet(f"{output_dir}/{table.name}.parquet")

    run_concurrently(
        live.spark,
        *(partial(copy_table, t) for t in (USAGE_EVENTS, PRICE_PLANS, BILLING_PERIODS)),
    )
    return open_tables(live.spark, output_dir)


def _rebuild_and_compare(
    run_no: int, live: Snapshot, shuffled_copy: Snapshot
) -> ReplayRun:
    stored_invoices = live.read(INVOICES)
    rebuilt_invoices = assemble_invoices(recompute_invoice_lines(shuffled_copy))
    rebuilt_hashes = materialize(
        rebuilt_invoices.select("invoice_id", "billing_period", "content_hash")
    )
    (summary,), (mismatch_count, first_ids), event_count, stored_count = (
        run_concurrently(
            live.spark,
            compute_set_digests(rebuilt_hashes, by_month=False).collect,
            lambda: _get_count_and_first_ids(
                find_hash_mismatches(stored_invoices, rebuilt_hashes)
            ),
            shuffled_copy.read(USAGE_EVENTS).count,
            stored_invoices.count,
        )
    )
    return ReplayRun(
        run_no,
        event_count,
        summary.invoices,
        stored_count,
        mismatch_count,
        first_ids,
        summary.set_digest,
    )


def _get_count_and_first_ids(invoice_ids: DataFrame) -> tuple[int, list[str]]:
    invoice_ids = materialize(invoice_ids)
    return invoice_ids.count(), [
        row.invoice_id
        for row in invoice_ids.orderBy("invoice_id").take(MAX_REPORTED_IDS)
    ]

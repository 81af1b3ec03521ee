"""Test data builders."""

import itertools
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybook.sources.literal import create_literal_df
from tallybook.sources.tables import INPUT_TABLES, USAGE_EVENTS, Table, to_ddl
from tallybook.sources.warehouse import Snapshot, Warehouse

_id_counter = itertools.count(1)


def at(timestamp: str | datetime) -> datetime:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def event(
    quantity,
    occurred="2026-01-10 12:00",
    received=None,
    customer="acme",
    meter="calls",
    id=None,
):
    return {
        "event_id": id or f"e{next(_id_counter):07d}",
        "customer_id": customer,
        "meter": meter,
        "quantity": Decimal(str(quantity)),
        "occurred_at": at(occurred),
        "received_at": at(received or occurred),
    }


def plan(meter, price, minimum=0, start="2020-01-01", created="2020-01-01"):
    """Build a flat plan if ``price`` is a string, or a graduated plan if it is a list of (bound, price)."""
    is_flat = isinstance(price, str)
    return {
        "plan_id": next(_id_counter),
        "meter": meter,
        "pricing_model": "flat" if is_flat else "graduated",
        "unit_price": Decimal(price) if is_flat else None,
        "tiers": None if is_flat else json.dumps(tiers(*price)),
        "min_commit_cents": minimum,
        "effective_from": date.fromisoformat(start),
        "created_at": at(created),
    }


def tiers(*pairs):
    return [pair and {"up_to": pair[0], "unit_price": pair[1]} for pair in pairs]


def make_submission(submission_id, **changes):
    """Build a valid plan submission (graduated if given tiers, otherwise flat), then apply ``changes``."""
    is_flat = "tiers" not in changes
    return {
        "submission_id": submission_id,
        "meter": "calls",
        "pricing_model": "flat" if is_flat else "graduated",
        "unit_price": "0.5" if is_flat else None,
        "tiers": None,
        "min_commit_cents": 0,
        "effective_from": date(2026, 1, 1),
    } | changes


STANDARD_PLANS = [
    plan("calls", [("1000", "0.10"), ("10000", "0.08"), (None, "0.05")]),
    plan("storage", "0.023", minimum=5000),
]


def sent_event(id="e1", **changes):
    """Build a raw event payload as sent by a producer."""
    return {
        "event_id": id,
        "customer_id": "acme",
        "meter": "calls",
        "quantity": "1",
        "occurred_at": "2026-01-10T12:00:00Z",
    } | changes


def make_request(request_id, body, received="2026-01-10 12:01", endpoint=None):
    """Build an ingest request. ``body`` is a list of events (a batch), a single event or raw text."""
    if isinstance(body, list):
        endpoint = endpoint or "batch"
        body = {"events": body}
    return {
        "request_id": request_id,
        "received_at": at(received),
        "endpoint": endpoint or "single",
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def closed(period, cutoff):
    return {"billing_period": period, "closed_at": at(cutoff), "created_at": at(cutoff)}


def make_table_df(spark, table: Table, rows) -> DataFrame:
    values = [[row[name] for name in table.columns] for row in rows]
    return table.conform(create_literal_df(spark, values, to_ddl(table.columns)))


def store(warehouse: Warehouse, *events) -> Snapshot:
    events_df = make_table_df(warehouse.spark, USAGE_EVENTS, events)
    return warehouse.commit(warehouse.snapshot(), add={USAGE_EVENTS: events_df})


def write_rows(path: Path, table: Table, rows) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(table.columns)))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write every input table to ``folder`` as plain Parquet. Tables are empty unless rows are given."""
    for table in INPUT_TABLES:
        write_rows(
            folder / f"{table.name}.parquet", table, rows_by_table.pop(table.name, [])
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def to_sorted_tuples(df: DataFrame, *columns) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )

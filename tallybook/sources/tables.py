"""Table schemas and storage layouts. Readers always specify the schema, so it is never inferred."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tallybook.functions.money import AMOUNT_TYPE, TOTAL_TYPE

TIMESTAMP_TYPE = "timestamp_ntz"


@dataclass(frozen=True)
class DerivedColumn:
    """A column computed from other columns and stored with the row to enable data skipping."""

    type: str
    expression: str


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    Rows are upserted by ``key``; a table without a key is append-only. Each file is sorted by
    ``sorted_by`` so that readers can skip pages on those columns. Rewrites, and all writes to a
    ``clustered`` table, also range-partition the files by that sort order. An ``index`` is a narrower
    projection of the same rows, written along with this table.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    derived: dict[str, DerivedColumn] = field(default_factory=dict)
    partitions: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    clustered: bool = False
    index: "Table | None" = None

    @property
    def stored_columns(self) -> dict[str, str]:
        return self.columns | {
            name: column.type for name, column in self.derived.items()
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to this table's schema, then append the derived columns."""
        select_exprs = {
            name: f"cast({name} as {dtype})" for name, dtype in self.columns.items()
        }
        select_exprs |= {
            name: column.expression for name, column in self.derived.items()
        }
        return df.selectExpr(
            *(f"{sql} as {name}" for name, sql in select_exprs.items())
        )


def to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _derive_month(column: str) -> DerivedColumn:
    return DerivedColumn("date", f"trunc(cast({column} as date), 'month')")


def _derive_day(column: str) -> DerivedColumn:
    return DerivedColumn("date", f"cast({column} as date)")


# Ingestion. Events are partitioned by event month and arrival month, because a period close reads
# both its own month and anything else received since the last cutoff. Producer timestamps can fall
# in any month, so events dated far from their arrival go to the null ``filed_month`` partition.

_IS_RECENT = (
    "datediff(cast(received_at as date), cast(occurred_at as date)) between -31 and 366"
)

INGEST_REQUESTS = Table(
    "ingest_requests",
    {
        "request_id": "bigint",
        "received_at": TIMESTAMP_TYPE,
        **_string_columns("endpoint", "body"),
    },
)
EVENT_IDS = Table(
    "event_ids",
    {**_string_columns("event_id", "customer_id"), "occurred_at": TIMESTAMP_TYPE},
    derived={"id_hash": DerivedColumn("bigint", "xxhash64(event_id)")},
    sorted_by=("id_hash",),
    clustered=True,
)
USAGE_EVENTS = Table(
    "usage_events",
    {
        **_string_columns("event_id", "customer_id", "meter"),
        "quantity": AMOUNT_TYPE,
        "occurred_at": TIMESTAMP_TYPE,
        "received_at": TIMESTAMP_TYPE,
    },
    derived={
        "usage_month": _derive_month("occurred_at"),
        "usage_day": _derive_day("occurred_at"),
        "filed_month": DerivedColumn(
            "date", f"if({_IS_RECENT}, {_derive_month('occurred_at').expression}, null)"
        ),
        "received_month": _derive_month("received_at"),
        "received_day": _derive_day("received_at"),
    },
    partitions=("filed_month", "received_month"),
    sorted_by=("usage_day", "customer_id", "event_id"),
    clustered=True,
    index=EVENT_IDS,
)
STRANDED_EVENTS = Table("stranded_events", USAGE_EVENTS.columns)
LIVE_EVENTS = Table(
    "live_events",
    USAGE_EVENTS.columns,
    derived={"received_day": _derive_day("received_at")},
    partitions=("received_day",),
)
REFUSED_REQUESTS = Table(
    "refused_requests",
    INGEST_REQUESTS.columns | _string_columns("reason"),
    key=("request_id",),
)
REFUSED_LINES = Table(
    "refused_lines",
    {**_string_columns("source_file", "line"), "faults": "array<string>"},
    key=("source_file", "line"),
)

# Rollups, streaming state and streaming outputs.

USAGE_HOURLY = Table(
    "usage_hourly",
    {
        **_string_columns("customer_id", "meter"),
        "hour_start": TIMESTAMP_TYPE,
        "quantity": TOTAL_TYPE,
        "events": "bigint",
        "updated_at": TIMESTAMP_TYPE,
    },
    key=("customer_id", "meter", "hour_start"),
    derived={
        "usage_month": _derive_month("hour_start"),
        "usage_day": _derive_day("hour_start"),
    },
    sorted_by=("usage_day", "customer_id"),
)


def _running_totals_table(name: str) -> Table:
    return Table(
        name,
        {
            **_string_columns("customer_id", "meter"),
            "usage_month": "date",
            "quantity": TOTAL_TYPE,
            "events": "bigint",
        },
        key=("customer_id", "meter", "usage_month"),
        sorted_by=("usage_month", "customer_id"),
    )


ESTIMATE_TOTALS = _running_totals_table("estimate_totals")
RUNNING_ESTIMATES = Table(
    "running_estimates",
    {
        **_string_columns("customer_id", "usage_period"),
        "events": "bigint",
        "estimate_cents": "bigint",
        "unpriced_meters": "bigint",
    },
    key=("customer_id", "usage_period"),
)
TIER_TOTALS = _running_totals_table("tier_totals")
TIER_NOTICES = Table(
    "tier_notices",
    {
        **_string_columns("customer_id", "meter", "usage_period"),
        "tier_no": "int",
        "event_id": "string",
        "received_at": TIMESTAMP_TYPE,
        "running_quantity": TOTAL_TYPE,
    },
)
LATE_EVENTS = Table(
    "late_events",
    {
        **_string_columns("event_id", "customer_id", "meter"),
        "quantity": AMOUNT_TYPE,
        "usage_period": "string",
        "closes_missed": "bigint",
        "late_by_us": "bigint",
    },
    key=("event_id",),
)

# Pricing.

TIERS_TYPE = "array<struct<up_to:string,unit_price:string>>"
PRICE_PLANS = Table(
    "price_plans",
    {
        "plan_id": "bigint",
        **_string_columns("meter", "pricing_model"),
        "unit_price": AMOUNT_TYPE,
        "tiers": "string",
        "min_commit_cents": "bigint",
        "effective_from": "date",
        "created_at": TIMESTAMP_TYPE,
    },
)
PLAN_SUBMISSIONS = Table(
    "plan_submissions",
    {
        "submission_id": "bigint",
        **_string_columns("meter", "pricing_model", "unit_price"),
        "tiers": TIERS_TYPE,
        "min_commit_cents": "bigint",
        "effective_from": "date",
    },
)
REFUSED_PLANS = Table(
    "refused_plans",
    PLAN_SUBMISSIONS.columns | {"broken_rules": "array<string>"},
    key=("submission_id",),
)

# Ledger.

BILLING_PERIODS = Table(
    "billing_periods",
    {
        "billing_period": "string",
        "closed_at": TIMESTAMP_TYPE,
        "created_at": TIMESTAMP_TYPE,
    },
)
INVOICES = Table(
    "invoices",
    {
        **_string_columns("invoice_id", "customer_id", "billing_period", "status"),
        "total_cents": "bigint",
        "content_hash": "string",
        "created_at": TIMESTAMP_TYPE,
    },
    partitions=("billing_period",),
    sorted_by=("invoice_id",),
)
INVOICE_LINES = Table(
    "invoice_lines",
    {
        "invoice_id": "string",
        "line_no": "int",
        **_string_columns("kind", "meter", "usage_period", "description"),
        "quantity": TOTAL_TYPE,
        "unit_price": AMOUNT_TYPE,
        "amount_cents": "bigint",
    },
    derived={"invoice_period": DerivedColumn("string", "substring(invoice_id, 5, 7)")},
    partitions=("invoice_period",),
    sorted_by=("invoice_id",),
)

# CRM records and sync metadata.

CRM_ACCOUNTS = Table(
    "crm_accounts",
    _string_columns("crm_id", "external_id", "account_name"),
    key=("external_id",),
)
CRM_USAGE_SUMMARIES = Table(
    "crm_usage_summaries",
    _string_columns(
        "crm_id", "external_id", "account_id", "meter", "usage_period", "quantity"
    ),
    key=("external_id",),
)
CRM_INVOICES = Table(
    "crm_invoices",
    _string_columns(
        "crm_id", "external_id", "account_id", "billing_period", "total", "status"
    ),
    key=("external_id",),
)
CRM_SYNC_LOG = Table(
    "crm_sync_log",
    {
        **_string_columns(
            "entity", "external_id", "payload_hash", "status", "crm_id", "error_text"
        ),
        "synced_at": TIMESTAMP_TYPE,
    },
    key=("entity", "external_id"),
    partitions=("entity",),
)
CRM_BULK_JOBS = Table(
    "crm_bulk_jobs",
    {
        "job_id": "bigint",
        "entity": "string",
        "finished_at": TIMESTAMP_TYPE,
        "sent": "array<struct<external_id:string,payload_hash:string>>",
        **_string_columns("success_csv", "failed_csv"),
    },
)
RECONCILIATION_RUNS = Table(
    "reconciliation_runs",
    {
        "run_no": "int",
        "billing_period": "string",
        "ran_at": TIMESTAMP_TYPE,
        "checked": "bigint",
        "missing": "bigint",
        "mismatched": "bigint",
        "drift": "bigint",
        "ledger_total_cents": "bigint",
        "crm_total_cents": "bigint",
        "details": "string",
    },
)

# Input tables that can be read from a plain folder, each as ``<name>.parquet``.
INPUT_TABLES = (
    INGEST_REQUESTS,
    USAGE_EVENTS,
    PRICE_PLANS,
    PLAN_SUBMISSIONS,
    BILLING_PERIODS,
    INVOICES,
    INVOICE_LINES,
    CRM_ACCOUNTS,
    CRM_USAGE_SUMMARIES,
    CRM_INVOICES,
    CRM_SYNC_LOG,
    CRM_BULK_JOBS,
)
# Tables that jobs derive from the input tables.
DERIVED_TABLES = (
    EVENT_IDS,
    STRANDED_EVENTS,
    LIVE_EVENTS,
    REFUSED_REQUESTS,
    REFUSED_LINES,
    REFUSED_PLANS,
    USAGE_HOURLY,
    ESTIMATE_TOTALS,
    RUNNING_ESTIMATES,
    TIER_TOTALS,
    TIER_NOTICES,
    LATE_EVENTS,
    RECONCILIATION_RUNS,
)
TABLES = {table.name: table for table in INPUT_TABLES + DERIVED_TABLES}

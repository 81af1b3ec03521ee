"""Convert ledger data and existing CRM records to a common schema.

The CRM receives accounts, monthly usage summaries and invoices, never raw events. Each record has an
external id derived from ledger keys, so resending it updates it instead of creating a duplicate.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)

from tallybook.functions.money import TOTAL_TYPE, cents_to_dollars, format_six_decimals
from tallybook.functions.text import capitalize, concat_text, full_match
from tallybook.periods import Period
from tallybook.sources.entities import (
    ACCOUNT,
    ENTITIES,
    FIELD_RULES,
    INVOICE,
    USAGE_SUMMARY,
    Entity,
)

RECORD_KEY = ["entity", "external_id"]
_SUMMARY_KEY = ["parent_customer", "meter", "usage_period"]
NUMBER_TYPES = {"quantity": TOTAL_TYPE, "total": "decimal(38,2)"}
VALUE_COLUMNS = list(
    dict.fromkeys(
        c for entity in ENTITIES for c in entity.fields.values() if c != "external_id"
    )
)

CrmTables = Mapping[Entity, DataFrame]


def build_ledger_records(
    invoices: DataFrame, lines: DataFrame, periods: Sequence[Period] | None = None
) -> DataFrame:
    """Build the expected CRM records for the given months (all by default), one row per record.

    A row has the record's fields as strings (null where they belong to another entity), its
    ``payload`` and ``payload_hash``, and the sorted ``billing_periods`` that it belongs to. A summary
    aggregates invoices across all months, so a late adjustment updates the original usage month.
    """
    month = col("billing_period")
    in_periods = lit(True) if periods is None else month.isin([str(p) for p in periods])
    months = sort_array(collect_set(when(in_periods, month))).alias("billing_periods")
    period_invoices = invoices.filter(in_periods)

    accounts = (
        period_invoices.groupBy(col("customer_id").alias("external_id"))
        .agg(months)
        .withColumn("account_name", col("external_id"))
    )
    summaries = (
        _select_summary_lines(lines, periods)
        .groupBy(_SUMMARY_KEY)
        .agg(months, format_six_decimals(F.sum("quantity")).alias("quantity"))
        .withColumn(
            "external_id", concat_ws(":", "parent_customer", "meter", "usage_period")
        )
    )
    headers = period_invoices.select(
        col("invoice_id").alias("external_id"),
        col("customer_id").alias("parent_customer"),
        month,
        cents_to_dollars(col("total_cents")).cast("string").alias("total"),
        capitalize(col("status")).alias("status"),
        array(month).alias("billing_periods"),
    )
    records = {ACCOUNT: accounts, USAGE_SUMMARY: summaries, INVOICE: headers}
    with_payloads = {
        e: df.withColumn("payload", _payload_json(e)) for e, df in records.items()
    }
    return union_entities(with_payloads).withColumn(
        "payload_hash", sha2("payload", 256)
    )


def normalize_crm_records(crm: CrmTables) -> DataFrame:
    """Union all CRM records and format their numeric fields to match ``build_ledger_records``."""
    normalized_cols = {
        name: coalesce(col(name).try_cast(dtype).cast("string"), col(name))
        for name, dtype in NUMBER_TYPES.items()
    }
    return union_entities(crm).withColumns(normalized_cols)


def with_parent_accounts(children: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``parent_customer`` and ``parent_name``, null where the account is unknown.

    Records without an account use their own id as the join key, to avoid skew from null keys.
    """
    parents = accounts.selectExpr(
        "crm_id as parent_id",
        "external_id as parent_customer",
        "account_name as parent_name",
    )
    join_condition = expr(
        "coalesce(account_id, external_id) = parent_id and account_id is not null"
    )
    return children.join(parents, join_condition, "left").drop("parent_id")


def find_field_violations(records: DataFrame) -> DataFrame:
    """Return one row per ledger record field that would fail CRM validation on every attempt."""

    def check_field(entity: Entity, name: str) -> Column:
        value, (fault, pattern) = col(entity.fields[name]), FIELD_RULES[name]
        label_cols = lit(name).alias("field_name"), lit(fault).alias("fault")
        violation = struct(*label_cols, value.alias("field_value"))
        return when(
            (col("entity") == entity.name) & ~full_match(value, pattern), violation
        )

    checks = [
        check_field(entity, name)
        for entity in ENTITIES
        for name in entity.fields
        if name in FIELD_RULES
    ]
    return records.select(*RECORD_KEY, inline(array_compact(array(*checks))))


def fetch_records(crm: CrmTables, entity: Entity, external_ids: DataFrame) -> DataFrame:
    """Look up an entity's records by external id, casting numeric fields and joining parent accounts."""
    matched = crm[entity].join(external_ids, "external_id", "left_semi")
    numeric_cols = {
        n: col(n).try_cast(dtype)
        for n, dtype in NUMBER_TYPES.items()
        if n in matched.columns
    }
    matched = matched.withColumns(numeric_cols)
    return with_parent_accounts(matched, crm[ACCOUNT]) if entity.has_parent else matched


def union_entities(entity_tables: CrmTables) -> DataFrame:
    """Union per-entity DataFrames, tagging each row with its ``entity``."""
    tagged = [df.withColumn("entity", lit(e.name)) for e, df in entity_tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def _select_summary_lines(
    lines: DataFrame, periods: Sequence[Period] | None
) -> DataFrame:
    """Select the invoice lines that contribute to the summaries of the given months (all if None).

    The invoice id encodes the month and customer, so headers are not read. Usage is never billed before its
    own month, so invoices that predate the oldest usage billed in these months are also skipped.
    """
    billed_lines = lines.filter("kind in ('usage', 'adjustment')").selectExpr(
        "invoice_period as billing_period",
        "substring(invoice_id, length('inv_YYYY-MM_') + 1) as parent_customer",
        "meter",
        "usage_period",
        "quantity",
    )
    if periods is None:
        return billed_lines
    keys = billed_lines.filter(
        col("billing_period").isin([str(period) for period in periods])
    ).select(_SUMMARY_KEY)
    recent_lines = billed_lines.filter(
        col("billing_period") >= keys.agg(F.min("usage_period")).scalar()
    )
    return recent_lines.join(keys, _SUMMARY_KEY, "left_semi")


def _payload_json(entity: Entity) -> Column:
    """Build JSON with sorted keys and a space after each separator, the format hashed in the sync log.

    Ledger strings consist of validated ids and constants, so they never need escaping.
    """
    members = []
    for name, column in sorted(entity.fields.items()):
        parent, _, field = name.rpartition(".")
        member = concat_text(f'"{field}": "', col(column), '"')
        members.append(
            concat_text(f'"{parent}": {{', member, "}") if parent else member
        )
    return concat_text("{", concat_ws(", ", *members), "}")

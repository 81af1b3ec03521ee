"""Reconcile the CRM against the ledger. The ledger is the source of truth; differences are CRM *drift*."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline_outer,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from tallybook.functions.money import sum_or_zero
from tallybook.operators.crm_records import (
    NUMBER_TYPES,
    RECORD_KEY,
    VALUE_COLUMNS,
    CrmTables,
    normalize_crm_records,
    with_parent_accounts,
)
from tallybook.operators.groups import top_per_group
from tallybook.periods import ALL_MONTHS
from tallybook.sources.entities import ACCOUNT, ENTITIES
from tallybook.sources.literal import create_literal_df

# Maximum example records per finding (missing or mismatched) in a report. Counts still cover all records.
MAX_REPORTED_RECORDS = 100


def compare_with_crm(records: DataFrame, crm: CrmTables) -> DataFrame:
    """Return each ledger record's ``finding`` (missing, mismatched or null) and field-level ``differences``.

    Numbers are compared by value and strings exactly. Records that exist only in the CRM are ignored, so
    parent accounts are looked up only for ledger records.
    """
    expected = records.select(
        *RECORD_KEY, "billing_periods", struct(*VALUE_COLUMNS).alias("ledger")
    )
    joined = with_parent_accounts(
        expected.join(normalize_crm_records(crm), RECORD_KEY, "left"), crm[ACCOUNT]
    )
    crm_values = when(col("crm_id").isNotNull(), struct(*VALUE_COLUMNS))

    def compare_field(name: str) -> Column:
        ledger_value = col(name).alias("ledger_value")
        crm_value = col(f"crm.{name}").alias("crm_value")
        differs = expr(f"not ({name} <=> crm.{name})")
        return when(
            differs, struct(lit(name).alias("field_name"), ledger_value, crm_value)
        )

    is_missing = col("crm").isNull()
    is_mismatched = ~is_missing & (struct(*VALUE_COLUMNS) != col("crm"))
    differences = array_compact(array(*map(compare_field, VALUE_COLUMNS)))
    return joined.select(
        *RECORD_KEY, "billing_periods", "ledger.*", crm_values.alias("crm")
    ).select(
        *RECORD_KEY,
        "billing_periods",
        when(is_missing, "missing").when(is_mismatched, "mismatched").alias("finding"),
        when(is_mismatched, differences).alias("differences"),
        _cents(col("total")).alias("ledger_cents"),
        _cents(col("crm.total")).alias("crm_cents"),
    )


def field_differences(comparison: DataFrame) -> DataFrame:
    """Return one row per mismatched field, and one ``missing`` row per record absent from the CRM."""
    return (
        comparison.filter("finding is not null")
        .select(*RECORD_KEY, inline_outer("differences"))
        .fillna("missing", ["field_name"])
    )


def drift_reports(comparison: DataFrame, periods: DataFrame) -> DataFrame:
    """Summarize drift per month in ``periods``: counts, ledger and CRM invoice totals, and JSON examples."""
    monthly = comparison.withColumn("billing_period", explode("billing_periods"))
    finding = col("finding")
    counts = monthly.groupBy("billing_period").agg(
        count("*").alias("checked"),
        count_if(finding == "missing").alias("missing"),
        count_if(finding == "mismatched").alias("mismatched"),
        count(finding).alias("drift"),
        F.sum("ledger_cents").alias("ledger_total_cents"),
        F.sum("crm_cents").alias("crm_total_cents"),
    )
    drifted = monthly.filter(finding.isNotNull())
    reported = top_per_group(
        drifted,
        ["billing_period", "finding"],
        RECORD_KEY,
        MAX_REPORTED_RECORDS,
        "place",
    )
    example = struct(*RECORD_KEY, "differences")
    example_aggs = [
        sort_array(collect_list(when(finding == kind, example))).alias(kind)
        for kind in ("missing", "mismatched")
    ]
    details = reported.groupBy("billing_period").agg(
        to_json(struct(*example_aggs)).alias("details")
    )
    return (
        periods.select("billing_period")
        .join(counts, "billing_period", "left")
        .join(details, "billing_period", "left")
        .fillna(0)
        .fillna('{"missing":[],"mismatched":[]}', ["details"])
    )


def with_crm_totals(invoices: DataFrame, crm_invoices: DataFrame) -> DataFrame:
    """Add each invoice's ``crm_total_cents``, null if the CRM has no total for it."""
    crm_totals = crm_invoices.select(
        col("external_id").alias("invoice_id"),
        _cents(col("total")).alias("crm_total_cents"),
    )
    return invoices.join(crm_totals, "invoice_id", "left")


def reconcile_totals(
    periods: DataFrame, invoices: DataFrame, crm_invoices: DataFrame
) -> DataFrame:
    """Compare totals per month and for ``all``, splitting the difference into missing and edited amounts."""
    ledger_total = col("total_cents")
    crm_total = col("crm_total_cents")
    monthly = (
        with_crm_totals(invoices, crm_invoices)
        .rollup("billing_period")
        .agg(
            F.sum(ledger_total).alias("ledger_cents"),
            F.sum(crm_total).alias("crm_cents"),
            F.sum(when(crm_total.isNull(), ledger_total)).alias("missing_cents"),
            F.sum(ledger_total - crm_total).alias("edited_cents"),
        )
        .fillna(ALL_MONTHS, ["billing_period"])
    )
    all_months_row = create_literal_df(
        periods.sparkSession, [(ALL_MONTHS,)], "billing_period string"
    )
    return (
        periods.select("billing_period")
        .union(all_months_row)
        .join(monthly, "billing_period", "left")
        .fillna(0)
        .withColumn("totals_match", col("ledger_cents") == col("crm_cents"))
    )


def count_unmatched_records(
    records: DataFrame, crm: CrmTables, sync_log: DataFrame
) -> DataFrame:
    """Count CRM records per entity: total, not in the ledger, orphaned, and uploaded but now missing."""
    is_orphan = (col("entity") != ACCOUNT.name) & col("parent_customer").isNull()
    with_parent = with_parent_accounts(normalize_crm_records(crm), crm[ACCOUNT])
    crm_keys = with_parent.select(
        *RECORD_KEY, lit(True).alias("held"), is_orphan.alias("orphan")
    )
    ledger_keys = records.select(*RECORD_KEY, lit(True).alias("expected"))
    uploaded_keys = sync_log.filter("status = 'ok'").select(RECORD_KEY)
    counts = (
        crm_keys.join(ledger_keys, RECORD_KEY, "left")
        .join(uploaded_keys, RECORD_KEY, "full")
        .groupBy("entity")
        .agg(
            count("held").alias("records"),
            expr("count_if(held and expected is null)").alias("not_in_ledger"),
            count_if("orphan").alias("without_parent"),
            expr("count_if(held is null)").alias("lost"),
        )
    )
    return fill_missing_entities(counts)


def counts_by_entity(**dfs_by_name: DataFrame) -> DataFrame:
    """Count each DataFrame's rows per entity, with one output column per keyword argument."""
    combined, *remaining = (
        df.select("entity", lit(1).alias(name)) for name, df in dfs_by_name.items()
    )
    for df in remaining:
        combined = combined.unionByName(df, allowMissingColumns=True)
    sums = [sum_or_zero(name).alias(name) for name in dfs_by_name]
    return fill_missing_entities(combined.groupBy("entity").agg(*sums))


def fill_missing_entities(counts: DataFrame) -> DataFrame:
    """Add a row of zeros for each entity missing from ``counts``."""
    entities = create_literal_df(
        counts.sparkSession, [(e.name,) for e in ENTITIES], "entity string"
    )
    return entities.join(counts, "entity", "left").fillna(0)


def _cents(dollar_text: Column) -> Column:
    return (dollar_text.try_cast(NUMBER_TYPES["total"]) * 100).cast("long")

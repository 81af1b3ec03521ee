"""Select the records to sync to the CRM and compute their upsert outcomes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    sha2,
    substring,
    when,
)

from tallybook.functions.money import TOTAL_TYPE
from tallybook.functions.text import concat_text
from tallybook.functions.times import timestamp_literal
from tallybook.operators.crm_records import RECORD_KEY, CrmTables, union_entities
from tallybook.operators.groups import last_per_key, top_per_group
from tallybook.sources.entities import ACCOUNT, ENTITIES, Entity

MAX_REPORTED_ERRORS = 20


def with_send_reason(records: DataFrame, sync_log: DataFrame) -> DataFrame:
    """Add the ``reason`` to send each ledger record: new, failed, changed, or null if it is up to date."""
    log_entries = sync_log.selectExpr(
        *RECORD_KEY, "status as log_status", "payload_hash as log_hash"
    )
    reason = expr(
        "case when log_status is null then 'new' when log_status = 'failed' then 'failed'"
        " when log_status != 'ok' or log_hash != payload_hash then 'changed' end"
    )
    return records.join(log_entries, RECORD_KEY, "left").select(
        *records.columns, reason.alias("reason")
    )


def compute_upsert_outcomes(
    records: DataFrame,
    crm: CrmTables,
    id_seed: str,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Compute the outcome of upserting each record by external id.

    A record keeps its existing CRM id (``kept_crm_id``) or is ``created`` with a new one. It fails,
    with an ``error_text``, if it has no external id or its customer has no account. Accounts are
    upserted first, so child records can reference accounts created in the same batch.

    New ids are hashes of the record's key and ``id_seed``, so they are deterministic across task retries.
    """
    existing = union_entities(
        {e: crm[e].selectExpr("external_id", "crm_id as kept_crm_id") for e in entities}
    )
    incoming = records.filter(col("entity").isin([entity.name for entity in entities]))
    joined = incoming.join(existing, RECORD_KEY, "left")
    error = when(expr("coalesce(external_id, '') = ''"), "missing external id")
    if any(entity.has_parent for entity in entities):
        joined = _with_account_ids(
            joined, crm[ACCOUNT], id_seed if ACCOUNT in entities else None
        )
        is_orphan = (col("entity") != ACCOUNT.name) & col("account_id").isNull()
        error = error.when(
            is_orphan, concat_ws(" ", lit("no account for customer"), "customer")
        )
    crm_id = coalesce(
        "kept_crm_id", _generate_crm_id(id_seed, col("entity"), col("external_id"))
    )
    return joined.withColumns(
        {
            "error_text": error,
            "created": error.isNull() & col("kept_crm_id").isNull(),
            "crm_id": when(error.isNull(), crm_id),
        }
    )


def upserted_rows(outcomes: DataFrame, entity: Entity) -> DataFrame:
    """Return the successfully upserted rows for one entity."""
    return outcomes.filter((col("entity") == entity.name) & col("error_text").isNull())


def to_sync_log_rows(outcomes: DataFrame, synced_at: datetime) -> DataFrame:
    """Convert upsert outcomes to sync log rows."""
    status = when(col("error_text").isNull(), "ok").otherwise("failed")
    return outcomes.withColumns(
        {"status": status, "synced_at": timestamp_literal(synced_at)}
    )


def get_sync_log_updates(uploads: DataFrame, sync_log: DataFrame) -> DataFrame:
    """Return each record's latest bulk upload as a sync log row, unless the log has a newer entry.

    On timestamp ties, an upload takes precedence over the log, and a higher job id over a lower one.
    """
    latest_uploads = last_per_key(uploads, RECORD_KEY, ["finished_at", "job_id"])
    log_entries = sync_log.selectExpr(*RECORD_KEY, "synced_at as logged_at")
    return (
        latest_uploads.join(log_entries, RECORD_KEY, "left")
        .filter("logged_at is null or logged_at <= finished_at")
        .selectExpr(
            "*", "if(success, 'ok', 'failed') as status", "finished_at as synced_at"
        )
    )


def count_monthly_outcomes(
    records: DataFrame, outcomes: DataFrame, force: bool
) -> DataFrame:
    """Count sent, skipped and failed records per month and entity, as if months were synced sequentially.

    A record that belongs to several months has one payload and is sent once. A success counts as skipped
    in its later months unless ``force`` is set. A failure counts as failed in all of its months.
    """
    billing_periods = col("billing_periods")
    is_resent = lit(force) | col("error_text").isNotNull()
    sent_periods = when(is_resent, billing_periods).otherwise(
        F.slice(billing_periods, 1, 1)
    )
    expected = records.select(
        "entity", explode(billing_periods).alias("billing_period")
    )
    sent = outcomes.select(
        "entity",
        explode(sent_periods).alias("billing_period"),
        "error_text",
        lit(1).alias("went"),
    )
    return (
        expected.unionByName(sent, allowMissingColumns=True)
        .groupBy("billing_period", "entity")
        .agg(
            count("went").alias("sent"),
            expr("count_if(went is null) - count(went)").alias("skipped"),
            count("error_text").alias("failed"),
        )
    )


def first_errors(outcomes: DataFrame, limit: int = MAX_REPORTED_ERRORS) -> DataFrame:
    """Return each entity's first ``limit`` failures by external id for reporting. The sync log has them all."""
    failures = outcomes.filter("error_text is not null").select(
        *RECORD_KEY, "error_text"
    )
    return top_per_group(failures, ["entity"], ["external_id"], limit, "place").drop(
        "place"
    )


def summary_merge_report(merged: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Report the merge outcome of every usage summary that was sent or is in the ``merged`` table."""
    sent = outcomes.select("external_id", "created", "error_text")
    return merged.join(sent, "external_id", "full").selectExpr(
        "external_id",
        "case when created is null then 'untouched' when error_text is not null then 'failed'"
        " when created then 'created' else 'updated' end as outcome",
        "if(created, null, crm_id) as kept_crm_id",
        "account_id",
        "meter",
        "usage_period",
        f"try_cast(quantity as {TOTAL_TYPE}) as quantity",
    )


def _with_account_ids(
    df: DataFrame, accounts: DataFrame, id_seed: str | None
) -> DataFrame:
    """Add each row's ``customer`` and ``account_id``. With a seed, include accounts created in this batch.

    A customer has at most one record per meter and month, so partitioning by customer is safe from skew.
    """
    is_account = col("entity") == ACCOUNT.name
    customer = when(is_account, col("external_id")).otherwise(col("parent_customer"))
    existing_accounts = accounts.selectExpr(
        "external_id as customer", "crm_id as account_id"
    )
    df = df.withColumn("customer", customer).join(existing_accounts, "customer", "left")
    if id_seed is None:
        return df
    account_in_batch = bool_or(is_account & (col("customer") != "")).over(
        Window.partitionBy("customer")
    )
    new_account_id = when(
        account_in_batch, _generate_crm_id(id_seed, lit(ACCOUNT.name), col("customer"))
    )
    return df.withColumn("account_id", coalesce("account_id", new_account_id))


def _generate_crm_id(seed: str, entity: Column, external_id: Column) -> Column:
    return substring(sha2(concat_text(seed, "/", entity, "/", external_id), 256), 1, 32)

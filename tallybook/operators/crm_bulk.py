"""Parse the result files of CRM bulk uploads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from tallybook.functions.csv_text import (
    split_csv_fields,
    parse_csv_header,
    split_csv_records,
    unquoted,
)
from tallybook.functions.times import hour_of
from tallybook.operators.crm_records import RECORD_KEY
from tallybook.sources.entities import ENTITIES

MAX_ATTEMPTS = 5
NOT_PROCESSED = "not processed"

# The columns that the CRM adds to its result files.
ID_COLUMN = "sf__Id"
CREATED_COLUMN = "sf__Created"
ERROR_COLUMN = "sf__Error"

_JOB_COLUMNS = ["job_id", "entity", "finished_at"]


def parse_upload_outcomes(jobs: DataFrame) -> DataFrame:
    """Return one outcome per job and sent record.

    Failures take precedence over successes, and later rows in a file over earlier ones. A record missing
    from both files is treated as failed. Rows for records that were never sent are ignored.
    """
    sent = jobs.select(*_JOB_COLUMNS, inline("sent"), lit(True).alias("was_sent"))
    return (
        sent.unionByName(_parse_result_rows(jobs), allowMissingColumns=True)
        .groupBy(*_JOB_COLUMNS, "external_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("was_sent", "payload_hash", "result")
            )
        )
        .filter("was_sent")
        .selectExpr(
            *_JOB_COLUMNS,
            "external_id",
            "payload_hash",
            "coalesce(not result.failed, false) as success",
            "coalesce(not result.failed and lower(result.created) = 'true', false) as created",
            "if(result.failed, nullif(result.crm_id, ''), result.crm_id) as crm_id",
            f"case when result is null then '{NOT_PROCESSED}'"
            " when result.failed then result.error end as error_text",
        )
    )


def find_dead_letters(
    outcomes: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the records whose last ``max_attempts`` or more uploads have all failed.

    Attempts are pre-aggregated by hour, so a record that is retried indefinitely contributes at most
    one row per hour to the final per-record aggregation.
    """
    is_failure = ~col("success")
    attempts = outcomes.select(
        *RECORD_KEY,
        hour_of("finished_at").alias("hour"),
        struct("finished_at", "job_id").alias("turn"),
        "success",
        is_failure.cast("long").alias("failed_attempts"),
        when(is_failure, col("finished_at")).alias("first_failed_at"),
        col("error_text").alias("last_error"),
    )
    failure_streaks = _merge_attempt_spans(
        _merge_attempt_spans(attempts, [*RECORD_KEY, "hour"]), RECORD_KEY
    )
    return failure_streaks.filter(col("failed_attempts") >= max_attempts).selectExpr(
        *RECORD_KEY,
        "failed_attempts",
        "first_failed_at",
        "turn.finished_at as last_failed_at",
        "last_error",
    )


def _merge_attempt_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive spans of attempts per key, counting the failures since the last success."""
    last_success = F.max(when(col("success"), col("turn"))).over(
        Window.partitionBy(keys)
    )
    return (
        spans.withColumn("last_success", last_success)
        .filter("last_success is null or turn >= last_success")
        .groupBy(keys)
        .agg(
            F.max("turn").alias("turn"),
            bool_or("success").alias("success"),
            F.sum("failed_attempts").alias("failed_attempts"),
            F.min("first_failed_at").alias("first_failed_at"),
            max_by("last_error", "turn").alias("last_error"),
        )
    )


def _parse_result_rows(jobs: DataFrame) -> DataFrame:
    """Parse the success and failure CSVs. A record's maximum ``result`` struct determines its outcome."""
    id_field = coalesce(
        *(when(col("entity") == e.name, e.external_id_field) for e in ENTITIES)
    )
    files = jobs.selectExpr(
        *_JOB_COLUMNS,
        "stack(2, false, success_csv, true, failed_csv) as (failed, text)",
    )
    records = (
        files.withColumn("header", parse_csv_header(col("text")))
        .select(
            *_JOB_COLUMNS,
            "failed",
            "header",
            posexplode(split_csv_records(col("text"))),
        )
        .filter("pos > 0")
        .withColumn("fields", split_csv_fields(col("col")))
    )

    def get_field(name: Column | str) -> Column:
        return unquoted(get("fields", array_position("header", name).cast("int") - 1))

    result = struct(
        "failed",
        "pos",
        get_field(ID_COLUMN).alias("crm_id"),
        get_field(CREATED_COLUMN).alias("created"),
        get_field(ERROR_COLUMN).alias("error"),
    )
    return records.select(
        *_JOB_COLUMNS, get_field(id_field).alias("external_id"), result.alias("result")
    )

"""Deduplicate events by id. The first write wins, even if a duplicate has different content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lit,
    min_by,
    minute,
    second,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallybook.functions.money import TOTAL_TYPE
from tallybook.functions.times import hour_of
from tallybook.operators.groups import first_per_key
from tallybook.operators.rollup import get_storage_keys
from tallybook.sources.scratch import materialize
from tallybook.sources.skipping import (
    BLOOM_FILTER_WORDS,
    InListFilter,
    apply_bloom_filter,
)
from tallybook.sources.tables import EVENT_IDS

ARRIVAL_ORDER = ("received_at", "request_id", "event_no")
CONTENT_COLUMNS = ("customer_id", "meter", "occurred_at", "quantity")
# The Bloom filter passes through the driver, so it is built only when the index-to-batch size ratio exceeds
# SIEVE_FROM_RATIO. One word per IDS_PER_SIEVE_WORD ids gives a false positive rate of about 1 in 120.
SIEVE_FROM_RATIO, IDS_PER_SIEVE_WORD = 4, 4


def filter_stored_by_ids(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the stored events matching ``ids``, which should be materialized and distinct.

    The semi join lets Spark broadcast the ids when they are small enough, so the store is only
    scanned. An outer or anti join against the store would shuffle all of it for every batch.
    """
    return stored.join(ids.select("event_id"), "event_id", "left_semi")


def lookup_index_entries(ids: DataFrame, id_index: DataFrame) -> DataFrame:
    """Return the ``id_index`` rows matching ``ids``. Small batches read only the matching index pages.

    For larger batches, a Bloom filter prunes a large index during the scan. This keeps the shuffle
    small when the batch is too large to broadcast.
    """
    hash_filter = InListFilter(
        ids.selectExpr(f"{EVENT_IDS.derived['id_hash'].expression} as id_hash")
    )
    if hash_filter.lists("id_hash"):
        return filter_stored_by_ids(hash_filter.narrow(id_index), ids)
    n_ids = ids.count()
    if id_index.count() > SIEVE_FROM_RATIO * n_ids:
        id_index = apply_bloom_filter(
            id_index,
            ids.select("event_id"),
            min(n_ids // IDS_PER_SIEVE_WORD, BLOOM_FILTER_WORDS),
        )
    return filter_stored_by_ids(id_index, ids)


def filter_new_events(events: DataFrame, id_index: DataFrame) -> DataFrame:
    """Return the events whose id is not yet stored. ``events`` should have one row per id."""
    return events.join(lookup_index_entries(events, id_index), "event_id", "left_anti")


def fetch_events(ids: DataFrame, id_index: DataFrame, stored: DataFrame) -> DataFrame:
    """Fetch stored events for the materialized ``ids``, pruning the scan to their days and customers."""
    index_entries = materialize(lookup_index_entries(ids, id_index))
    return filter_stored_by_ids(
        InListFilter(get_storage_keys(index_entries, "occurred_at")).narrow(stored),
        index_entries,
    )


def lookup_events(ids: DataFrame, id_index: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per distinct id, with the stored event if it exists."""
    lookup_ids = materialize(ids.select("event_id").distinct())
    return lookup_ids.join(
        fetch_events(lookup_ids, id_index, stored), "event_id", "left"
    ).selectExpr(
        "event_id",
        "received_at is not null as is_stored",
        "customer_id",
        "meter",
        "quantity",
        "occurred_at",
        "received_at",
    )


def request_report(
    validated_requests: DataFrame, accepted_events: DataFrame
) -> DataFrame:
    """Return each request's outcome and its received, accepted and duplicate event counts."""
    accepted_counts = accepted_events.groupBy("request_id").count()
    return (
        validated_requests.selectExpr(
            "request_id",
            "received_at",
            "outcome",
            "cast(if(outcome = 'ok', size(events), 0) as bigint) as received",
        )
        .join(accepted_counts, "request_id", "left")
        .withColumn("accepted", coalesce("count", lit(0)))
        .withColumn("duplicates", col("received") - col("accepted"))
        .drop("count")
    )


def hourly_throughput(report: DataFrame) -> DataFrame:
    """Aggregate a ``request_report`` by arrival hour, including the peak events per second."""
    count_columns = ("received", "accepted", "duplicates")
    by_second = report.groupBy(
        hour_of("received_at").alias("hour_start"),
        minute("received_at"),
        second("received_at"),
    ).agg(
        count("*").alias("requests"),
        count_if(col("outcome") != "ok").alias("refused"),
        *(F.sum(name).alias(name) for name in count_columns),
    )
    return by_second.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in ("requests", "refused", *count_columns)),
        F.max("received").alias("peak_events_per_second"),
    )


def conflicts(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the event ids delivered with content that differs from the retained version."""
    version_key = ["event_id", *CONTENT_COLUMNS]
    delivered = materialize(
        deliveries.groupBy(version_key).agg(
            count("*").alias("copies"), F.min(struct(*ARRIVAL_ORDER)).alias("arrival")
        )
    )
    existing = filter_stored_by_ids(
        stored, delivered.select("event_id").distinct()
    ).select(version_key)
    versions = (
        delivered.unionByName(existing, allowMissingColumns=True)
        .groupBy(version_key)
        .agg(
            coalesce(F.sum("copies"), lit(0)).alias("copies"),
            bool_or(col("arrival").isNull()).alias("was_stored"),
            F.min("arrival").alias("arrival"),
        )
    )
    precedence = struct(~col("was_stored"), "arrival")
    retained_version = min_by(
        struct("was_stored", "customer_id", "quantity", "copies"), precedence
    )
    return (
        versions.groupBy("event_id")
        .agg(retained_version.alias("kept"), F.sum("copies").alias("deliveries"))
        .selectExpr(
            "event_id",
            "kept.was_stored",
            "kept.customer_id as kept_customer_id",
            "kept.quantity as kept_quantity",
            "deliveries",
            "deliveries - kept.copies as conflicts",
        )
        .filter("conflicts > 0")
    )


def find_content_duplicates(events: DataFrame) -> DataFrame:
    """Return the stored events that duplicate an earlier event's content under a different id.

    Both sides of the join are materialized first so that Spark can split skewed partitions.
    """
    candidates = materialize(_find_duplicate_candidates(events))
    first_events = first_per_key(
        candidates, CONTENT_COLUMNS, ["received_at", "event_id"]
    )
    originals = materialize(
        first_events.selectExpr(*CONTENT_COLUMNS, "event_id as first_event_id")
    )
    return (
        candidates.join(originals, list(CONTENT_COLUMNS))
        .filter("event_id != first_event_id")
        .select("event_id", "first_event_id", *CONTENT_COLUMNS, "received_at")
    )


def group_content_duplicates(events: DataFrame) -> DataFrame:
    """Return one row per group of events with duplicate content, listing their ids in arrival order.

    Groups are range-partitioned and sorted in parallel, then the sorted id arrays are concatenated. Each
    output row still grows with its group, so use ``find_content_duplicates`` if an event may have
    millions of duplicates.
    """
    partitioned = (
        materialize(_find_duplicate_candidates(events))
        .repartitionByRange(*CONTENT_COLUMNS, "received_at", "event_id")
        .withColumn("slice_no", spark_partition_id())
    )
    arrivals = sort_array(collect_list(struct("received_at", "event_id")))
    ids = flatten(sort_array(collect_list(struct("slice_no", "ids")))["ids"])
    groups = (
        partitioned.groupBy(*CONTENT_COLUMNS, "slice_no")
        .agg(count("*").alias("copies"), arrivals["event_id"].alias("ids"))
        .groupBy(*CONTENT_COLUMNS)
        .agg(F.sum("copies").alias("copies"), ids.alias("ids"))
    )
    return groups.filter("copies > 1").selectExpr(
        *CONTENT_COLUMNS,
        "copies",
        "ids[0] as first_event_id",
        "slice(ids, 2, size(ids)) as extra_event_ids",
        f"cast(quantity * (copies - 1) as {TOTAL_TYPE}) as excess_quantity",
    )


def _find_duplicate_candidates(events: DataFrame) -> DataFrame:
    """Return a superset of the events that have a positive quantity and duplicate content.

    Only an eight-byte fingerprint of each event is shuffled to find them. Callers group by the
    content columns, so a hash collision adds a little work but does not affect the result.
    """
    hashed_events = events.filter("quantity > 0").select(
        *CONTENT_COLUMNS,
        "received_at",
        "event_id",
        xxhash64(*CONTENT_COLUMNS).alias("fingerprint"),
    )
    duplicate_hashes = materialize(
        hashed_events.groupBy("fingerprint").count().filter("count > 1")
    )
    return hashed_events.join(duplicate_hashes, "fingerprint", "left_semi").drop(
        "fingerprint"
    )

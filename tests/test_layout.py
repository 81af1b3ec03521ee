"""Test how much warehouse data small jobs read and write, using Spark's scan metrics."""

from pathlib import Path

import pytest

from tallybook.jobs.ingest import ingest_requests
from tallybook.jobs.rollup import get_customer_hourly_usage, rebuild
from tallybook.operators import first_write, invoicing, rollup
from tallybook.periods import Close, Period
from tallybook.sources.literal import create_literal_df
from tallybook.sources.skipping import (
    MAX_IN_LIST_VALUES,
    InListFilter,
    apply_bloom_filter,
)
from tallybook.sources.tables import (
    EVENT_IDS,
    INGEST_REQUESTS,
    USAGE_EVENTS,
    USAGE_HOURLY,
)
from tallybook.sources.warehouse import create_working_copy
from tests.builders import (
    at,
    event,
    make_table_df,
    make_request,
    sent_event,
    to_sorted_tuples,
)

NUM_EVENTS = 1_200_000


@pytest.fixture(scope="module")
def large(spark):
    """Return a snapshot with synthetic events for 2,000 customers over 60 days, and their rollup."""
    events = spark.range(NUM_EVENTS).selectExpr(
        "concat('e', id) as event_id",
        "concat('c', id div 60 % 2000) as customer_id",
        "concat('m', id div 120000) as meter",
        "1 as quantity",
        "timestamp_ntz'2026-01-01' + make_dt_interval(int(id % 60)) as occurred_at",
        "occurred_at as received_at",
    )
    warehouse = create_working_copy(spark)
    warehouse.commit(warehouse.snapshot(), add={USAGE_EVENTS: events})
    return rebuild(warehouse)


def sum_plan_metric(df, node_name: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over the plan nodes whose names start with ``node_name``."""

    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.longMetric(metric).value()
            if node.nodeName().startswith(node_name)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    assert df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def measure_scan_ratio(df) -> float:
    """Execute ``df`` and return the ratio of rows output by its Parquet scans to ``NUM_EVENTS``."""
    return sum_plan_metric(df, "Scan parquet", "numOutputRows") / NUM_EVENTS


def test_small_batch_scans_few_id_index_pages(spark, large):
    batch = make_table_df(
        spark,
        USAGE_EVENTS,
        [event(1, id=event_id) for event_id in ("e7", "new", "e900001")],
    )
    new_events = first_write.filter_new_events(batch, large.read(EVENT_IDS))
    assert 0 < measure_scan_ratio(new_events) <= 0.05
    assert to_sorted_tuples(new_events, "event_id") == [("new",)]


def test_batch_too_large_to_broadcast_shuffles_few_index_rows(
    spark, large, without_broadcasts
):
    batch = spark.range(NUM_EVENTS - 2000, NUM_EVENTS + 8000).selectExpr(
        "concat('e', id) as event_id"
    )
    new_events = first_write.filter_new_events(batch, large.read(EVENT_IDS))
    assert (
        sum_plan_metric(new_events, "Exchange", "shuffleRecordsWritten")
        < 0.05 * NUM_EVENTS
    )
    assert to_sorted_tuples(new_events) == [
        (f"e{i}",) for i in range(NUM_EVENTS, NUM_EVENTS + 8000)
    ]


@pytest.mark.parametrize(("n_stored", "most_broadcast"), [(30_000, 0), (100_000, 2500)])
def test_large_batch_broadcasts_few_rows(
    spark, without_broadcasts, n_stored, most_broadcast
):
    batch = spark.range(n_stored - 2000, n_stored + 8000)
    stored = spark.range(n_stored)
    new_events = first_write.filter_new_events(
        *(ids.selectExpr("concat('e', id) as event_id") for ids in (batch, stored))
    )
    assert (
        sum_plan_metric(new_events, "BroadcastExchange", "numOutputRows")
        <= most_broadcast
    )
    assert to_sorted_tuples(new_events) == [
        (f"e{i}",) for i in range(n_stored, n_stored + 8000)
    ]


def test_close_with_many_late_customers_filters_out_other_customers_history(spark):
    """Each customer has two January events and one February event. For one in ten, the second arrives late."""
    n_late = MAX_IN_LIST_VALUES + 1000
    events = spark.range(30 * n_late).selectExpr(
        "concat('e', id) as event_id",
        "concat('c', id div 3) as customer_id",
        "'calls' as meter",
        "1 + id % 3 as quantity",
        "if(id % 3 = 2, timestamp_ntz'2026-02-10', timestamp_ntz'2026-01-10') as occurred_at",
        "if(id % 30 = 1, timestamp_ntz'2026-02-20', occurred_at) as received_at",
    )
    warehouse = create_working_copy(spark)
    stored = warehouse.commit(warehouse.snapshot(), add={USAGE_EVENTS: events}).read(
        USAGE_EVENTS
    )
    close = Close(Period(2026, 2), at("2026-03-02"), previous_cutoff=at("2026-02-02"))
    close_events = invoicing.events_for_close(stored, close)
    assert 12 * n_late <= close_events.count() < 12.1 * n_late
    actual, expected = (
        to_sorted_tuples(invoicing.billable_usage(df, [close]))
        for df in (close_events, stored)
    )
    assert actual == expected and len(expected) == 11 * n_late


def test_close_does_not_rescan_for_late_events(spark):
    n_late = MAX_IN_LIST_VALUES + 1000
    events = spark.range(10 * n_late).selectExpr(
        "concat('e', id) as event_id",
        "concat('c', id div 10) as customer_id",
        "'calls' as meter",
        "1 as quantity",
        "timestamp_ntz'2026-01-10' as occurred_at",
        "timestamp_ntz'2026-02-20' as received_at",
    )
    warehouse = create_working_copy(spark)
    stored = warehouse.commit(warehouse.snapshot(), add={USAGE_EVENTS: events}).read(
        USAGE_EVENTS
    )
    close = Close(Period(2026, 2), at("2026-03-02"), previous_cutoff=at("2026-02-02"))
    count_df = invoicing.events_for_close(stored, close).groupBy().count()
    assert sum_plan_metric(count_df, "Scan parquet", "numOutputRows") == 11 * n_late
    assert to_sorted_tuples(count_df) == [(10 * n_late,)]


@pytest.mark.parametrize(("n_keys", "most_kept"), [(0, 0), (300, 600), (9000, 10_000)])
def test_bloom_filter_has_no_false_negatives_at_any_fill_ratio(
    spark, n_keys, most_kept
):
    candidates = to_sorted_tuples(
        apply_bloom_filter(spark.range(10_000), spark.range(n_keys), n_words=64)
    )
    assert (
        candidates[:n_keys] == [(i,) for i in range(n_keys)]
        and len(candidates) <= most_kept
    )


def test_point_lookup_skips_most_rows(spark, large):
    ids = create_literal_df(spark, [("e900001",)], "event_id string")
    assert (
        0
        < measure_scan_ratio(
            first_write.fetch_events(
                ids, large.read(EVENT_IDS), large.read(USAGE_EVENTS)
            )
        )
        < 0.05
    )


@pytest.mark.parametrize(
    "table", [USAGE_EVENTS, USAGE_HOURLY], ids=lambda table: table.name
)
def test_single_new_event_scans_one_day(spark, large, table):
    storage_keys = rollup.get_storage_keys(
        make_table_df(spark, USAGE_EVENTS, [event(1, customer="c5")]), "occurred_at"
    )
    assert (
        0
        < measure_scan_ratio(
            large.read(
                table, InListFilter(storage_keys).may_match(table.stored_columns)
            )
        )
        <= 2 / 60
    )


def test_customer_hourly_usage_prunes_other_months(large):
    assert (
        0
        < measure_scan_ratio(get_customer_hourly_usage(large, "c5", Period(2026, 3)))
        < 0.05
    )


def test_events_spanning_600_months_write_few_files(spark, warehouse_of):
    months = [Period(2000, 1).plus(i) for i in range(600)]
    body = [
        sent_event(f"e{month}", occurred_at=f"{month}-10T12:00:00Z") for month in months
    ]
    warehouse = warehouse_of()
    ingest_requests(
        warehouse, make_table_df(spark, INGEST_REQUESTS, [make_request(1, body)])
    )
    assert rebuild(warehouse).read(USAGE_HOURLY).count() == 600
    assert (
        len(list(Path(warehouse.root.removeprefix("file:")).rglob("*.parquet"))) <= 20
    )


@pytest.mark.parametrize("count", [0, 5, MAX_IN_LIST_VALUES + 5])
def test_in_list_filter_has_no_false_negatives(spark, count):
    names = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "é\n",
        "",
        *map(str, range(MAX_IN_LIST_VALUES + 10)),
    ]
    df = create_literal_df(
        spark,
        [(name, i % 2) for i, name in enumerate(names)],
        "name string, odd bigint",
    )
    keys = df.limit(count)
    filtered_df = InListFilter(keys).narrow(df)
    assert keys.exceptAll(filtered_df).isEmpty()
    assert count > MAX_IN_LIST_VALUES or filtered_df.count() == count

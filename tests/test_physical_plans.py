"""Check Spark's physical plans for the optimizations that the jobs rely on at scale."""

import re

import pytest

from tallybook.jobs.close import draft_lines
from tallybook.jobs.rerate import recompute_invoice_lines, rerate
from tallybook.jobs.sync import read_crm, get_ledger_records
from tallybook.operators import first_write, reconciliation, requests
from tallybook.operators.documents import assemble_invoices
from tallybook.periods import Close, Period
from tallybook.plans import closing, ledger
from tallybook.sources.tables import (
    EVENT_IDS,
    INGEST_REQUESTS,
    PRICE_PLANS,
    USAGE_EVENTS,
)
from tallybook.sources.warehouse import open_tables, create_working_copy
from tests.builders import STANDARD_PLANS, at, event, make_table_df
from tests.specification import get_sample_tables_path


@pytest.fixture
def plan_of(spark, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    yield capture_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def tables(spark):
    return open_tables(spark, get_sample_tables_path("sf0.001"))


def find_event_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "/usage_events" in line
    ]


def test_invoicing_all_months_uses_one_scan_two_shuffles_and_no_floats(plan_of, tables):
    plan = plan_of(assemble_invoices(recompute_invoice_lines(tables)))
    (scan,) = find_event_scans(plan)
    assert "event_id" not in scan
    assert plan.count("Exchange hashpartitioning(customer_id") == 2
    assert not re.search("SortMergeJoin|NestedLoop|Cartesian|Python|double|float", plan)


def test_close_prunes_partitions_to_billed_months(spark, plan_of):
    warehouse = create_working_copy(spark)
    events = [
        event(1, "2025-11-10"),
        event(1, "2025-12-10", received="2026-01-20"),
        event(1),
    ]
    rows_by_table = {USAGE_EVENTS: events, PRICE_PLANS: STANDARD_PLANS}
    tables = warehouse.commit(
        warehouse.snapshot(),
        add={t: make_table_df(spark, t, rows) for t, rows in rows_by_table.items()},
    )
    close = Close(Period(2026, 1), at("2026-02-02"), at("2026-01-02"))

    (scan,) = find_event_scans(plan_of(draft_lines(tables, close)))
    partition_filters = re.search(r"PartitionFilters: \[(.*?)\]", scan)[1]
    assert set(re.findall(r"filed_month#\d+ [<>]?= ([\d-]+)", partition_filters)) == {
        "2025-12-01",
        "2026-01-01",
    }
    assert "EqualTo(customer_id,acme)" in scan
    assert "LessThanOrEqual(received_day,2026-02-02)" in scan


def test_request_body_is_parsed_once_without_shuffle(plan_of, tables):
    plan = plan_of(
        requests.deliveries(requests.validate_requests(tables.read(INGEST_REQUESTS)))
    )
    assert (plan.count("from_json("), plan.count("Exchange")) == (1, 0)


def test_small_batch_does_not_shuffle_stored_events(spark, plan_of, tables):
    batch = make_table_df(spark, USAGE_EVENTS, [event(1)])
    plan = plan_of(first_write.filter_new_events(batch, tables.read(EVENT_IDS)))
    (scan,) = find_event_scans(plan)
    assert "ReadSchema: struct<event_id:string>" in scan
    assert re.search("BroadcastHashJoin.*LeftSemi, BuildRight", plan)


def test_monthly_summaries_are_filtered_before_aggregation(plan_of, tables):
    plan = plan_of(get_ledger_records(tables, tables.calendar().periods[-1:]))
    assert re.search(r"partial_sum\(quantity.*LeftSemi.*>= Subquery", plan, re.DOTALL)


def test_parent_lookup_follows_ledger_join_and_avoids_null_key_skew(plan_of, tables):
    plan = plan_of(
        reconciliation.compare_with_crm(get_ledger_records(tables), read_crm(tables))
    )
    assert re.search(r"Join \[coalesce\(account_id.*Join \[entity", plan, re.DOTALL)


def test_rerating_does_not_join_line_arrays(tables):
    assert not any("array" in dtype for _, dtype in rerate(tables).dtypes)


@pytest.mark.parametrize(
    "query", [ledger.list_invoices, ledger.top_customers_by_revenue]
)
def test_top_n_queries_apply_limit_before_shuffle(spark, plan_of, tables, query):
    assert re.search("WindowGroupLimit.*Partial", plan_of(query(spark, tables.root)))


def test_lineage_has_no_join_or_shuffle(spark, plan_of, tables):
    assert not re.search(
        "Exchange|Join", plan_of(closing.event_invoice_lineage(spark, tables.root))
    )

"""Test approximate queries against their error bounds and predictive queries against held-out data."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from tallybook.functions.cutoffs import received_by
from tallybook.operators import anomalies, forecast, late_risk, monitoring
from tallybook.periods import Close, Period
from tallybook.plans import predictions, usage
from tallybook.plans.predictions_sql import (
    ON_TIME_AND_LATE_USAGE,
    SEEN_AND_ACTUAL_QUANTITIES,
)
from tallybook.plans.usage_sql import (
    EXACT_ACTIVE_CUSTOMERS,
    SORTED_DAILY_LAGS,
    SORTED_MONTHLY_USAGE,
)
from tallybook.sources.literal import create_literal_df
from tallybook.sources.tables import USAGE_EVENTS
from tallybook.sources.warehouse import open_tables
from tests.builders import at, event, make_table_df, to_sorted_tuples
from tests.specification import assert_matches_sql, run_sql, get_sample_tables_path


@pytest.fixture(params=["sample", "awkward"])
def location(request, awkward):
    return get_sample_tables_path("sf0.1") if request.param == "sample" else awkward


def exact(sql, location):
    """Run the reference SQL and return each row's last column, keyed by the remaining columns."""
    rows = [list(row.values()) for row in run_sql(sql, location).to_pylist()]
    return {tuple(row[:-1]): row[-1] for row in rows}


def assert_within_rank_error(values, estimates, slack=0.0):
    max_rank_error = 0.001 * len(values) + 1
    for quantile, estimate in estimates.items():
        assert (
            bisect_left(values, estimate - abs(estimate) * slack)
            <= quantile * len(values) + max_rank_error
        )
        assert (
            bisect_right(values, estimate + abs(estimate) * slack)
            >= quantile * len(values) - max_rank_error
        )


def test_lag_quantiles_are_within_rank_error(spark, location):
    lags_by_day = exact(SORTED_DAILY_LAGS, location)
    for row in usage.approx_arrival_lag_quantiles(spark, location).collect():
        lags = lags_by_day.pop((row.received_day,))
        assert (row.events, row.max_us) == (len(lags), lags[-1])
        assert_within_rank_error(
            lags, {0.5: row.p50_us, 0.95: row.p95_us, 0.99: row.p99_us}
        )
    assert not lags_by_day


def test_usage_quantiles_are_within_rank_error(spark, location):
    totals_by_meter = exact(SORTED_MONTHLY_USAGE, location)
    for row in usage.approx_monthly_usage_quantiles(spark, location).collect():
        totals = totals_by_meter.pop((row.meter,))
        assert (row.customer_months, row.max_quantity) == (len(totals), totals[-1])
        estimates = {
            0.5: row.p50_quantity,
            0.9: row.p90_quantity,
            0.99: row.p99_quantity,
        }
        assert_within_rank_error(list(map(float, totals)), estimates, slack=1e-9)
    assert not totals_by_meter


def test_active_customer_counts_are_within_five_percent(spark, location):
    exact_counts = exact(EXACT_ACTIVE_CUSTOMERS, location)
    for *key, daily, trailing in usage.approx_active_customers(
        spark, location
    ).collect():
        assert [daily, trailing] == pytest.approx(
            exact_counts.pop(tuple(key)), rel=0.05, abs=2
        )
    assert not exact_counts


def test_freshness_weights_commits_by_event_count(spark):
    stored_at = at("2026-01-10 12:00")
    second = timedelta(seconds=1)
    commits = [
        (count, stored_at, stored_at + lag * second)
        for lag, count in {1: 90, 2: 9, 3: 1, 60: 0}.items()
    ]
    schema = "events bigint, stored_at timestamp_ntz, visible_at timestamp_ntz"
    report = monitoring.rollup_freshness(create_literal_df(spark, commits, schema))
    assert to_sorted_tuples(report) == [(stored_at.date(), 100, 1000, 2000, 3000)]


def test_forecast_outperforms_run_rate_baseline(spark):
    forecasts = predictions.month_end_usage_forecast(
        spark, get_sample_tables_path("sf0.1")
    )
    assert_matches_sql(
        forecasts.drop("forecast_quantity"),
        SEEN_AND_ACTUAL_QUANTITIES,
        get_sample_tables_path("sf0.1"),
    )
    rows = forecasts.collect()

    def error(predict):
        return math.hypot(
            *(
                math.log1p(predict(row)) - math.log1p(row.actual_quantity)
                for row in rows
            )
        )

    assert error(lambda row: row.forecast_quantity) <= 0.92 * error(
        lambda row: 3 * row.seen_quantity
    )


def test_late_risk_meets_auc_threshold(spark):
    risks = predictions.late_usage_risk(spark, get_sample_tables_path("sf0.1"))
    assert_matches_sql(
        risks.drop("late_probability"),
        ON_TIME_AND_LATE_USAGE,
        get_sample_tables_path("sf0.1"),
    )
    rows = risks.collect()
    late, on_time = (
        [r.late_probability for r in rows if r.had_late_usage is label]
        for label in (True, False)
    )
    assert (
        statistics.fmean((a > b) + (a == b) / 2 for a in late for b in on_time) >= 0.78
    )


def test_future_events_do_not_leak_into_forecast(spark, awkward):
    events = open_tables(spark, awkward).read(USAGE_EVENTS)
    known_events = events.filter(received_by(at("2026-04-10 23:59:59.999999")))
    april = Period(2026, 4)
    with_all, with_known = (
        to_sorted_tuples(forecast.forecast_month(df, april))
        for df in (events, known_events)
    )
    assert [row[-1] for row in with_all] == pytest.approx(
        [row[-1] for row in with_known]
    )
    assert all(
        float(observed) <= predicted < math.inf for *_, observed, predicted in with_all
    )


def test_future_events_do_not_leak_into_late_probability(spark, awkward):
    tables = open_tables(spark, awkward)
    events = tables.read(USAGE_EVENTS)
    closes = tables.calendar().closes
    known_events = events.filter(received_by(closes[-1].cutoff))
    with_all, with_known = (
        to_sorted_tuples(late_risk.predict_late_usage(df, closes))
        for df in (events, known_events)
    )
    assert [row[-1] for row in with_all] == pytest.approx(
        [row[-1] for row in with_known]
    )
    assert all(0 <= probability <= 1 for *_, probability in with_all)


def test_predictions_work_without_history(spark):
    rows = [
        event(10, "2026-04-03", received="2026-04-06"),
        event(0, "2026-04-03", customer="idle"),
    ]
    events = make_table_df(spark, USAGE_EVENTS, rows)
    april = Period(2026, 4)
    assert to_sorted_tuples(
        forecast.forecast_month(events, april), "forecast_quantity"
    ) == [(0,), (pytest.approx(30),)]
    risks = late_risk.predict_late_usage(events, [Close(april, april.end)])
    delayed_risk, on_time_risk = (
        probability for *_, probability in to_sorted_tuples(risks)
    )
    assert 0 < on_time_risk < delayed_risk < 0.5


def test_forecast_uses_history_from_older_months(spark):
    def forecast_with_history(quantity):
        events = make_table_df(
            spark,
            USAGE_EVENTS,
            [event(10, "2026-04-03"), event(quantity, "2025-09-20")],
        )
        return (
            forecast.forecast_month(events, Period(2026, 4)).first().forecast_quantity
        )

    assert forecast_with_history(1) < forecast_with_history(1000)


def test_detects_injected_anomalies_without_false_positives(spark):
    rng = random.Random(3)
    days = [f"2026-01-{day:02d}" for day in range(1, 29)]
    usage_scales = {"acme": 10, "beta": 100, "big": 1000, "idle": 0}
    events = [
        event(scale * rng.randint(7, 13), day, customer=customer)
        for customer, scale in usage_scales.items()
        for day in days
        for _ in range(rng.randint(2, 4))
    ]
    events += [event(10**6, days[9]), event(10**12, days[3], customer="newcomer")]
    events += [event(1000, days[19], customer="beta") for _ in range(200)]
    events += [
        event(50 * (day < days[25]), day, customer="stuck")
        for day in days
        for _ in range(4)
    ]

    flagged = anomalies.detect_daily_anomalies(
        make_table_df(spark, USAGE_EVENTS, events)
    )
    assert to_sorted_tuples(
        flagged, "customer_id", "usage_day", "own_weight", "likely_cause"
    ) == [
        ("acme", at(days[9]).date(), 27 / 28, "faulty_counter"),
        ("beta", at(days[19]).date(), 27 / 28, "runaway_use"),
        ("newcomer", at(days[3]).date(), 0, "faulty_counter"),
        *(("stuck", at(day).date(), 24 / 25, "stuck_at_zero") for day in days[25:]),
    ]

from datetime import datetime, timedelta

import pytest

from tallybook.errors import CloseRejectedError, PeriodError
from tallybook.functions import times
from tallybook.periods import CloseCalendar, Close, Period
from tests.builders import at

JANUARY = Close(Period(2026, 1), at("2026-03-05"))


def test_period_bounds_and_month_arithmetic():
    december = Period.parse("2025-12")
    assert (december.start, december.end) == (at("2025-12-01"), at("2026-01-01"))
    assert [str(december.plus(n)) for n in (-12, -1, 1)] == [
        "2024-12",
        "2025-11",
        "2026-01",
    ]


def test_parses_relative_periods():
    assert Period.parse("current", now=at("2026-01-01")) == Period(2026, 1)
    assert Period.parse("previous", now=at("2026-01-01")) == Period(2025, 12)


@pytest.mark.parametrize(
    "text", ["", "2026-1", "2026-00", "2026-13", "2026-01\n", "0000-01", "2026-01-01"]
)
def test_rejects_malformed_periods(text):
    with pytest.raises(PeriodError):
        Period.parse(text)


@pytest.mark.parametrize(
    "period, cutoff, reason",
    [
        ("2026-03", "2026-05-01", "out_of_order"),
        ("2025-12", "2026-05-01", "out_of_order"),
        ("2026-02", "2026-02-28 23:59:59.999999", "not_over"),
        ("2026-02", "2026-03-05", "cutoff_not_later"),
    ],
)
def test_rejects_close_with_invalid_period_or_cutoff(period, cutoff, reason):
    with pytest.raises(CloseRejectedError) as exc_info:
        CloseCalendar((JANUARY,)).admit(Period.parse(period), at(cutoff))
    assert exc_info.value.reason == reason


def test_first_close_accepts_any_completed_month():
    assert CloseCalendar().admit(Period(2026, 4), at("2026-05-01")) == Close(
        Period(2026, 4), at("2026-05-01")
    )


def test_upcoming_close_requires_previous_close():
    with pytest.raises(PeriodError):
        CloseCalendar().upcoming()
    assert CloseCalendar((JANUARY,)).upcoming() == Close(
        Period(2026, 2), at("2026-03-03"), JANUARY.cutoff
    )


def test_converts_timezone_aware_datetimes_to_utc():
    assert times.as_utc(datetime.fromisoformat("2026-02-01T01:00+02:00")) == at(
        "2026-01-31 23:00"
    )


def test_time_expressions_ignore_session_timezone_dst_gap(spark):
    dst_gap_time = at("2026-03-08 02:30:00.000001")
    ts = times.timestamp_literal(dst_gap_time)
    earlier_ts = times.timestamp_literal(
        dst_gap_time - timedelta(days=200, microseconds=1)
    )
    columns = (
        times.hour_of(ts),
        times.micros_between(ts, earlier_ts),
        times.format_period("month"),
    )
    row = (
        spark.range(1)
        .select(times.month_of(ts).alias("month"))
        .select(*columns)
        .first()
    )
    assert tuple(row) == (at("2026-03-08 02:00"), -200 * 86_400_000_000 - 1, "2026-03")

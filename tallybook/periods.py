"""Monthly billing periods and their close cutoffs."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from tallybook.errors import CloseRejectedError, PeriodError
from tallybook.functions.times import utc_now

# How long a scheduled close waits for late-arriving events after month end.
CLOSE_GRACE = timedelta(hours=48)
# Period label for the grand total row in reports, which covers the whole ledger.
ALL_MONTHS = "all"


@dataclass(frozen=True, order=True)
class Period:
    """A UTC calendar month, formatted as ``YYYY-MM``. Its exclusive end is the start of the next month."""

    year: int
    month: int

    @classmethod
    def parse(cls, text: str, now: datetime | None = None) -> Period:
        """Parse ``YYYY-MM``, ``current`` (the month of ``now``) or ``previous`` (the month before it)."""
        if text == "current":
            return cls.of(now or utc_now())
        if text == "previous":
            return cls.parse("current", now).plus(-1)
        if not re.fullmatch(r"(?!0000)[0-9]{4}-(0[1-9]|1[0-2])", text):
            raise PeriodError(f"{text!r} is not a month of the form YYYY-MM")
        return cls(int(text[:4]), int(text[5:]))

    @classmethod
    def of(cls, dt: date) -> Period:
        return cls(dt.year, dt.month)

    def plus(self, months: int) -> Period:
        year, month = divmod(self.year * 12 + self.month - 1 + months, 12)
        return Period(year, month + 1)

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def start(self) -> datetime:
        return datetime(self.year, self.month, 1)

    @property
    def end(self) -> datetime:
        return self.plus(1).start

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


@dataclass(frozen=True)
class Close:
    """A billing period close. Together with the events and plans, it fully determines invoice amounts."""

    period: Period
    cutoff: datetime
    previous_cutoff: datetime | None = None


@dataclass(frozen=True)
class CloseCalendar:
    """Completed closes in chronological order."""

    closes: tuple[Close, ...] = ()

    @classmethod
    def read(cls, billing_periods: DataFrame) -> CloseCalendar:
        """Load the closed periods. The table grows by only twelve rows a year, so it is safe to collect."""
        rows = sorted(billing_periods.select("billing_period", "closed_at").collect())
        previous_cutoffs = [None, *(row.closed_at for row in rows)]
        return cls(
            tuple(
                Close(Period.parse(row.billing_period), row.closed_at, previous_cutoff)
                for row, previous_cutoff in zip(rows, previous_cutoffs)
            )
        )

    @property
    def periods(self) -> list[Period]:
        return [close.period for close in self.closes]

    @property
    def latest(self) -> Close:
        if not self.closes:
            raise PeriodError("no month has been closed yet")
        return self.closes[-1]

    def close_of(self, period: Period) -> Close:
        """Return the close for ``period``, or raise ``PeriodError`` if it is not closed."""
        if period not in self.periods:
            raise PeriodError(f"{period} is not closed")
        return self.closes[self.periods.index(period)]

    def upcoming(self, grace: timedelta = CLOSE_GRACE) -> Close:
        """Return the next scheduled close: the first open month, with a cutoff ``grace`` after its end."""
        period = self.latest.period.plus(1)
        return Close(period, period.end + grace, self.latest.cutoff)

    def admit(self, period: Period, cutoff: datetime) -> Close:
        """Validate and return the close of an open month at ``cutoff``, or raise ``CloseRejectedError``.

        Consecutive months and strictly increasing cutoffs ensure each event is invoiced exactly once.
        """
        if self.closes and period != (expected_period := self.latest.period.plus(1)):
            raise CloseRejectedError(
                "out_of_order",
                f"{expected_period} is the next month to close, not {period}",
            )
        if cutoff < period.end:
            raise CloseRejectedError(
                "not_over", f"{period} has not ended at the cutoff {cutoff}"
            )
        previous_cutoff = self.latest.cutoff if self.closes else None
        if previous_cutoff is not None and cutoff <= previous_cutoff:
            raise CloseRejectedError(
                "cutoff_not_later",
                f"the cutoff {cutoff} is not after {previous_cutoff}",
            )
        return Close(period, cutoff, previous_cutoff)

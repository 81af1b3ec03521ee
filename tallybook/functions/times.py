"""UTC time arithmetic that does not depend on the session time zone.

Every timestamp in the library is a ``timestamp_ntz`` in UTC. ``date_trunc`` and ``timestampdiff``
are avoided because they convert such values through the session time zone, which shifts
timestamps that fall in a daylight saving gap.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    substring,
    to_date,
    trunc,
    window,
)

MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    return as_utc(datetime.now(UTC))


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal in UTC."""
    return expr(f"timestamp_ntz'{as_utc(dt).isoformat()}'")


def day_of(timestamp: Column | str) -> Column:
    return to_date(timestamp)


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the month. Months stay dates until display because dates group faster."""
    return trunc(day_of(timestamp), "month")


def hour_of(timestamp: Column | str) -> Column:
    """Return the start of the hour. Uses a tumbling window, so rows with a null timestamp are dropped."""
    return window(timestamp, "1 hour")["start"]


def format_period(month_col: str) -> Column:
    """Format the date column ``month_col`` as ``YYYY-MM``."""
    return substring(col(month_col).cast("string"), 1, 7)


def period_to_date(period_col: str) -> Column:
    """Convert the ``YYYY-MM`` column ``period_col`` to the first day of that month."""
    return concat(period_col, lit("-01")).cast("date")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in whole microseconds."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")

"""The measures of time that claims are placed by."""

import datetime
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    current_date,
    date_sub,
    datediff,
    expr,
    floor,
    lit,
    weekday,
    when,
)

LOOKBACK_MONTHS = 12
WINDOW_DAYS = 30
# Days outside these months count as in the nearer of the two, so that bad dates cannot make countless partitions.
FIRST_MONTH, LAST_MONTH = 200001, 204912


def lookback_start(anchor: Column, months: int = LOOKBACK_MONTHS) -> Column:
    """The first day of the lookback that ends on ``anchor``; 29 February goes back to the 28th."""
    return add_months(anchor, -months)


def in_lookback(day: Column, anchor: Column, months: int = LOOKBACK_MONTHS) -> Column:
    """Whether a day lies in the lookback that ends on ``anchor``, both ends included."""
    return day.between(lookback_start(anchor, months), anchor)


def month_window(day: Column, origin: Column) -> Column:
    """The 30-day window of a day, counted from ``origin``; the day before it is in window -1."""
    return floor(datediff(day, origin) / WINDOW_DAYS).cast("int")


def length_of_stay(first_day: Column, last_day: Column) -> Column:
    """The days of a service, both ends included."""
    return datediff(last_day, first_day) + 1


def week_start(day: Column) -> Column:
    """The Monday on or before a day."""
    return date_sub(day, weekday(day))


def calendar_month(day: Column | str) -> Column:
    """A day's month as a number such as 201612, or null."""
    month = (F.year(day) * 100 + F.month(day)).cast("bigint")
    return (
        when(month < FIRST_MONTH, FIRST_MONTH)
        .when(month > LAST_MONTH, LAST_MONTH)
        .otherwise(month)
    )


def in_calendar_months(day: str, months: Collection[int | None]) -> Column:
    """Whether a column's :func:`calendar_month` is one of these, as ranges by which a scan can skip stored data."""

    def shifted(month: int, by: int) -> int:
        year, index = divmod(month // 100 * 12 + month % 100 - 1 + by, 12)
        return year * 100 + index + 1

    def first_day(month: int) -> str:
        return f"DATE '{month // 100}-{month % 100:02d}-01'"

    known = {month for month in months if month is not None}
    firsts, lasts = (
        sorted(month for month in known if shifted(month, by) not in known)
        for by in (-1, 1)
    )
    ranges = [f"{day} IS NULL" if None in months else "false"]
    for first, last in zip(firsts, lasts, strict=True):
        since = (
            f"{day} IS NOT NULL"
            if first == FIRST_MONTH
            else f"{day} >= {first_day(first)}"
        )
        ranges.append(
            since
            if last == LAST_MONTH
            else f"{since} AND {day} < {first_day(shifted(last, 1))}"
        )
    return expr(" OR ".join(ranges))


def date_or_current_date(day: datetime.date | None) -> Column:
    """A given day as a constant, or the day on which the query runs."""
    return lit(day.isoformat()).cast("date") if day else current_date()

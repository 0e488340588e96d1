"""Timezone-naive date and timestamp expressions, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a timestamp_ntz literal. Using `lit` alone would apply the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def days(count: int) -> Column:
    """Return an interval of `count` 24-hour days. Unlike `date_add`, adding it preserves the time of day."""
    return F.make_dt_interval(F.lit(count))


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def period_number(timestamp: Column | str, length_days: int) -> Column:
    """Return the index of the `length_days`-day period containing `timestamp`, counted from the Unix epoch."""
    return F.floor(F.unix_date(F.to_date(timestamp)) / length_days)


def is_late(event_ts: Column | str, loaded_ts: Column | str) -> Column:
    """Flag late-arriving rows that missed the first nightly load after their event."""
    return calendar_days(event_ts, loaded_ts) > 1


def within_dates(
    date_col: Column, first_date: date | None, last_date: date | None
) -> Column:
    """Check that a date is non-null and within an inclusive range. A bound of None is unbounded."""
    in_range = date_col.isNotNull()
    if first_date is not None:
        in_range &= date_col >= F.lit(first_date)
    if last_date is not None:
        in_range &= date_col <= F.lit(last_date)
    return in_range

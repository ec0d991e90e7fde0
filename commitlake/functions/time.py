"""Event time parsing and UTC date arithmetic, independent of the session time zone."""

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_MAX_DAY_RANGES = 50
_EPOCH = dt.date(1970, 1, 1)

# Source timestamp format: second precision, followed by Z, +HH or +HHmm.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"
_EVENT_TIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d(\d\d)?)\z"


def parse_event_time(text: Column | str = "created_at") -> Column:
    """Parse a timestamp in `EVENT_TIME_FORMAT`; return null for other formats or invalid dates."""
    return F.when(
        F.regexp_like(text, F.lit(_EVENT_TIME_PATTERN)),
        F.try_to_timestamp(text, F.lit(EVENT_TIME_FORMAT)),
    )


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to its UTC hour."""
    return F.timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR)


def utc_date(timestamp: Column | str = "created_at") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def week_start(date: Column | str = "date") -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def month_start(date: Column | str = "date") -> Column:
    """Return the first day of a date's month."""
    return F.trunc(date, "month")


def date_parts(date: Column | str = "date") -> dict[str, Column]:
    """Return the `year`, `month` and `day` partition columns for a date."""
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def single_bit_mask(position: Column) -> Column:
    """Return a mask with one bit set, for aggregating days or hours into a bitset with `bit_or`."""
    return F.call_function("shiftleft", F.lit(1), position.cast("int"))


def day_bit(date: Column | str = "date") -> Column:
    """Return a day-of-month bitmask; `bit_count(bit_or(...))` counts a month's distinct dates."""
    return single_bit_mask(F.dayofmonth(date) - 1)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds elapsed from `start` to `end`."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND)


def start_of_day(day: dt.date) -> dt.datetime:
    """Return midnight UTC at the start of the given day."""
    return dt.datetime.combine(day, dt.time.min, dt.UTC)


def date_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """Return every date from `start` to `end`, inclusive."""
    return [
        start + dt.timedelta(days=offset) for offset in range((end - start).days + 1)
    ]


def day_number(day: dt.date | int) -> int:
    """Convert a date to days since the Unix epoch. Integers are returned unchanged.

    Use epoch days for dates read from the data: valid timestamps can exceed Python's years 1-9999.
    """
    return day if isinstance(day, int) else (day - _EPOCH).days


def is_on_dates(timestamp_col: str, days: Iterable[dt.date | int]) -> Column:
    """Return whether a timestamp falls on one of the given UTC days.

    Consecutive days are merged into range predicates on the raw column, so a Parquet scan can skip
    row groups. Too many ranges would make the expression tree too deep, so `isin` is used instead.
    """
    epoch_days = set(map(day_number, days))
    starts = sorted(day for day in epoch_days if day - 1 not in epoch_days)
    ends = sorted(day + 1 for day in epoch_days if day + 1 not in epoch_days)

    def is_in_range(*bounds: int) -> Column:
        start, end = (F.timestamp_seconds(F.lit(day * DAY)) for day in bounds)
        return (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end)

    if len(starts) > _MAX_DAY_RANGES:
        return is_in_range(starts[0], ends[-1]) & time_bucket(timestamp_col, DAY).isin(
            sorted(epoch_days)
        )
    return reduce(or_, map(is_in_range, starts, ends), F.lit(False))

"""Date and time expressions in the stores' local wall-clock time.

Timestamps have no time zone. ``date_format``, ``date_trunc`` and ``timestampdiff`` are avoided because they
convert through the session time zone, which shifts timestamps that fall in a daylight-saving gap.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    month,
    second,
    trunc,
    year,
)


def month_key(moment: Column | str) -> Column:
    """Return the month as a yyyymm integer."""
    return year(moment) * 100 + month(moment)


def date_key(moment: Column | str) -> Column:
    """Return the date as a yyyymmdd integer."""
    return month_key(moment) * 100 + dayofmonth(moment)


def time_key(moment: Column | str) -> Column:
    """Return the time as an hhmmss integer, truncating fractional seconds."""
    return hour(moment) * 10000 + minute(moment) * 100 + second(moment)


def month_of_date_key(key: Column) -> Column:
    """Convert a yyyymmdd date key to a yyyymm month key."""
    return floor(key / 100).cast("int")


def month_start(moment: Column | str) -> Column:
    return trunc(moment, "month")


def month_index(moment: Column | str) -> Column:
    """Return a sequential month number for computing differences in calendar months."""
    return year(moment) * 12 + month(moment)


def midnight(day: Column | date) -> Column:
    return lit(day).cast("timestamp_ntz")


def hour_start(moment: Column) -> Column:
    return midnight(moment.cast("date")) + make_dt_interval(hours=hour(moment))


def seconds_interval(seconds: Column | int) -> Column:
    """Return an interval of the given number of seconds for timestamp arithmetic."""
    return expr("INTERVAL 1 SECOND") * seconds


def descending_time_key(moment: Column) -> Column:
    """Return a reverse-chronological sort key, so one ascending sort can order by latest time and lowest code."""
    return midnight(date(1970, 1, 1)) - moment


def in_date_range(moment: Column, start: date, end: date | None) -> Column:
    """Check whether ``moment`` is in ``[start, end)``, with no upper bound if ``end`` is None."""
    on_or_after_start = moment >= midnight(start)
    return (
        on_or_after_start
        if end is None
        else on_or_after_start & (moment < midnight(end))
    )


def in_trailing_months(moment: Column, as_of: date, months: int) -> Column:
    """Check whether ``moment`` is in the trailing window that runs through 23:59:59 on ``as_of``.

    The window starts at midnight ``months`` months before ``as_of``, clamped to the end of the month.
    Both bounds are constant-folded, so the predicate is pushed down to Parquet and JDBC scans.
    """
    window_start = midnight(add_months(lit(as_of), -months))
    return moment.between(
        window_start, midnight(as_of) + seconds_interval(24 * 3600 - 1)
    )

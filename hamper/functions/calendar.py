"""Calendar expressions.

Spark's own conventions differ from the shop's reports in small ways: the
reports number weekdays from Sunday = 0 (Spark's ``dayofweek`` starts at
Sunday = 1), and month/weekday names are three-letter English abbreviations.

The tables hold zone-less timestamps (wall-clock times). Every expression here
works on the wall clock directly, so results do not depend on the session time
zone: no conversion through zoned timestamps, which would shift times that fall
in a daylight-saving gap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(c: Column | str) -> Column:
    """Calendar date of a date, timestamp or ISO text; bad text raises under ANSI."""
    return F.to_date(_col(c))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(as_date(c), "month")


def day_of_week_sun0(c: Column | str) -> Column:
    """Weekday number, Sunday 0 through Saturday 6."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def month_abbrev(c: Column | str) -> Column:
    """'Jan' .. 'Dec'."""
    return F.date_format(_col(c), "MMM")


def weekday_abbrev(c: Column | str) -> Column:
    """'Sun' .. 'Sat'."""
    return F.date_format(_col(c), "E")


def is_weekend(c: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return day_of_week_sun0(c).isin(0, 6)


def as_ntz(c: Column | str) -> Column:
    """Timestamp without zone."""
    return _col(c).cast("timestamp_ntz")


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal holding exactly `value`'s wall-clock time."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(c: Column | str) -> Column:
    """The wall-clock time truncated to the hour, zone-less."""
    ts = as_ntz(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in seconds, exact to the microsecond, as double (wall-clock difference)."""
    gap = as_ntz(later) - as_ntz(earlier)
    secs = (F.extract(F.lit("DAY"), gap) * 86400 + F.extract(F.lit("HOUR"), gap) * 3600
            + F.extract(F.lit("MINUTE"), gap) * 60 + F.extract(F.lit("SECOND"), gap))
    return secs.cast("double")

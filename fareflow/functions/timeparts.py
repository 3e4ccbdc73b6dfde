"""Wall-clock calendar arithmetic on ``timestamp_ntz`` columns.

Trip times carry no time zone. Spark's ``date_trunc`` returns a zoned
timestamp, so on a session in a daylight-saving zone 2024-03-10 02:30 would
truncate to 03:00. Everything here is built from dates and field values
instead, so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(ts: str | Column) -> Column:
    """The calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def year(ts: str | Column) -> Column:
    return F.year(_col(ts)).cast("bigint")


def month(ts: str | Column) -> Column:
    return F.month(_col(ts)).cast("bigint")


def day(ts: str | Column) -> Column:
    return F.dayofmonth(_col(ts)).cast("bigint")


def hour(ts: str | Column) -> Column:
    return F.hour(_col(ts)).cast("bigint")


def weekday_number(ts: str | Column) -> Column:
    """Day of week with Sunday 0 to Saturday 6."""
    return (F.dayofweek(_col(ts)) - 1).cast("bigint")


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name, e.g. 'Sunday'."""
    return F.date_format(calendar_date(ts), "EEEE")


def weekday_order(ts: str | Column) -> Column:
    """Position of the weekday with Monday 0 to Sunday 6, for Monday-first reports."""
    return ((F.dayofweek(_col(ts)) + 5) % 7).cast("int")


def as_timestamp_ntz(d: Column) -> Column:
    """Midnight of a date as a wall-clock timestamp."""
    return d.cast("timestamp_ntz")


def trunc_day(ts: str | Column) -> Column:
    return as_timestamp_ntz(calendar_date(ts))


def trunc_hour(ts: str | Column) -> Column:
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def week_start(ts: str | Column) -> Column:
    """The Monday on or before the timestamp's date."""
    return F.trunc(calendar_date(ts), "week")


def month_start(ts: str | Column) -> Column:
    """The first day of the timestamp's month."""
    return F.trunc(calendar_date(ts), "month")


def trunc_week(ts: str | Column) -> Column:
    return as_timestamp_ntz(week_start(ts))


def trunc_month(ts: str | Column) -> Column:
    return as_timestamp_ntz(month_start(ts))


def days_crossed(start: str | Column, end: str | Column) -> Column:
    """Midnights crossed from start to end: end's date minus start's date, in days."""
    return F.datediff(calendar_date(end), calendar_date(start)).cast("int")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Exact wall-clock seconds from start to end, as a decimal with microseconds.

    Subtracting two ``timestamp_ntz`` values gives a zone-free day-time interval;
    its fields are summed into seconds. (``timestamp_diff`` on these values moves
    times inside a daylight-saving gap by the session zone, so it is not used.)
    """
    interval = _col(end) - _col(start)
    return (F.extract(F.lit("DAY"), interval).cast("decimal(20,6)") * 86400
            + F.extract(F.lit("HOUR"), interval) * 3600
            + F.extract(F.lit("MINUTE"), interval) * 60
            + F.extract(F.lit("SECOND"), interval)).cast("decimal(20,6)")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Wall-clock minutes from start to end, fractional, negative when end is earlier."""
    return seconds_between(start, end).cast("double") / 60.0


def shift_days(ts: str | Column, days: int) -> Column:
    return _col(ts) + F.make_dt_interval(F.lit(days))


def shift_hours(ts: str | Column, hours: int) -> Column:
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(hours))


def month_index(ts: str | Column) -> Column:
    """year * 12 + month, for month arithmetic."""
    t = _col(ts)
    return F.year(t) * 12 + F.month(t)

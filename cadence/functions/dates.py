"""Calendar arithmetic and the recurrence rule, as Spark column expressions.

Timestamps are naive local time (``timestamp_ntz``). ``as_of`` may be a
Python string/datetime or a Column, so the same rule can be evaluated at one
clock time for a whole catalog or at many candidate times at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The full English weekday names, Sunday first, in the numbering of
#: Spark's ``dayofweek`` (Sunday = 1 ... Saturday = 7).
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

#: Rate names the due rule understands, after lower-casing.
DUE_RATES = ("hourly", "daily", "weekly", "monthly")


def ts(value) -> Column:
    """A ``timestamp_ntz`` column from a literal, string, datetime or Column."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(value)).cast("timestamp_ntz")


def col_or(value) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def month_diff(later, earlier) -> Column:
    """Month boundaries crossed from ``earlier`` to ``later``, ignoring the day."""
    a, b = col_or(later), col_or(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def week_start(day) -> Column:
    """The Sunday on or before ``day`` (a Sunday is its own week start)."""
    d = col_or(day)
    return F.date_sub(d, F.dayofweek(d) - 1)


def weekday_used(day_name) -> Column:
    """The configured weekday if it is an exact full English name, else Monday."""
    c = col_or(day_name)
    return F.when(c.isin(*WEEKDAYS), c).otherwise(F.lit("Monday"))


def weekday_number(day_name) -> Column:
    """Spark ``dayofweek`` number (Sunday = 1) of a full weekday name."""
    c = col_or(day_name)
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(WEEKDAYS, start=1))):
        expr = F.when(c == name, F.lit(i)).otherwise(expr)
    return expr


def last_weekday(as_of_date, day_name) -> Column:
    """Latest date on or before ``as_of_date`` falling on ``day_name``.

    ``day_name`` is cleaned with :func:`weekday_used` first.
    """
    d = F.to_date(col_or(as_of_date))
    w = weekday_number(weekday_used(day_name))
    return F.date_sub(d, F.pmod(F.dayofweek(d) - w, F.lit(7)))


def clean_hour(hour) -> Column:
    """Recurrence hour when it is 0..23, else 0 (NULL included)."""
    h = col_or(hour)
    return F.when(h.between(0, 23), h).otherwise(F.lit(0)).cast("int")


def clean_day_of_month(day_of_month, as_of) -> Column:
    """Day of month: NULL as 1, at least 1, at most the days in as_of's month."""
    dom = F.coalesce(col_or(day_of_month), F.lit(1))
    return F.least(F.greatest(dom, F.lit(1)), F.dayofmonth(F.last_day(ts(as_of)))).cast("int")


def recurrence_due(last_run, rate, hour, day_name, day_of_month, as_of) -> Column:
    """True when a report with these settings is due at ``as_of``.

    First match wins: never run -> due; NULL rate -> not due; hourly -> a new
    clock hour began since the last run; daily -> a new date began and the
    configured hour is reached; weekly -> the last run precedes the latest
    configured weekday and the hour is reached; monthly -> a new month began
    and today is on or before the configured day. The rate is compared after
    lower-casing only, so a padded rate is never due. Settings are cleaned as
    in :func:`clean_hour`, :func:`weekday_used` and :func:`clean_day_of_month`.
    """
    lr = col_or(last_run)
    r = F.lower(col_or(rate))
    now = ts(as_of)
    h = clean_hour(hour)
    dom = clean_day_of_month(day_of_month, now)
    hour_reached = h <= F.hour(now)
    anchor = last_weekday(now, day_name).cast("timestamp_ntz")
    return (
        F.when(lr.isNull(), F.lit(True))
        .when(r.isNull(), F.lit(False))
        .when(r == "hourly", F.date_trunc("hour", lr) < F.date_trunc("hour", now))
        .when(r == "daily", (F.datediff(F.to_date(now), F.to_date(lr)) >= 1) & hour_reached)
        .when(r == "weekly", (lr < anchor) & hour_reached)
        .when(r == "monthly", (month_diff(now, lr) >= 1) & (F.dayofmonth(now) <= dom))
        .otherwise(F.lit(False))
    )


def hours_after(start, hours) -> Column:
    """``start`` plus a whole number of hours (``hours`` may be a Column)."""
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return col_or(start) + F.make_dt_interval(F.lit(0), h.cast("int"))


def next_due_time(last_run, rate, hour, day_name, day_of_month, as_of,
                  horizon_hours: int = 1488) -> Column:
    """Earliest whole hour after ``as_of`` at which :func:`recurrence_due` holds.

    Candidates are ``date_trunc('hour', as_of) + k hours`` for k = 1 ..
    ``horizon_hours``, with ``last_run`` unchanged. The rule is monotone in
    time for every rate, so the first candidate is computed in closed form
    per rate instead of testing each hour. NULL when no candidate qualifies.
    """
    lr = col_or(last_run)
    r = F.lower(col_or(rate))
    now = ts(as_of)
    first = hours_after(F.date_trunc("hour", now), 1)
    last = hours_after(F.date_trunc("hour", now), horizon_hours)
    h = clean_hour(hour)

    def day_at_hour(day: Column) -> Column:
        return hours_after(day.cast("timestamp_ntz"), h)

    # hourly: the first clock hour after both as_of and last_run's hour
    hourly = F.greatest(first, hours_after(F.date_trunc("hour", lr), 1))
    # daily: any date after last_run's date, at or after the configured hour
    daily_day = F.greatest(F.to_date(first), F.date_add(F.to_date(lr), 1))
    daily = F.greatest(first, day_at_hour(daily_day))
    # weekly: from the first configured weekday after last_run's date
    w = weekday_number(weekday_used(day_name))
    lr_day = F.to_date(lr)
    next_anchor = F.date_add(lr_day, F.pmod(w - F.dayofweek(lr_day) - 1, F.lit(7)) + 1)
    weekly_day = F.greatest(F.to_date(first), next_anchor)
    weekly = F.greatest(first, day_at_hour(weekly_day))
    # monthly: a later month than last_run's, on or before the (clamped) day
    first_month = F.trunc(F.to_date(first), "month")
    month_from = F.greatest(first_month, F.add_months(F.trunc(F.to_date(lr), "month"), 1))
    first_ok = F.dayofmonth(first) <= clean_day_of_month(day_of_month, first)
    monthly = (
        F.when((month_from == first_month) & first_ok, first)
        .when(month_from == first_month, F.add_months(first_month, 1).cast("timestamp_ntz"))
        .otherwise(month_from.cast("timestamp_ntz"))
    )
    candidate = (
        F.when(lr.isNull(), first)
        .when(r == "hourly", hourly)
        .when(r == "daily", daily)
        .when(r == "weekly", weekly)
        .when(r == "monthly", monthly)
    )
    return F.when(candidate <= last, candidate)


def on_day(ts_col: Column, day) -> Column:
    """``ts_col`` falls on calendar ``day`` (a date or 'yyyy-MM-dd...' text),
    written as a range so the Parquet scan can skip row groups; a
    ``to_date(ts) = day`` test would read every one."""
    start = F.to_timestamp_ntz(F.lit(str(day)[:10]))
    return (ts_col >= start) & (ts_col < start + F.expr("INTERVAL 1 DAY"))

"""Recurrence over whole catalogs: cleaned settings, due flags, anchors,
next due times and stale reports. Row-wise expressions only, so each job is a
single narrow scan-and-project stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import dates as d


def due_flag(as_of, last_run: str = "last_run") -> Column:
    """:func:`cadence.functions.dates.recurrence_due` on the catalog's columns."""
    return d.recurrence_due(F.col(last_run), F.col("auto_recurrence"), F.col("recurrence_hour"),
                            F.col("auto_recurrence_day"), F.col("recurrence_day_of_month"), as_of)


def normalize_recurrence(tasks: DataFrame, as_of) -> DataFrame:
    """The recurrence settings the due rule uses, per catalog row."""
    return tasks.select(
        "extract_row", "id",
        F.col("auto_recurrence").alias("rate"),
        d.clean_hour(F.col("recurrence_hour")).alias("hour"),
        d.weekday_used(F.col("auto_recurrence_day")).alias("weekday"),
        d.clean_day_of_month(F.col("recurrence_day_of_month"), as_of).alias("day_of_month"))


def recurrence_due(tasks: DataFrame, as_of) -> DataFrame:
    """Per catalog row, whether its refresh is due at ``as_of``."""
    return tasks.select("extract_row", "id", due_flag(as_of).alias("due"))


def month_diff(tasks: DataFrame, as_of) -> DataFrame:
    """Calendar months from each row's last run to ``as_of``."""
    return tasks.select("extract_row", "id", d.month_diff(d.ts(as_of), F.col("last_run")).alias("months"))


def last_weekday(tasks: DataFrame, as_of) -> DataFrame:
    """Latest date on or before ``as_of`` on each row's configured weekday."""
    return tasks.select(
        "extract_row", "id",
        d.weekday_used(F.col("auto_recurrence_day")).alias("weekday_used"),
        d.last_weekday(d.ts(as_of), F.col("auto_recurrence_day")).alias("anchor"))


def week_dates(days: DataFrame, day: str = "day") -> DataFrame:
    """The seven Sunday-to-Saturday dates of the week of each ``day``."""
    start = d.week_start(F.col(day))
    return (days.select(F.col(day).alias("day"))
            .withColumn("week_start", start)
            .select("day", F.posexplode(F.sequence(F.col("week_start"), F.date_add(F.col("week_start"), 6))),
                    "week_start")
            .select("day", (F.col("pos") + 1).cast("int").alias("position"), "week_start",
                    F.col("col").alias("week_date")))


def next_run_time(cat: DataFrame, as_of, horizon_hours: int = 1488) -> DataFrame:
    """Per task, the earliest whole hour after ``as_of`` at which it becomes
    due (``as_of`` itself when already due), within ``horizon_hours``."""
    already = due_flag(as_of)
    nxt = d.next_due_time(F.col("last_run"), F.col("auto_recurrence"), F.col("recurrence_hour"),
                          F.col("auto_recurrence_day"), F.col("recurrence_day_of_month"), as_of,
                          horizon_hours)
    return cat.select("id", already.alias("already_due"),
                      F.when(already, d.ts(as_of)).otherwise(nxt).alias("next_due"))


#: Refresh interval in hours for each trimmed, lower-cased rate.
INTERVAL_HOURS = {"hourly": 1, "daily": 24, "weekly": 7 * 24, "bi-weekly": 14 * 24, "monthly": 31 * 24}


def stale_reports(cat: DataFrame, as_of, factor: int = 2) -> DataFrame:
    """Operational tasks never run, or last run more than ``factor`` refresh
    intervals before ``as_of``."""
    rate = F.lower(F.trim("auto_recurrence"))
    interval = F.lit(None).cast("int")
    for name, hours in reversed(list(INTERVAL_HOURS.items())):
        interval = F.when(rate == name, F.lit(hours)).otherwise(interval)
    now = d.ts(as_of)
    age_seconds = F.unix_timestamp(now) - F.unix_timestamp(F.col("last_run"))
    picked = cat.where((F.lower("operational") == "operational")).withColumn("_interval", interval) \
        .where(F.col("_interval").isNotNull())
    stale = F.col("last_run").isNull() | (age_seconds > F.col("_interval") * 3600 * factor)
    return picked.where(stale).select(
        "id", "owner", F.col("auto_recurrence").alias("rate"), "last_run",
        F.floor(age_seconds / 3600).cast("bigint").alias("age_hours"))


#: Time between two runs of a report that always runs as soon as it is due.
RUN_STEPS = {"hourly": "INTERVAL 1 HOUR", "daily": "INTERVAL 1 DAY", "weekly": "INTERVAL 7 DAY", "monthly": "INTERVAL 1 MONTH"}


def coming_runs(tasks: DataFrame, as_of, hours: int = 168) -> DataFrame:
    """``(id, hour)`` of every run in the next ``hours`` whole hours, if each task runs as soon as it is due.

    A run becomes the task's last run, which decides the next one. The first two
    runs follow from the due rule; from the second on a task keeps a fixed step.
    """
    rule = ["auto_recurrence", "recurrence_hour", "auto_recurrence_day", "recurrence_day_of_month"]
    end = d.hours_after(F.date_trunc("hour", d.ts(as_of)), hours)
    first = tasks.withColumn("_first", d.next_due_time("last_run", *rule, as_of, hours)).where(F.col("_first").isNotNull())
    again = first.withColumn("_again", d.next_due_time("_first", *rule, F.col("_first"), hours))
    rate = F.lower("auto_recurrence")
    later = F.lit(None).cast("array<timestamp_ntz>")
    for name, step in RUN_STEPS.items():
        later = F.when(rate == name, F.sequence(F.col("_again"), end, F.expr(step))).otherwise(later)
    later = F.when(F.col("_again") <= end, later)
    runs = F.concat(F.array("_first"), F.coalesce(later, F.array().cast("array<timestamp_ntz>")))
    return again.select("id", F.explode(runs).alias("hour"))


def schedule_load(tasks: DataFrame, seconds: DataFrame, as_of, hours: int = 168) -> DataFrame:
    """Runs and their expected seconds in each of the next ``hours`` hours.

    ``seconds`` has ``id`` and ``median_seconds``; tasks without it count 0 seconds.
    """
    start = F.date_trunc("hour", d.ts(as_of))
    clock = tasks.sparkSession.range(1, hours + 1).select(d.hours_after(start, F.col("id")).alias("hour"))
    load = coming_runs(tasks, as_of, hours).join(seconds.select("id", "median_seconds"), "id", "left").groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_runs"), F.sum(F.coalesce("median_seconds", F.lit(0.0))).alias("seconds"))
    return clock.join(load, "hour", "left").select(
        "hour", F.coalesce("n_runs", F.lit(0)).alias("n_runs"), F.coalesce("seconds", F.lit(0.0)).cast("double").alias("expected_seconds"))


def _first_weekday(start: Column, day_name: str) -> Column:
    """The first configured weekday on or after ``start``."""
    return F.date_add(start, F.pmod(d.weekday_number(d.weekday_used(F.col(day_name))) - F.dayofweek(start), F.lit(7)))


def slot_of(moment: Column, start: str) -> Column:
    """Number of the schedule slot that ``moment`` lies in, from 0; negative before a weekly task's first slot.

    Slots are clock hours, dates, weeks from the task's weekday, or months, by
    the recurrence of the row; they begin at the date ``start``.
    """
    first = F.to_date(F.lit(start))
    rate, day = F.lower("auto_recurrence"), F.to_date(moment)
    return (F.when(rate == "hourly", F.datediff(day, first) * 24 + F.hour(moment)).when(rate == "daily", F.datediff(day, first))
            .when(rate == "weekly", F.floor(F.datediff(day, _first_weekday(first, "auto_recurrence_day")) / 7))
            .when(rate == "monthly", d.month_diff(day, first))).cast("int")


def schedule_adherence(tasks: DataFrame, runs: DataFrame, start: str, end: str) -> DataFrame:
    """``(id, slots, met, share)``: schedule slots of each task from ``start`` to ``end`` (dates, both included), and how many saw a run.

    ``runs`` are ``(task_id, started_at)``. Weeks that do not lie wholly in the
    period are no slots. A busy task's runs shrink to its slots before they are counted.
    """
    last = d.hours_after(F.to_date(F.lit(end)).cast("timestamp_ntz"), 23)
    week_slots = F.floor((F.datediff(F.to_date(F.lit(end)), _first_weekday(F.to_date(F.lit(start)), "auto_recurrence_day")) + 1) / 7).cast("int")
    slots = F.when(F.lower("auto_recurrence") == "weekly", week_slots).otherwise(slot_of(last, start) + 1)
    planned = tasks.where(F.lower("auto_recurrence").isin(*RUN_STEPS)).select("id", "auto_recurrence", "auto_recurrence_day", slots.alias("slots"))
    inside = runs.where(F.to_date("started_at").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    met = (inside.join(planned, inside.task_id == planned.id).select("id", "slots", slot_of(F.col("started_at"), start).alias("slot"))
           .where("slot >= 0 AND slot < slots").select("id", "slot").distinct().groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("met")))
    return planned.join(met, "id", "left").select("id", "slots", F.coalesce("met", F.lit(0)).alias("met"), (F.coalesce("met", F.lit(0)) / F.col("slots")).alias("share"))

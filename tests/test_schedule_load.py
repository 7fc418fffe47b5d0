"""Coming runs and kept schedules, hour by hour and slot by slot in plain Python. Small catalogs are made up for the tests."""

import calendar
import datetime as dt
import itertools
from collections import Counter, defaultdict

import pytest

from cadence.functions.dates import WEEKDAYS
from cadence.operators import schedule as ops
from cadence.plans import schedule
from cadence.plans.common import load_catalog

AS_OF = dt.datetime(2024, 3, 27, 10, 30)
HOUR = dt.timedelta(hours=1)
SCHEMA = ("id long, last_run timestamp_ntz, auto_recurrence string, recurrence_hour int, auto_recurrence_day string, recurrence_day_of_month int")


def due(last, rate, hour, day, dom, now):
    """The due rule, written from its description."""
    rate = None if rate is None else rate.lower()
    hour = hour if hour is not None and 0 <= hour <= 23 else 0
    if last is None:
        return True
    if rate == "hourly":
        return last.replace(minute=0, second=0, microsecond=0) < now.replace(minute=0, second=0, microsecond=0)
    if rate == "daily":
        return last.date() < now.date() and now.hour >= hour
    if rate == "weekly":
        weekday = WEEKDAYS.index(day) if day in WEEKDAYS else 1
        anchor = dt.datetime.combine(now.date(), dt.time()) - dt.timedelta(days=((now.weekday() + 1) % 7 - weekday) % 7)
        return last < anchor and now.hour >= hour
    if rate == "monthly":
        dom = min(max(1 if dom is None else dom, 1), calendar.monthrange(now.year, now.month)[1])
        return (now.year, now.month) > (last.year, last.month) and now.day <= dom
    return False


def plain_runs(rows, hours=168):
    runs = []
    for key, last, *rule in rows:
        for n in range(1, hours + 1):
            now = AS_OF.replace(minute=0) + n * HOUR
            if due(last, *rule, now):
                runs.append((key, now))
                last = now
    return sorted(runs)


def test_coming_runs(spark):
    lasts = [None, dt.datetime(2023, 12, 31, 23, 59), dt.datetime(2024, 2, 29, 5), dt.datetime(2024, 3, 25), dt.datetime(2024, 3, 26, 12), dt.datetime(2024, 3, 27, 10, 5)]
    rates = ["Hourly", "DAILY", "weekly", "monthly", " daily", "Bi-Weekly", None]
    settings = [(0, "Monday", 1), (10, "Wednesday", 31), (23, "thursday", 27), (24, "Thursday", None), (11, None, 0), (None, "Sunday", 28)]
    rows = [(i, last, rate, *rest) for i, (last, rate, rest) in enumerate(itertools.product(lasts, rates, settings))]
    out = ops.coming_runs(spark.createDataFrame(rows, SCHEMA), AS_OF).collect()
    assert sorted(tuple(r) for r in out) == plain_runs(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_schedule_load_forecast(spark, sf_dir, folder):
    data = f"{sf_dir}/../{folder}"
    tasks = [r for r in load_catalog(spark, data).collect() if (r.operational or "").lower() == "operational" and r.data_source is not None]
    runs = plain_runs([(r.id, r.last_run, r.auto_recurrence, r.recurrence_hour, r.auto_recurrence_day, r.recurrence_day_of_month) for r in tasks])
    seconds = defaultdict(list)
    for r in spark.read.parquet(f"{data}/run_metrics.parquet").collect():
        seconds[r.task_id].append((r.data_retrieval_time or 0) + (r.data_storage_time or 0) + (r.file_storage_time or 0))
    middle = lambda xs: (sorted(xs)[(len(xs) - 1) // 2] + sorted(xs)[len(xs) // 2]) / 2 if xs else 0
    medians = {i: middle(xs) for i, xs in seconds.items()}
    counts, load = Counter(at for _, at in runs), Counter()
    for i, at in runs:
        load[at] += medians.get(i, 0)
    out = {r.hour: (r.n_runs, r.expected_seconds) for r in schedule.schedule_load_forecast(spark, data).collect()}
    assert out == {at: (counts[at], pytest.approx(load[at])) for at in (AS_OF.replace(minute=0) + n * HOUR for n in range(1, 169))}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_schedule_adherence(spark, sf_dir, folder):
    data = f"{sf_dir}/../{folder}"
    cat = {r.id: r for r in load_catalog(spark, data).collect()}
    good = defaultdict(list)
    for r in spark.read.parquet(f"{data}/task_runs.parquet").collect():
        t = cat.get(r.task_id)
        source, sink = ((t.data_source or "").lower(), (t.data_storage_type or "").lower()) if t else ("", "")
        output = source in ("sql", "csv", "google sheets") and (r.row_count != 0 or bool(t.no_data_is_error))
        complete = r.input_complete and (r.output_complete or not output) and (r.upload_complete or sink not in ("csv", "excel"))
        if complete and (r.run_type or "").lower() != "testing":
            good[r.task_id].append(r.started_at)
    first, days = dt.date(2024, 1, 1), 91
    want = {}
    for i, t in cat.items():
        rate = (t.auto_recurrence or "").lower()
        if (t.operational or "").lower() != "operational" or rate not in ("hourly", "daily", "weekly", "monthly"):
            continue
        dates = [first + dt.timedelta(days=n) for n in range(days)]
        if rate == "hourly":
            slots = {(day, h) for day in dates for h in range(24)}
            of = lambda at: (at.date(), at.hour)
        elif rate == "daily":
            slots, of = set(dates), lambda at: at.date()
        elif rate == "monthly":
            slots, of = {1, 2, 3}, lambda at: at.month if at.year == 2024 else None
        else:
            weekday = t.auto_recurrence_day if t.auto_recurrence_day in WEEKDAYS else "Monday"
            starts = [day for day in dates[:-6] if day.strftime("%A") == weekday]
            slots = set(starts)
            of = lambda at, starts=starts: next((s for s in starts if s <= at.date() < s + dt.timedelta(days=7)), None)
        met = len({of(at) for at in good[i]} & slots)
        want[i] = (len(slots), met, met / len(slots))
    assert {r.id: tuple(r)[1:] for r in schedule.schedule_adherence(spark, data).collect()} == want

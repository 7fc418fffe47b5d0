import datetime as dt

import pytest

from cadence.functions import dates as d
from cadence.plans import schedule as plans
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("name", ["recurrence_due", "normalize_recurrence", "month_diff",
                                  "last_weekday", "week_dates", "next_run_time", "stale_reports"])
def test_matches_sql(spark, sf_dir, duck_sf, name):
    df = getattr(plans, name)(spark, sf_dir)
    assert_same_rows(df, duck_sf, getattr(plans, name.upper() + "_SQL"))


AS_OF = "2024-01-24 10:30:00"
# rate, last_run, hour, day, day_of_month, expected due
GOLDEN = [
    ("Bi-Weekly", None, None, None, None, True),
    ("Bi-Weekly", "2023-01-01 00:00:00", None, None, None, False),
    ("Hourly", "2024-01-24 09:59:59", 23, None, None, True),
    ("Hourly", "2024-01-24 10:00:00", None, None, None, False),
    ("Daily", "2024-01-23 23:59:00", 10, None, None, True),
    ("Daily", "2024-01-01 00:00:00", 11, None, None, False),
    ("Daily", "2024-01-23 23:59:00", 24, None, None, True),
    ("Weekly", "2024-01-21 23:59:00", 0, "Monday", None, True),
    ("Weekly", "2024-01-22 00:00:00", 0, "Monday", None, False),
    ("Weekly", "2024-01-15 00:00:00", 11, "Monday", None, False),
    ("Weekly", "2024-01-20 00:00:00", 0, "Friday", None, False),
    ("Weekly", "2024-01-20 00:00:00", 0, "friday", None, True),
    ("Monthly", "2023-12-31 00:00:00", 23, None, 24, True),
    ("Monthly", "2023-12-31 00:00:00", 0, None, 23, False),
    ("Monthly", "2024-01-01 00:00:00", 0, None, 31, False),
    (None, "2024-01-01 00:00:00", 0, None, 31, False),
    (" Daily", "2024-01-01 00:00:00", 0, None, None, False),
]


def test_due_golden_cases(spark):
    rows = [(i, g[0], dt.datetime.fromisoformat(g[1]) if g[1] else None, g[2], g[3], g[4])
            for i, g in enumerate(GOLDEN)]
    df = spark.createDataFrame(rows, "i int, rate string, last_run timestamp_ntz, hour int, "
                                     "day string, dom int")
    out = df.select("i", d.recurrence_due("last_run", "rate", "hour", "day", "dom", AS_OF).alias("due"))
    got = {r["i"]: r["due"] for r in out.collect()}
    assert got == {i: g[5] for i, g in enumerate(GOLDEN)}


def test_last_weekday_examples(spark):
    df = spark.createDataFrame([("Friday",), ("Wednesday",), ("friday",), (None,)], "day string")
    out = df.select(d.last_weekday(d.ts("2024-03-27 10:30:00"), "day").alias("a")).collect()
    assert [r["a"] for r in out] == [dt.date(2024, 3, 22), dt.date(2024, 3, 27),
                                     dt.date(2024, 3, 25), dt.date(2024, 3, 25)]


def test_month_diff_ignores_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 1), dt.datetime(2024, 1, 31, 23, 59))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(d.month_diff("a", "b")).collect()[0][0] == 1

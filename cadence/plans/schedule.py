"""Recurrence jobs: when each report is due, and which have gone stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import schedule as ops
from cadence.operators.history import is_real_failure, median_seconds
from cadence.operators.runs import run_outcome
from cadence.plans.common import CATALOG_SQL, DEFAULT_AS_OF, load_catalog, table


def normalize_recurrence(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleaned recurrence settings of every catalog row."""
    return ops.normalize_recurrence(table(spark, data_dir, "report_tasks"), as_of)


def recurrence_due(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Due flag of every catalog row at ``as_of``."""
    return ops.recurrence_due(table(spark, data_dir, "report_tasks"), as_of)


def month_diff(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Months between each row's last run and ``as_of``."""
    return ops.month_diff(table(spark, data_dir, "report_tasks"), as_of)


def last_weekday(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly anchor date of every catalog row at ``as_of``."""
    return ops.last_weekday(table(spark, data_dir, "report_tasks"), as_of)


def week_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sunday-to-Saturday week of every day on which errors were logged."""
    days = table(spark, data_dir, "task_errors").select(
        F.to_date("error_timestamp").alias("day")).distinct()
    return ops.week_dates(days)


def next_run_time(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Earliest whole hour after ``as_of`` at which each task becomes due."""
    return ops.next_run_time(load_catalog(spark, data_dir), as_of)


def stale_reports(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Operational tasks not refreshed for more than two intervals."""
    return ops.stale_reports(load_catalog(spark, data_dir), as_of)


def _operational(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_catalog(spark, data_dir).where(F.lower("operational") == "operational")


def schedule_load_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Expected runs and run time of each hour of the coming week."""
    tasks = _operational(spark, data_dir).where(F.col("data_source").isNotNull())
    medians = median_seconds(table(spark, data_dir, "run_metrics")).withColumnRenamed("task_id", "id")
    return ops.schedule_load(tasks, medians, as_of)


def schedule_adherence(spark: SparkSession, data_dir: str, start: str = "2024-01-01", end: str = "2024-03-31") -> DataFrame:
    """Share of each operational task's schedule slots from ``start`` to ``end`` that saw a complete run."""
    runs = run_outcome(table(spark, data_dir, "task_runs"), load_catalog(spark, data_dir))
    good = runs.where(F.col("complete") & is_real_failure(F.col("run_type"))).select("task_id", "started_at")
    return ops.schedule_adherence(_operational(spark, data_dir), good, start, end)


# The due rule in SQL at a given clock expression ``{t}`` over a row alias.
def _due_sql(t: str, last_run: str = "last_run") -> str:
    hour = "CASE WHEN recurrence_hour BETWEEN 0 AND 23 THEN recurrence_hour ELSE 0 END"
    wd = ("CASE auto_recurrence_day WHEN 'Sunday' THEN 0 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3 "
          "WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 ELSE 1 END")
    anchor = f"(CAST({t} AS DATE) - CAST(((dayofweek(CAST({t} AS DATE)) - ({wd})) + 7) % 7 AS INTEGER))"
    dom = (f"least(greatest(coalesce(recurrence_day_of_month, 1), 1), "
           f"day(last_day(CAST({t} AS DATE))))")
    months = f"((year({t}) - year({last_run})) * 12 + month({t}) - month({last_run}))"
    return f"""CASE WHEN {last_run} IS NULL THEN TRUE
      WHEN auto_recurrence IS NULL THEN FALSE
      WHEN lower(auto_recurrence) = 'hourly' THEN date_trunc('hour', {last_run}) < date_trunc('hour', {t})
      WHEN lower(auto_recurrence) = 'daily' THEN
        (CAST({t} AS DATE) - CAST({last_run} AS DATE)) >= 1 AND {hour} <= hour({t})
      WHEN lower(auto_recurrence) = 'weekly' THEN
        {last_run} < CAST({anchor} AS TIMESTAMP) AND {hour} <= hour({t})
      WHEN lower(auto_recurrence) = 'monthly' THEN {months} >= 1 AND day({t}) <= {dom}
      ELSE FALSE END"""


AS_OF_SQL = "TIMESTAMP '2024-03-27 10:30:00'"

RECURRENCE_DUE_SQL = f"SELECT extract_row, id, {_due_sql(AS_OF_SQL)} AS due FROM report_tasks"

NORMALIZE_RECURRENCE_SQL = """
SELECT extract_row, id, auto_recurrence AS rate,
  CAST(CASE WHEN recurrence_hour BETWEEN 0 AND 23 THEN recurrence_hour ELSE 0 END AS INTEGER) AS hour,
  CASE WHEN auto_recurrence_day IN ('Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday')
    THEN auto_recurrence_day ELSE 'Monday' END AS weekday,
  CAST(least(greatest(coalesce(recurrence_day_of_month, 1), 1), 31) AS INTEGER) AS day_of_month
FROM report_tasks
"""

MONTH_DIFF_SQL = """
SELECT extract_row, id,
  CAST((2024 - year(last_run)) * 12 + 3 - month(last_run) AS INTEGER) AS months
FROM report_tasks
"""

LAST_WEEKDAY_SQL = """
SELECT extract_row, id, w AS weekday_used,
  CAST(DATE '2024-03-27' - CAST((dayofweek(DATE '2024-03-27') - wn + 7) % 7 AS INTEGER) AS DATE) AS anchor
FROM (SELECT *,
  CASE WHEN auto_recurrence_day IN ('Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday')
    THEN auto_recurrence_day ELSE 'Monday' END AS w,
  CASE auto_recurrence_day WHEN 'Sunday' THEN 0 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3
    WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 ELSE 1 END AS wn
  FROM report_tasks)
"""

WEEK_DATES_SQL = """
SELECT day, CAST(p AS INTEGER) AS position, ws AS week_start, CAST(ws + CAST(p - 1 AS INTEGER) AS DATE) AS week_date
FROM (SELECT day, CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS ws
      FROM (SELECT DISTINCT CAST(error_timestamp AS DATE) AS day FROM task_errors)) d,
     range(1, 8) r(p)
"""

# Brute force: test every candidate hour in the horizon.
NEXT_RUN_TIME_SQL = f"""
WITH c AS ({CATALOG_SQL}),
cand AS (
  SELECT c.*, TIMESTAMP '2024-03-27 10:00:00' + k * INTERVAL 1 HOUR AS t
  FROM c, range(1, 1489) r(k))
SELECT c.id, ({_due_sql(AS_OF_SQL)}) AS already_due,
  CASE WHEN ({_due_sql(AS_OF_SQL)}) THEN {AS_OF_SQL} ELSE n.next_due END AS next_due
FROM c LEFT JOIN (
  SELECT id, min(t) AS next_due FROM cand WHERE {_due_sql('t')} GROUP BY id) n ON c.id = n.id
"""

STALE_REPORTS_SQL = f"""
SELECT id, owner, auto_recurrence AS rate, last_run,
  CAST(floor((epoch({AS_OF_SQL}) - epoch(last_run)) / 3600) AS BIGINT) AS age_hours
FROM (SELECT *, CASE lower(trim(auto_recurrence)) WHEN 'hourly' THEN 1 WHEN 'daily' THEN 24
    WHEN 'weekly' THEN 168 WHEN 'bi-weekly' THEN 336 WHEN 'monthly' THEN 744 END AS iv
  FROM ({CATALOG_SQL}) c WHERE lower(operational) = 'operational') s
WHERE iv IS NOT NULL AND (last_run IS NULL OR epoch({AS_OF_SQL}) - epoch(last_run) > iv * 3600 * 2)
"""

"""Log analytics jobs: durations, budgets, error digests, failure rules,
outcomes, alerts and the operations summaries built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import dates as d
from cadence.operators import history as ops
from cadence.operators import runs as run_ops
from cadence.operators import shifts
from cadence.operators.savings import hours_saved as hours_saved_op
from cadence.plans.common import CATALOG_SQL, DEFAULT_AS_OF, DEFAULT_DAY_END, load_catalog, table


def _errors(spark, data_dir):
    return table(spark, data_dir, "task_errors")


def _metrics(spark, data_dir):
    return table(spark, data_dir, "run_metrics")


def run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total seconds of every recorded run, stage times summed."""
    return ops.run_totals(_metrics(spark, data_dir)).select(
        "task_id", "recorded_at", "data_retrieval_time", "data_storage_time", "file_storage_time",
        "total_seconds")


def runtime_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Script time budget of every catalog task."""
    return ops.runtime_budget(table(spark, data_dir, "report_tasks"), _metrics(spark, data_dir))


def latest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest errors of every task."""
    return ops.latest_errors(ops.distinct_errors(_errors(spark, data_dir), "task_id", "error_timestamp", "last_action", "run_type")).select(
        "task_id", "rank", "seq", "error_timestamp", "last_action", "run_type")


def error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert-mail digest of each task's five newest errors."""
    return ops.error_digest(ops.distinct_errors(_errors(spark, data_dir), "task_id", "error_timestamp",
                                                "last_action", "error"))


def recent_errors(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Errors of the last hour before ``as_of``."""
    return ops.recent_errors(_errors(spark, data_dir), as_of)


def failure_status(spark: SparkSession, data_dir: str, as_of=DEFAULT_DAY_END) -> DataFrame:
    """Paused or Disabled status for each task that has just failed."""
    return ops.failure_status(load_catalog(spark, data_dir), _errors(spark, data_dir), as_of)


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error signatures with their counts and time span."""
    return ops.error_signatures(_errors(spark, data_dir))


def top_error_signatures_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent error signatures of each day."""
    return ops.top_signatures_daily(_errors(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive failure days per task."""
    return ops.failure_streaks(_errors(spark, data_dir))


def time_to_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each real failure to the task's next success."""
    return ops.time_to_recover(_errors(spark, data_dir), table(spark, data_dir, "task_updates"))


def runtime_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs longer than three times their task's median."""
    return ops.runtime_anomalies(_metrics(spark, data_dir))


def budget_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks whose runs exceeded their time budget, with the worst overrun."""
    return ops.budget_breaches(table(spark, data_dir, "report_tasks"), _metrics(spark, data_dir))


def _outcomes(spark, data_dir):
    return run_ops.run_outcome(table(spark, data_dir, "task_runs"), load_catalog(spark, data_dir))


def run_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each run attempt completed."""
    return _outcomes(spark, data_dir).select("run_id", "task_id", "output_required", "upload_required",
                                             "complete")


def empty_result_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, skip, notify or error for each successful input."""
    return run_ops.empty_result_policy(table(spark, data_dir, "task_runs"), load_catalog(spark, data_dir))


def failure_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomplete share of run attempts by source and sink kind."""
    return run_ops.failure_rate_by_source(_outcomes(spark, data_dir))


def daily_ops_summary(spark: SparkSession, data_dir: str, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """Runs, incomplete runs, errors and failing tasks per day.

    Without ``start`` and ``end`` the report covers the calendar quarters
    spanned by the runs and errors.
    """
    runs = table(spark, data_dir, "task_runs")
    errors = _errors(spark, data_dir)
    if start is None or end is None:
        span = (runs.select(F.to_date("started_at").alias("d"))
                .unionByName(errors.select(F.to_date("error_timestamp").alias("d")))
                .agg(F.trunc(F.min("d"), "quarter").alias("lo"),
                     F.date_sub(F.add_months(F.trunc(F.max("d"), "quarter"), 3), 1).alias("hi"))
                .first())
        start = start or str(span["lo"])
        end = end or str(span["hi"])
    return run_ops.daily_ops_summary(_outcomes(spark, data_dir), errors, start, end)


def _alerts(spark, data_dir, day, day_end):
    return run_ops.alert_rows(load_catalog(spark, data_dir), _errors(spark, data_dir),
                              table(spark, data_dir, "task_runs"), day, day_end)


def alert_rows(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY_END[:10],
               day_end=DEFAULT_DAY_END) -> DataFrame:
    """The day's owner alerts as rows."""
    return _alerts(spark, data_dir, day, day_end)


def owner_alert_digest(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY_END[:10],
                       day_end=DEFAULT_DAY_END) -> DataFrame:
    """Alert counts per recipient for the day."""
    return run_ops.owner_alert_digest(_alerts(spark, data_dir, day, day_end))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each task's status."""
    return run_ops.status_history(table(spark, data_dir, "task_updates"))


def task_health_scorecard(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          days: int = 7) -> DataFrame:
    """One health line per catalog task."""
    from cadence.operators.schedule import due_flag
    cat = load_catalog(spark, data_dir)
    now = d.ts(as_of)
    since = now - F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(days))
    errors = ops.distinct_errors(_errors(spark, data_dir).where(F.col("error_timestamp") <= now),
                                 "task_id", "error_timestamp")
    err = errors.groupBy("task_id").agg(
        F.count_if(F.col("error_timestamp") >= since).alias("errors_7d"),
        F.max("error_timestamp").alias("last_error"))
    outcomes = _outcomes(spark, data_dir).where(F.col("started_at").between(since, now))
    runs = outcomes.groupBy("task_id").agg(F.count(F.lit(1)).alias("runs_7d"),
                                           F.count_if(~F.col("complete")).alias("incomplete_7d"))
    budget = ops.runtime_budget(cat, _metrics(spark, data_dir))
    t = (cat.select("id", F.col("operational").alias("status"), due_flag(as_of).alias("due"))
         .join(err.withColumnRenamed("task_id", "id"), "id", "left")
         .join(runs.withColumnRenamed("task_id", "id"), "id", "left")
         .join(budget.select("id", "budget"), "id", "left"))
    return t.select("id", "status", "due",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("errors_7d", "runs_7d", "incomplete_7d")],
                    "budget", "last_error")


def runtime_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since which day each task has been running slower or faster than before."""
    runs = ops.run_totals(_metrics(spark, data_dir).distinct())
    return shifts.runtime_shifts(runs.select("task_id", F.to_date("recorded_at").alias("date"), F.col("total_seconds").alias("seconds")))


def savings_vs_runtime(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Weekly hours saved per department against hours spent running last week."""
    cat = load_catalog(spark, data_dir)
    now = d.ts(as_of)
    since = now - F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(days))
    saved = hours_saved_op(cat).groupBy("department").agg(F.sum("weekly_hours").cast("double").alias("saved_hours"))
    runs = ops.run_totals(_metrics(spark, data_dir).distinct()) \
        .where((F.col("recorded_at") >= since) & (F.col("recorded_at") < now))
    spent = (runs.join(cat.select(F.col("id").alias("task_id"), "department"), "task_id")
             .groupBy("department").agg(F.sum(F.col("total_seconds") / 3600.0).alias("spent_hours")))
    out = saved.join(spent, "department", "full").where(F.col("department").isNotNull())
    s, p = F.coalesce("saved_hours", F.lit(0.0)), F.coalesce("spent_hours", F.lit(0.0))
    return out.select("department", s.alias("saved_hours"), p.alias("spent_hours"), (s - p).alias("net_hours"))


# ---------------------------------------------------------------- reference SQL

_TOTAL = "(coalesce(data_retrieval_time, 0) + coalesce(data_storage_time, 0) + coalesce(file_storage_time, 0))"
_DERR = "(SELECT DISTINCT ON (seq) * FROM task_errors)"
_RANKED = f"""(SELECT *, CAST(row_number() OVER (PARTITION BY task_id
    ORDER BY error_timestamp DESC, seq DESC) AS INTEGER) AS rank FROM {_DERR})"""

RUN_DURATION_SQL = f"""
SELECT task_id, recorded_at, data_retrieval_time, data_storage_time, file_storage_time,
  CAST({_TOTAL} AS BIGINT) AS total_seconds FROM run_metrics
"""

RUNTIME_SHIFTS_SQL = f"""
WITH r AS (SELECT task_id, CAST(recorded_at AS DATE) AS date, CAST({_TOTAL} AS BIGINT) AS seconds FROM (SELECT DISTINCT * FROM run_metrics)),
d AS (SELECT DISTINCT task_id, date FROM r),
pairs AS (
  SELECT d.task_id, d.date, CAST(sum(sign(b.seconds - a.seconds)) AS BIGINT) AS u
  FROM d JOIN r a ON a.task_id = d.task_id AND a.date < d.date JOIN r b ON b.task_id = d.task_id AND b.date >= d.date
  GROUP BY d.task_id, d.date),
best AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY abs(u) DESC, date) = 1),
sides AS (
  SELECT r.task_id, best.date AS shift_date, best.u, count(*) FILTER (r.date < best.date) AS n_before, count(*) FILTER (r.date >= best.date) AS n_after,
    CAST(median(seconds) FILTER (r.date < best.date) AS DOUBLE) AS median_before, CAST(median(seconds) FILTER (r.date >= best.date) AS DOUBLE) AS median_after
  FROM r JOIN best ON r.task_id = best.task_id GROUP BY ALL)
SELECT *, least(1, 2 * exp(-6 * CAST(u AS DOUBLE) ** 2 / (CAST(n_before + n_after AS DOUBLE) ** 3 + CAST(n_before + n_after AS DOUBLE) ** 2))) AS p_value FROM sides
"""

RUNTIME_BUDGET_SQL = f"""
SELECT t.id, m.med AS median_seconds,
  CAST(CASE WHEN m.med IS NULL THEN 1200 ELSE greatest(1200, 2 * floor(m.med)) END AS BIGINT) AS budget
FROM (SELECT DISTINCT id FROM report_tasks) t
LEFT JOIN (SELECT task_id, CAST(median({_TOTAL}) AS DOUBLE) AS med FROM run_metrics GROUP BY task_id) m
  ON t.id = m.task_id
"""

LATEST_ERRORS_SQL = f"""
SELECT task_id, rank, seq, error_timestamp, last_action, coalesce(run_type, '') AS run_type
FROM {_RANKED} WHERE rank <= 10
"""

ERROR_DIGEST_SQL = f"""
SELECT task_id, CAST(count(*) AS INTEGER) AS n_errors,
  string_agg('Action: ' || last_action || chr(10) || 'Error: ' || error || chr(10) || 'Timestamp: '
    || strftime(error_timestamp, '%Y-%m-%d %H:%M:%S') || chr(10) || chr(10), '' ORDER BY rank) AS digest
FROM {_RANKED} WHERE rank <= 5 GROUP BY task_id
"""

RECENT_ERRORS_SQL = f"""
SELECT seq, task_id, last_action, error, error_timestamp FROM {_DERR}
WHERE error_timestamp BETWEEN TIMESTAMP '2024-03-27 09:30:00' AND TIMESTAMP '2024-03-27 10:30:00'
"""

_FAILURE_STATUS = f"""
WITH c AS ({CATALOG_SQL}),
e AS (SELECT * FROM {_DERR} WHERE error_timestamp <= TIMESTAMP '2024-03-27 23:59:59'),
r AS (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY error_timestamp DESC, seq DESC) AS rk FROM e),
k AS (SELECT task_id, count(*) AS kept,
        count(*) FILTER (WHERE CAST(error_timestamp AS DATE) = DATE '2024-03-27') AS n_today
      FROM r WHERE rk <= 10 AND (run_type IS NULL OR lower(run_type) <> 'testing') GROUP BY task_id),
n AS (SELECT task_id, max(error_timestamp) AS newest FROM e GROUP BY task_id)
SELECT c.id, c.operational AS old_status, CAST(coalesce(k.n_today, 0) AS INTEGER) AS n_today,
  CASE WHEN coalesce(k.kept, 0) = 0 THEN c.operational
    WHEN coalesce(k.n_today, 0) >= 5 AND lower(c.operational) IN ('operational', 'paused') THEN 'Disabled'
    WHEN lower(c.operational) = 'disabled' THEN 'Disabled' ELSE 'Paused' END AS new_status
FROM c JOIN n ON c.id = n.task_id LEFT JOIN k ON c.id = k.task_id
WHERE (c.operational IS NULL OR lower(c.operational) <> 'cycle')
  AND (c.last_run IS NULL OR n.newest > c.last_run)
"""
FAILURE_STATUS_SQL = _FAILURE_STATUS

_SIG = f"""(SELECT *, regexp_replace(regexp_replace(split_part(error, chr(10), 1), '[0-9]+', '#', 'g'),
    '\\s+$', '') AS signature FROM {_DERR})"""

ERROR_SIGNATURES_SQL = f"""
SELECT signature, count(*) AS n_errors, count(DISTINCT task_id) AS n_tasks,
  min(error_timestamp) AS first_seen, max(error_timestamp) AS last_seen FROM {_SIG} GROUP BY signature
"""

TOP_ERROR_SIGNATURES_DAILY_SQL = f"""
SELECT day, rank, signature, n_errors FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY n_errors DESC, signature) AS INTEGER) AS rank
  FROM (SELECT CAST(error_timestamp AS DATE) AS day, signature, count(*) AS n_errors
        FROM {_SIG} GROUP BY 1, 2)) WHERE rank <= 3
"""

_REAL = f"(SELECT * FROM {_DERR} WHERE run_type IS NULL OR lower(run_type) <> 'testing')"

FAILURE_STREAKS_SQL = f"""
WITH dd AS (SELECT DISTINCT task_id, CAST(error_timestamp AS DATE) AS day FROM {_REAL}),
g AS (SELECT task_id, day, day - CAST(row_number() OVER (PARTITION BY task_id ORDER BY day) AS INTEGER) AS grp FROM dd),
s AS (SELECT task_id, count(*) AS len, min(day) AS start FROM g GROUP BY task_id, grp)
SELECT task_id, CAST(arg_min(len, struct_pack(a := -len, b := start)) AS INTEGER) AS streak_days,
  arg_min(start, struct_pack(a := -len, b := start)) AS streak_start, CAST(sum(len) AS INTEGER) AS n_failure_days
FROM s GROUP BY task_id
"""

TIME_TO_RECOVER_SQL = f"""
SELECT e.seq, e.task_id, e.error_timestamp, r.at AS recovered_at,
  CAST(epoch(r.at) - epoch(e.error_timestamp) AS BIGINT) AS seconds
FROM {_REAL} e LEFT JOIN LATERAL (
  SELECT min(u.updated_at) AS at FROM (SELECT DISTINCT ON (update_id) * FROM task_updates) u
  WHERE u.task_id = e.task_id AND lower(u.action) = 'success' AND u.updated_at > e.error_timestamp) r ON TRUE
"""

RUNTIME_ANOMALIES_SQL = f"""
WITH r AS (SELECT task_id, recorded_at, CAST({_TOTAL} AS BIGINT) AS total_seconds FROM (SELECT DISTINCT * FROM run_metrics)),
m AS (SELECT task_id, CAST(median(total_seconds) AS DOUBLE) AS med FROM r GROUP BY task_id)
SELECT r.task_id, r.recorded_at, r.total_seconds, m.med AS median_seconds,
  CAST(r.total_seconds / m.med AS DOUBLE) AS ratio
FROM r JOIN m ON r.task_id = m.task_id WHERE m.med > 0 AND r.total_seconds > 3 * m.med
"""

BUDGET_BREACHES_SQL = f"""
WITH b AS ({RUNTIME_BUDGET_SQL}),
r AS (SELECT task_id, CAST({_TOTAL} AS BIGINT) AS total_seconds FROM (SELECT DISTINCT * FROM run_metrics))
SELECT r.task_id, b.budget, count(*) AS n_breaches, max(r.total_seconds) AS worst_seconds
FROM r JOIN b ON r.task_id = b.id WHERE r.total_seconds > b.budget GROUP BY r.task_id, b.budget
"""

_OUTCOME = f"""
  SELECT r.*, lower(c.data_source) AS source, lower(c.data_storage_type) AS sink,
    coalesce(lower(c.data_source) IN ('sql', 'csv', 'google sheets'), FALSE)
      AND (coalesce(r.row_count <> 0, TRUE) OR coalesce(c.no_data_is_error, FALSE)) AS output_required,
    coalesce(lower(c.data_storage_type) IN ('csv', 'excel'), FALSE) AS upload_required
  FROM task_runs r LEFT JOIN ({CATALOG_SQL}) c ON r.task_id = c.id
"""
_OUTCOME_FULL = f"""(SELECT *, coalesce(input_complete, FALSE)
    AND (NOT output_required OR coalesce(output_complete, FALSE))
    AND (NOT upload_required OR coalesce(upload_complete, FALSE)) AS complete FROM ({_OUTCOME}))"""

RUN_OUTCOME_SQL = f"SELECT run_id, task_id, output_required, upload_required, complete FROM {_OUTCOME_FULL}"

FAILURE_RATE_BY_SOURCE_SQL = f"""
SELECT source, sink, count(*) AS runs, count(*) FILTER (WHERE NOT complete) AS incomplete,
  CAST(count(*) FILTER (WHERE NOT complete) AS DOUBLE) / count(*) AS rate FROM {_OUTCOME_FULL} GROUP BY 1, 2
"""

EMPTY_RESULT_POLICY_SQL = f"""
SELECT run_id, task_id, action,
  CASE WHEN action = 'write' THEN TRUE WHEN action = 'notify' THEN coalesce(sink IN ('google sheets', 'excel'), FALSE)
    ELSE FALSE END AS write
FROM (SELECT r.run_id, r.task_id, lower(c.data_storage_type) AS sink,
  CASE WHEN r.row_count > 0 THEN 'write' WHEN coalesce(c.no_data_is_error, FALSE) THEN 'error'
    WHEN coalesce(c.no_data_notification, FALSE) THEN 'notify' ELSE 'skip' END AS action
  FROM task_runs r JOIN ({CATALOG_SQL}) c ON r.task_id = c.id
  WHERE r.input_complete AND lower(c.data_source) IN ('sql', 'csv', 'google sheets'))
"""

DAILY_OPS_SUMMARY_SQL = f"""
SELECT CAST(d.day AS DATE) AS day, coalesce(r.runs, 0) AS runs, coalesce(r.incomplete, 0) AS incomplete,
  coalesce(e.errors, 0) AS errors, coalesce(e.failing_tasks, 0) AS failing_tasks
FROM (SELECT unnest(range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY)) AS day) d
LEFT JOIN (SELECT CAST(started_at AS DATE) AS day, count(*) AS runs,
             count(*) FILTER (WHERE NOT complete) AS incomplete FROM {_OUTCOME_FULL} GROUP BY 1) r
  ON CAST(d.day AS DATE) = r.day
LEFT JOIN (SELECT CAST(error_timestamp AS DATE) AS day, count(*) AS errors,
             count(DISTINCT task_id) AS failing_tasks FROM {_DERR} GROUP BY 1) e ON CAST(d.day AS DATE) = e.day
"""

ALERT_ROWS_SQL = f"""
WITH c AS ({CATALOG_SQL}),
a AS (
  SELECT 'error' AS kind, task_id, seq AS source_id, 'Automated Task Error' AS suffix FROM {_DERR}
  WHERE CAST(error_timestamp AS DATE) = DATE '2024-03-27' AND (run_type IS NULL OR run_type <> 'Testing')
  UNION ALL
  SELECT 'no_data', r.task_id, r.run_id, 'No Data Returned From Query' FROM task_runs r JOIN c ON r.task_id = c.id
  WHERE CAST(r.started_at AS DATE) = DATE '2024-03-27' AND r.row_count = 0 AND r.run_type <> 'Testing'
    AND coalesce(c.no_data_notification, FALSE) AND NOT coalesce(c.no_data_is_error, FALSE)
  UNION ALL
  SELECT 'disabled', id, CAST(NULL AS BIGINT), 'Task Disabled' FROM ({_FAILURE_STATUS}) f
  WHERE new_status = 'Disabled' AND (old_status IS NULL OR lower(old_status) <> 'disabled'))
SELECT a.kind, a.task_id, a.source_id, c.owner_email AS recipient,
  'Task ' || CAST(a.task_id AS VARCHAR) || ' - ' || c.name || ' - ' || a.suffix AS subject
FROM a JOIN c ON a.task_id = c.id
"""

OWNER_ALERT_DIGEST_SQL = f"""
SELECT recipient, count(*) FILTER (WHERE kind = 'error') AS n_error,
  count(*) FILTER (WHERE kind = 'no_data') AS n_no_data, count(*) FILTER (WHERE kind = 'disabled') AS n_disabled,
  count(DISTINCT task_id) AS n_tasks FROM ({ALERT_ROWS_SQL}) GROUP BY recipient
"""

STATUS_HISTORY_SQL = """
WITH u AS (SELECT *, CASE lower(action) WHEN 'success' THEN 'Operational' WHEN 'resume' THEN 'Operational'
    WHEN 'pause' THEN 'Paused' WHEN 'disable' THEN 'Disabled' END AS status
  FROM (SELECT DISTINCT ON (update_id) * FROM task_updates)),
s AS (SELECT *, lag(status) OVER (PARTITION BY task_id ORDER BY updated_at, update_id) AS prev
      FROM u WHERE status IS NOT NULL)
SELECT task_id, updated_at AS valid_from, status,
  lead(updated_at) OVER (PARTITION BY task_id ORDER BY updated_at, update_id) AS valid_to
FROM s WHERE prev IS NULL OR prev <> status
"""

TASK_HEALTH_SCORECARD_SQL = f"""
WITH c AS ({CATALOG_SQL}),
e AS (SELECT task_id, count(*) FILTER (WHERE error_timestamp >= TIMESTAMP '2024-03-20 10:30:00') AS errors_7d,
        max(error_timestamp) AS last_error
      FROM {_DERR} WHERE error_timestamp <= TIMESTAMP '2024-03-27 10:30:00' GROUP BY task_id),
r AS (SELECT task_id, count(*) AS runs_7d, count(*) FILTER (WHERE NOT complete) AS incomplete_7d
      FROM {_OUTCOME_FULL} WHERE started_at BETWEEN TIMESTAMP '2024-03-20 10:30:00' AND TIMESTAMP '2024-03-27 10:30:00'
      GROUP BY task_id),
b AS ({RUNTIME_BUDGET_SQL}),
d AS (SELECT id, due FROM (__DUE__))
SELECT c.id, c.operational AS status, d.due, coalesce(e.errors_7d, 0) AS errors_7d,
  coalesce(r.runs_7d, 0) AS runs_7d, coalesce(r.incomplete_7d, 0) AS incomplete_7d, b.budget, e.last_error
FROM c JOIN d ON c.id = d.id AND TRUE LEFT JOIN e ON c.id = e.task_id LEFT JOIN r ON c.id = r.task_id
LEFT JOIN b ON c.id = b.id
"""


def _health_sql() -> str:
    from cadence.plans.schedule import AS_OF_SQL, _due_sql
    due = f"SELECT id, {_due_sql(AS_OF_SQL)} AS due FROM ({CATALOG_SQL}) x"
    return TASK_HEALTH_SCORECARD_SQL.replace("__DUE__", due)


TASK_HEALTH_SCORECARD_SQL = _health_sql()

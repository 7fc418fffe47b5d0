"""Analytics over the error log and the run metrics.

The error log is append-only and dirty: exact repeats share a ``seq`` and
are counted once, and some rows arrive late. One task may hold a large share
of all rows, so per-task work is either an aggregate (combined map-side) or a
window that Spark limits per partition before the shuffle (top-k), never a
collect of a task's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import dates as d
from cadence.functions.text import error_signature

#: Errors kept per task when deciding to pause or disable it.
RECENT_ERROR_LIMIT = 10
#: Errors in an alert digest.
DIGEST_LIMIT = 5
#: Non-test failures in one day that disable a task.
DISABLE_LIMIT = 5
#: Shortest script time budget, in seconds.
MIN_BUDGET_SECONDS = 1200


def distinct_errors(errors: DataFrame, *columns) -> DataFrame:
    """The error log with exact repeats (same ``seq``) counted once.

    Repeats are exact copies, so a plain ``distinct`` of ``seq`` and the
    ``columns`` a job needs (all columns when none are named) removes them.
    Projecting first keeps long error texts out of the shuffle, and a
    distinct is a hash aggregate combined map-side, where de-duplicating on
    ``seq`` alone would sort every row on both sides of the shuffle.
    """
    if columns:
        errors = errors.select("seq", *[c for c in columns if c != "seq"])
    return errors.distinct()


def distinct_updates(updates: DataFrame) -> DataFrame:
    """State changes with exact repeats (same ``update_id``) counted once."""
    return updates.select("update_id", "task_id", "action", "updated_at").distinct()


def is_real_failure(run_type: Column) -> Column:
    """True unless the run type reads 'testing' in any case (NULL counts)."""
    return F.coalesce(F.lower(run_type) != "testing", F.lit(True))


def run_totals(metrics: DataFrame) -> DataFrame:
    """Adds ``total_seconds``: the three stage times summed, NULL as 0."""
    total = (F.coalesce("data_retrieval_time", F.lit(0)) + F.coalesce("data_storage_time", F.lit(0))
             + F.coalesce("file_storage_time", F.lit(0)))
    return metrics.withColumn("total_seconds", total.cast("bigint"))


def median_seconds(metrics: DataFrame) -> DataFrame:
    """``(task_id, median_seconds)`` over the given rows, interpolated.

    Spark's exact median keeps one counter per distinct value, so a task
    with millions of runs of a few thousand distinct durations stays small.
    """
    return run_totals(metrics).groupBy("task_id").agg(
        F.median("total_seconds").cast("double").alias("median_seconds"))


def budget_of(median: Column) -> Column:
    """Script time budget: twice the truncated median, at least 1200 s."""
    return F.coalesce(F.greatest(F.lit(MIN_BUDGET_SECONDS), 2 * F.floor(median)),
                      F.lit(MIN_BUDGET_SECONDS)).cast("bigint")


def runtime_budget(task_ids: DataFrame, metrics: DataFrame) -> DataFrame:
    """``(id, median_seconds, budget)`` per task id, over runs as stored."""
    med = median_seconds(metrics).withColumnRenamed("task_id", "id")
    return (task_ids.select("id").distinct().join(med, "id", "left")
            .select("id", "median_seconds", budget_of(F.col("median_seconds")).alias("budget")))


def newest_first() -> Window:
    return Window.partitionBy("task_id").orderBy(F.col("error_timestamp").desc(), F.col("seq").desc())


def latest_errors(errors: DataFrame, k: int = RECENT_ERROR_LIMIT) -> DataFrame:
    """The ``k`` newest errors of every task, rank 1 newest; NULL run type
    becomes ''. Expects repeats already removed."""
    ranked = errors.withColumn("rank", F.row_number().over(newest_first()))
    out = ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))
    if "run_type" in out.columns:
        out = out.withColumn("run_type", F.coalesce("run_type", F.lit("")))
    return out


def error_digest(errors: DataFrame, k: int = DIGEST_LIMIT) -> DataFrame:
    """Readable digest of each task's ``k`` newest errors, in rank order."""
    entry = F.concat(F.lit("Action: "), F.col("last_action"), F.lit("\nError: "), F.col("error"),
                     F.lit("\nTimestamp: "), F.date_format("error_timestamp", "yyyy-MM-dd HH:mm:ss"),
                     F.lit("\n\n"))
    top = latest_errors(errors, k).select("task_id", F.struct("rank", entry.alias("text")).alias("e"))
    return top.groupBy("task_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_errors"),
        F.array_join(F.transform(F.array_sort(F.collect_list("e")), lambda x: x["text"]), "").alias("digest"))


def recent_errors(errors: DataFrame, as_of, window_hours: int = 1) -> DataFrame:
    """Errors stamped within ``window_hours`` before ``as_of``, ends included."""
    now = d.ts(as_of)
    start = now - F.make_dt_interval(F.lit(0), F.lit(window_hours))
    return distinct_errors(errors.where(F.col("error_timestamp").between(start, now)),
                           "task_id", "last_action", "error", "error_timestamp")


def failure_status(cat: DataFrame, errors: DataFrame, as_of) -> DataFrame:
    """New status of every task that has just failed, as of ``as_of``.

    A task has just failed when it is not a Cycle task and its newest error
    up to ``as_of`` is later than its last successful run (or it never ran).
    Of its 10 newest errors, test runs are dropped; 5 or more left that are
    dated today disable an operational or paused task, a disabled task stays
    disabled, and anything else pauses it. With none left nothing changes.
    """
    now = d.ts(as_of)
    upto = distinct_errors(errors.where(F.col("error_timestamp") <= now),
                           "task_id", "error_timestamp", "run_type")
    newest = upto.groupBy("task_id").agg(F.max("error_timestamp").alias("_newest"))
    top = latest_errors(upto).where(is_real_failure(F.col("run_type")))
    counts = top.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("_kept"),
        F.count_if(F.to_date("error_timestamp") == F.to_date(now)).cast("int").alias("n_today"))
    status = F.lower("operational")
    t = (cat.join(newest, cat.id == newest.task_id)
         .where(~F.coalesce(status == "cycle", F.lit(False))
                & (F.col("last_run").isNull() | (F.col("_newest") > F.col("last_run"))))
         .drop("task_id")
         .join(counts, F.col("id") == counts.task_id, "left"))
    n_today = F.coalesce(F.col("n_today"), F.lit(0))
    new_status = (F.when(F.coalesce(F.col("_kept"), F.lit(0)) == 0, F.col("operational"))
                  .when((n_today >= DISABLE_LIMIT) & status.isin("operational", "paused"), F.lit("Disabled"))
                  .when(status == "disabled", F.lit("Disabled"))
                  .otherwise(F.lit("Paused")))
    return t.select("id", F.col("operational").alias("old_status"), n_today.alias("n_today"),
                    new_status.alias("new_status"))


def signatures(errors: DataFrame) -> DataFrame:
    """Adds ``signature`` (first line, digits masked) to distinct errors."""
    keyed = errors.select("seq", "task_id", "error_timestamp", error_signature(F.col("error")).alias("signature"))
    return keyed.distinct()


def error_signatures(errors: DataFrame) -> DataFrame:
    """Recurring failure signatures with their spread over tasks and time."""
    return signatures(errors).groupBy("signature").agg(
        F.count(F.lit(1)).alias("n_errors"), F.countDistinct("task_id").alias("n_tasks"),
        F.min("error_timestamp").alias("first_seen"), F.max("error_timestamp").alias("last_seen"))


def top_signatures_daily(errors: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent signatures of each day (ties by signature)."""
    daily = (signatures(errors).groupBy(F.to_date("error_timestamp").alias("day"), "signature")
             .agg(F.count(F.lit(1)).alias("n_errors")))
    w = Window.partitionBy("day").orderBy(F.col("n_errors").desc(), F.col("signature").asc())
    return (daily.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("day", "rank", "signature", "n_errors"))


def failure_streaks(errors: DataFrame) -> DataFrame:
    """Each task's longest run of consecutive days with a real failure.

    Gaps and islands over the distinct failure days of a task: consecutive
    dates share ``date - row_number``. A task has at most one row per day
    here, so the window stays small however busy the task is.
    """
    days = (distinct_errors(errors.where(is_real_failure(F.col("run_type"))), "task_id", "error_timestamp")
            .select("task_id", F.to_date("error_timestamp").alias("day")).distinct())
    w = Window.partitionBy("task_id").orderBy("day")
    islands = days.withColumn("_grp", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    streaks = islands.groupBy("task_id", "_grp").agg(
        F.count(F.lit(1)).alias("_len"), F.min("day").alias("_start"))
    best = streaks.groupBy("task_id").agg(
        F.min(F.struct((-F.col("_len")).alias("neg_len"), F.col("_start").alias("start"))).alias("_best"),
        F.sum("_len").cast("int").alias("n_failure_days"))
    return best.select("task_id", (-F.col("_best.neg_len")).cast("int").alias("streak_days"),
                       F.col("_best.start").alias("streak_start"), "n_failure_days")


def time_to_recover(errors: DataFrame, updates: DataFrame, bucket: str = "hour") -> DataFrame:
    """For every real failure, the first later success of the same task.

    An as-of lookup split by time bucket so no single task's history is
    sorted in one piece: within each (task, bucket) a running minimum over a
    reverse-time window finds a success in the same bucket; failures
    without one take the first success of the next bucket that has any,
    found over one row per (task, bucket).
    """
    errs = (distinct_errors(errors.where(is_real_failure(F.col("run_type"))), "task_id", "error_timestamp")
            .select("seq", "task_id", "error_timestamp", F.date_trunc(bucket, "error_timestamp").alias("day")))
    wins = (distinct_updates(updates).where(F.lower("action") == "success")
            .select("task_id", F.col("updated_at").alias("ts"), F.date_trunc(bucket, "updated_at").alias("day")))
    events = (errs.select("task_id", "day", F.col("error_timestamp").alias("ts"), "seq",
                          F.lit(0).alias("kind"), F.lit(None).cast("timestamp_ntz").alias("win"))
              .unionByName(wins.select("task_id", "day", "ts", F.lit(None).cast("bigint").alias("seq"),
                                       F.lit(1).alias("kind"), F.col("ts").alias("win"))))
    later_first = (Window.partitionBy("task_id", "day").orderBy(F.col("ts").desc(), F.col("kind").asc())
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = (events.withColumn("_next", F.min("win").over(later_first))
                .where(F.col("kind") == 0).select("seq", "_next"))
    win_days = wins.groupBy("task_id", "day").agg(F.min("ts").alias("_first"))
    err_days = errs.select("task_id", "day").distinct()
    days = (err_days.join(win_days, ["task_id", "day"], "full")
            .withColumn("_after", F.min("_first").over(
                Window.partitionBy("task_id").orderBy(F.col("day").desc())
                .rowsBetween(Window.unboundedPreceding, -1))))
    out = (errs.join(same_day, "seq", "left")
           .join(days.select("task_id", "day", "_after"), ["task_id", "day"], "left")
           .withColumn("recovered_at", F.coalesce("_next", "_after")))
    secs = F.unix_timestamp("recovered_at") - F.unix_timestamp("error_timestamp")
    return out.select("seq", "task_id", "error_timestamp", "recovered_at", secs.cast("bigint").alias("seconds"))


def runtime_anomalies(metrics: DataFrame, factor: float = 3.0) -> DataFrame:
    """Distinct runs taking more than ``factor`` times their task's median."""
    runs = run_totals(metrics.distinct())
    med = runs.groupBy("task_id").agg(F.median("total_seconds").alias("median_seconds"))
    return (runs.join(med, "task_id")
            .where((F.col("median_seconds") > 0) & (F.col("total_seconds") > factor * F.col("median_seconds")))
            .select("task_id", "recorded_at", "total_seconds", F.col("median_seconds").cast("double"),
                    (F.col("total_seconds") / F.col("median_seconds")).cast("double").alias("ratio")))


def budget_breaches(task_ids: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per task, distinct runs longer than the budget, and the worst one."""
    budget = runtime_budget(task_ids, metrics).select(F.col("id").alias("task_id"), "budget")
    runs = run_totals(metrics.distinct())
    return (runs.join(budget, "task_id").where(F.col("total_seconds") > F.col("budget"))
            .groupBy("task_id", "budget")
            .agg(F.count(F.lit(1)).alias("n_breaches"), F.max("total_seconds").alias("worst_seconds")))

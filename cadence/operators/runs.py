"""Run attempts, their outcomes, the alerts they raise, and catalog state
changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import dates as d
from cadence.operators.history import distinct_errors, distinct_updates, failure_status
from cadence.operators.shaping import number_rows

#: Sources whose rows are written to a sink.
ROW_SOURCES = ("sql", "csv", "google sheets")
#: Sinks whose files are uploaded after writing.
UPLOAD_SINKS = ("csv", "excel")
#: Sinks that still receive an empty result when the owner is notified.
NOTIFY_WRITE_SINKS = ("google sheets", "excel")
#: Subject suffix of each alert kind.
ALERT_SUFFIX = {
    "error": "Automated Task Error",
    "no_data": "No Data Returned From Query",
    "disabled": "Task Disabled",
}


def _flag(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def run_outcome(runs: DataFrame, cat: DataFrame) -> DataFrame:
    """Whether each run attempt completed, given the stages it needed.

    Output is needed for row sources unless the result was empty and empty
    is not an error; upload is needed for file sinks. A missing flag counts
    as not done. Runs of tasks absent from the catalog need input only.
    """
    c = cat.select(F.col("id").alias("task_id"), F.lower("data_source").alias("_source"),
                   F.lower("data_storage_type").alias("_sink"), "no_data_is_error")
    t = runs.join(c, "task_id", "left")
    out_req = (F.coalesce(F.col("_source").isin(*ROW_SOURCES), F.lit(False))
               & (F.coalesce(F.col("row_count") != 0, F.lit(True)) | _flag("no_data_is_error")))
    up_req = F.coalesce(F.col("_sink").isin(*UPLOAD_SINKS), F.lit(False))
    complete = (_flag("input_complete") & (~F.col("output_required") | _flag("output_complete"))
                & (~F.col("upload_required") | _flag("upload_complete")))
    return (t.withColumn("output_required", out_req).withColumn("upload_required", up_req)
            .withColumn("complete", complete)
            .select("run_id", "task_id", "output_required", "upload_required", "complete",
                    "started_at", "run_type", "row_count", "_source", "_sink"))


def empty_result_policy(runs: DataFrame, cat: DataFrame) -> DataFrame:
    """What each successful input means: 'write', 'skip', 'notify' or 'error'.

    Only row sources are checked. An empty result is an error when flagged
    so, else a notification when flagged (still written to sheets and
    workbooks), else skipped, which leaves the sink's old rows in place.
    """
    c = cat.select(F.col("id").alias("task_id"), F.lower("data_source").alias("_source"),
                   F.lower("data_storage_type").alias("_sink"), "no_data_is_error", "no_data_notification")
    t = runs.where(F.col("input_complete")).join(c, "task_id").where(F.col("_source").isin(*ROW_SOURCES))
    action = (F.when(F.col("row_count") > 0, F.lit("write"))
              .when(_flag("no_data_is_error"), F.lit("error"))
              .when(_flag("no_data_notification"), F.lit("notify"))
              .otherwise(F.lit("skip")))
    write = (F.when(F.col("action") == "write", F.lit(True))
             .when(F.col("action") == "notify", F.coalesce(F.col("_sink").isin(*NOTIFY_WRITE_SINKS), F.lit(False)))
             .otherwise(F.lit(False)))
    return t.withColumn("action", action).select("run_id", "task_id", "action", write.alias("write"))


def run_records(log: DataFrame, as_of) -> dict[str, DataFrame]:
    """Rows that finished runs add to ``task_updates``, ``run_metrics`` and
    ``task_errors``, in the columns of those tables.

    ``log`` has one row per run: ``id``, ``action``, ``error``, ``run_type``,
    ``requested``, ``started`` (seconds after ``as_of``), ``input_seconds`` and
    ``output_seconds``. A run without error completed: it sets the last run and
    clears the request. Tests and cycle tasks leave only their errors. Ids
    count up from the microsecond of ``as_of``, so those of later runs are larger.
    """
    def at(seconds: Column) -> Column:
        none = F.lit(0)
        return d.ts(as_of) + F.make_dt_interval(none, none, none, seconds.cast("decimal(18,6)"))

    def numbered(df: DataFrame, name: str) -> DataFrame:
        return number_rows(df, "_n").withColumn(name, F.unix_micros(d.ts(as_of).cast("timestamp")) + F.col("_n")).drop("_n")

    def update(action: str, when: str, on: Column) -> Column:
        return F.when(on, F.struct(F.lit(action).alias("action"), F.col(when).alias("updated_at")))

    spent = F.col("input_seconds") + F.col("output_seconds")
    runs = log.where("action <> 'not_ready'").select(
        "*", F.col("id").alias("task_id"), at(F.col("started")).alias("begun"), at(F.col("started") + spent).alias("ended"))
    complete = F.col("error").isNull()
    counted = runs.where(~F.col("run_type").isin("Testing", "Cycle"))
    updates = counted.select("task_id", F.inline(F.array_compact(F.array(
        update("attempt", "begun", F.lit(True)), update("success", "ended", complete),
        update("clear_request", "ended", complete & _flag("requested"))))))
    zero = F.lit(0).cast("bigint")
    return {
        "task_updates": numbered(updates, "update_id").select(
            "update_id", "task_id", "action", "updated_at", F.col("updated_at").alias("received_at")),
        "run_metrics": counted.where(complete).select(
            "task_id", spent.alias("total_time"), F.col("input_seconds").alias("data_retrieval_time"),
            F.col("output_seconds").alias("data_storage_time"), zero.alias("file_storage_time"), zero.alias("reserved"),
            "run_type", F.col("ended").alias("recorded_at")),
        "task_errors": numbered(runs.where(~complete), "seq").select(
            "seq", "task_id", F.when(F.col("action").isin("input_failed", "error"), "Task Input").otherwise("Task Output").alias("last_action"),
            F.lit(None).cast("string").alias("last_function"), "error", F.col("ended").alias("error_timestamp"),
            F.col("begun").alias("last_attempt"), "run_type", F.col("ended").alias("logged_at")),
    }


def failure_rate_by_source(outcomes: DataFrame) -> DataFrame:
    """Share of incomplete run attempts per (source, sink)."""
    return (outcomes.groupBy(F.col("_source").alias("source"), F.col("_sink").alias("sink"))
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if(~F.col("complete")).alias("incomplete"))
            .withColumn("rate", (F.col("incomplete") / F.col("runs")).cast("double")))


def daily_ops_summary(outcomes: DataFrame, errors: DataFrame, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end``: runs, incomplete runs,
    errors and distinct failing tasks (zeros on quiet days)."""
    spark = outcomes.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("day"))
    r = outcomes.groupBy(F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(~F.col("complete")).alias("incomplete"))
    e = (distinct_errors(errors, "task_id", "error_timestamp").groupBy(F.to_date("error_timestamp").alias("day"))
         .agg(F.count(F.lit(1)).alias("errors"), F.countDistinct("task_id").alias("failing_tasks")))
    out = days.join(r, "day", "left").join(e, "day", "left")
    return out.select("day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                               for c in ("runs", "incomplete", "errors", "failing_tasks")])


def subject(task_id: Column, name: Column, suffix: str) -> Column:
    return F.concat(F.lit("Task "), task_id.cast("string"), F.lit(" - "), name, F.lit(f" - {suffix}"))


def alert_rows(cat: DataFrame, errors: DataFrame, runs: DataFrame, day: str, day_end) -> DataFrame:
    """The day's owner alerts: errors, empty results and newly disabled tasks.

    No alert is raised for test runs or for tasks missing from the catalog.
    ``day_end`` is the clock for the disabling decision (end of ``day``).
    """
    owners = cat.select(F.col("id").alias("task_id"), "name", F.col("owner_email").alias("recipient"))
    errs = (distinct_errors(errors, "task_id", "error_timestamp", "run_type")
            .where(d.on_day(F.col("error_timestamp"), day)
                   & F.coalesce(F.col("run_type") != "Testing", F.lit(True)))
            .select(F.lit("error").alias("kind"), "task_id", F.col("seq").alias("source_id")))
    empty = (runs.where(d.on_day(F.col("started_at"), day) & (F.col("row_count") == 0)
                        & F.coalesce(F.col("run_type") != "Testing", F.lit(True)))
             .join(cat.select(F.col("id").alias("task_id"), "no_data_notification", "no_data_is_error"), "task_id")
             .where(_flag("no_data_notification") & ~_flag("no_data_is_error"))
             .select(F.lit("no_data").alias("kind"), "task_id", F.col("run_id").alias("source_id")))
    disabled = (failure_status(cat, errors, day_end)
                .where((F.col("new_status") == "Disabled")
                       & F.coalesce(F.lower("old_status") != "disabled", F.lit(True)))
                .select(F.lit("disabled").alias("kind"), F.col("id").alias("task_id"),
                        F.lit(None).cast("bigint").alias("source_id")))
    suffix = F.create_map(*[x for k, v in ALERT_SUFFIX.items() for x in (F.lit(k), F.lit(v))])
    alerts = errs.unionByName(empty).unionByName(disabled).join(owners, "task_id")
    subj = F.concat(F.lit("Task "), F.col("task_id").cast("string"), F.lit(" - "), F.col("name"),
                    F.lit(" - "), suffix[F.col("kind")])
    return alerts.select("kind", "task_id", "source_id", "recipient", subj.alias("subject"))


def owner_alert_digest(alerts: DataFrame) -> DataFrame:
    """Alert counts per recipient and kind, for one summary mail per owner."""
    return alerts.groupBy("recipient").agg(
        F.count_if(F.col("kind") == "error").alias("n_error"),
        F.count_if(F.col("kind") == "no_data").alias("n_no_data"),
        F.count_if(F.col("kind") == "disabled").alias("n_disabled"),
        F.countDistinct("task_id").alias("n_tasks"))


#: Status set by each state-changing action.
STATUS_ACTIONS = {"success": "Operational", "resume": "Operational", "pause": "Paused", "disable": "Disabled"}


def status_for(action: Column) -> Column:
    out = F.lit(None).cast("string")
    for name, status in STATUS_ACTIONS.items():
        out = F.when(action == name, F.lit(status)).otherwise(out)
    return out


def status_history(updates: DataFrame, bucket: str = "hour") -> DataFrame:
    """Validity intervals of each task's status, merging repeated statuses.

    One task may own a large share of all updates, so its history is not
    sorted in one piece: the ordered windows run per (task, time bucket),
    and the status before a bucket and the first change after it come from
    a window over one summary row per (task, bucket).
    """
    u = (distinct_updates(updates)
         .withColumn("status", status_for(F.lower("action"))).where(F.col("status").isNotNull())
         .withColumn("_bucket", F.date_trunc(bucket, "updated_at")))
    order = ("updated_at", "update_id")
    in_bucket = Window.partitionBy("task_id", "_bucket").orderBy(*order)
    by_bucket = Window.partitionBy("task_id").orderBy("_bucket")
    ends = (u.groupBy("task_id", "_bucket")
            .agg(F.max(F.struct(*order, "status")).alias("_last"))
            .withColumn("_before", F.lag("_last.status").over(by_bucket))
            .select("task_id", "_bucket", "_before"))
    prev = F.coalesce(F.lag("status").over(in_bucket), F.col("_before"))
    starts = (u.join(ends, ["task_id", "_bucket"]).withColumn("_prev", prev)
              .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("status")))
              .select("task_id", "_bucket", "updated_at", "update_id", "status"))
    first_after = (starts.groupBy("task_id", "_bucket").agg(F.min("updated_at").alias("_first"))
                   .withColumn("_after", F.lead("_first").over(by_bucket))
                   .select("task_id", "_bucket", "_after"))
    valid_to = F.coalesce(F.lead("updated_at").over(in_bucket), F.col("_after"))
    return (starts.join(first_after, ["task_id", "_bucket"])
            .select("task_id", F.col("updated_at").alias("valid_from"), "status", valid_to.alias("valid_to")))


def latest_state(updates: DataFrame) -> DataFrame:
    """Per task, the latest state-changing updates (order: updated_at, then
    update_id). Taking maxima makes the result independent of arrival order
    and of repeated updates, so it serves batch and streaming alike."""
    a = F.lower("action")
    key = F.struct("updated_at", "update_id")

    def latest(cond: Column, value: Column) -> Column:
        return F.max(F.when(cond, F.struct(F.col("updated_at"), F.col("update_id"), value.alias("v"))))

    return updates.groupBy("task_id").agg(
        F.max(F.when(a.isin("attempt", "success"), F.col("updated_at"))).alias("_attempt"),
        F.max(F.when(a == "success", F.col("updated_at"))).alias("_success"),
        latest(a.isin(*STATUS_ACTIONS), status_for(a)).alias("_status"),
        latest(a.isin("request", "clear_request"), a == "request").alias("_request"))


def apply_state(cat: DataFrame, state: DataFrame) -> DataFrame:
    """The catalog with the latest state applied; unchanged where none."""
    t = cat.join(state, cat.id == state.task_id, "left")
    return t.select(
        "id",
        F.coalesce(F.col("_status.v"), F.col("operational")).alias("status"),
        F.coalesce(F.col("_request.v"), F.lower("run_requested") == "true").alias("requested"),
        F.coalesce(F.col("_success"), F.col("last_run")).alias("last_run"),
        F.coalesce(F.col("_attempt"), F.col("last_attempt")).alias("last_attempt"))


def apply_task_updates(cat: DataFrame, updates: DataFrame, as_of) -> DataFrame:
    """Apply every update received up to ``as_of`` to the catalog."""
    received = updates.where(F.col("received_at") <= d.ts(as_of))
    return apply_state(cat, latest_state(received))

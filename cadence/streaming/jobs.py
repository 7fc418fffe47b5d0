"""Streaming transformations and their sinks.

Every ``start_*`` function takes a streaming source, a target and a
checkpoint folder and returns the running query. ``trigger`` defaults to a
five-minute processing-time trigger (the polling interval of a report
scheduler); pass ``{"availableNow": True}`` to process what is there and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence.operators.history import is_real_failure, run_totals
from cadence.operators.runs import latest_state
from cadence.streaming.io import batch_time, changelog_writer, event_time

#: How late a row may arrive after the event it records.
LATENESS = "3 days"
#: Daily failures that disable a task.
DISABLE_LIMIT = 5
DEFAULT_TRIGGER = {"processingTime": "5 minutes"}


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append"):
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)))


def unique_errors(errors: DataFrame, time_column: str = "logged_at") -> DataFrame:
    """Errors with repeated ``seq`` dropped across micro-batches.

    Repeats are exact copies, so they share the watermark column; state for
    a ``seq`` is kept until the watermark passes it, and a copy arriving
    later than that is dropped as late, which is what a copy deserves.
    """
    return (errors.withColumn("_event", event_time(time_column))
            .withWatermark("_event", LATENESS)
            .dropDuplicatesWithinWatermark(["seq"]))


def clean_errors(errors: DataFrame) -> DataFrame:
    """Streaming form of the clean error log, stamped with its load time."""
    return (unique_errors(errors).drop("_event")
            .withColumn("run_type", F.coalesce("run_type", F.lit("")))
            .withColumn("error_date", F.to_date("error_timestamp"))
            .withColumn("loaded_at", batch_time()))


def start_error_ingest(errors: DataFrame, target: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append each new error once to the clean log table (by error_date)."""
    return (_writer(clean_errors(errors), checkpoint, trigger)
            .format("parquet").partitionBy("error_date").option("path", target).start())


def start_metrics_ingest(metrics: DataFrame, target: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append every arriving metrics row exactly once, with its total."""
    out = run_totals(metrics).withColumn("loaded_at", batch_time()) \
        .withColumn("run_date", F.to_date("recorded_at"))
    return (_writer(out, checkpoint, trigger).format("parquet").partitionBy("run_date")
            .option("path", target).start())


def failure_counts(errors: DataFrame) -> DataFrame:
    """Running count of each task's real failures per day (update mode)."""
    real = (errors.withColumn("_event", event_time("error_timestamp"))
            .withWatermark("_event", LATENESS)
            .dropDuplicatesWithinWatermark(["seq"])
            .where(is_real_failure(F.col("run_type"))))
    counts = real.groupBy("task_id", F.window("_event", "1 day").alias("w")).count()
    return counts.select("task_id", F.to_date(F.col("w.start")).alias("day"),
                         F.col("count").alias("n_errors"),
                         (F.col("count") >= DISABLE_LIMIT).alias("limit_reached"))


def start_failure_counts(errors: DataFrame, changelog: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Emit updated (task, day) failure counts as errors arrive."""
    return (_writer(failure_counts(errors), checkpoint, trigger, "update")
            .foreachBatch(changelog_writer(changelog)).start())


def hourly_error_rate(errors: DataFrame) -> DataFrame:
    """Errors per clock hour, failing stage and task: one number of state for
    each, from which readers count errors and tasks per stage."""
    e = (errors.withColumn("_event", event_time("error_timestamp"))
         .withWatermark("_event", LATENESS).dropDuplicatesWithinWatermark(["seq"]))
    agg = e.groupBy(F.window("_event", "1 hour").alias("w"), "last_action", "task_id").agg(
        F.count(F.lit(1)).alias("n_errors"))
    return agg.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "last_action", "task_id", "n_errors")


def start_hourly_error_rate(errors: DataFrame, changelog: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    return (_writer(hourly_error_rate(errors), checkpoint, trigger, "update")
            .foreachBatch(changelog_writer(changelog)).start())


def error_alerts(errors: DataFrame, catalog: DataFrame) -> DataFrame:
    """One alert per new real error of a catalog task (stream-static join)."""
    owners = catalog.select(F.col("id").alias("task_id"), "name", F.col("owner_email").alias("recipient"))
    e = unique_errors(errors).where(F.coalesce(F.col("run_type") != "Testing", F.lit(True)))
    subject = F.concat(F.lit("Task "), F.col("task_id").cast("string"), F.lit(" - "), F.col("name"),
                       F.lit(" - Automated Task Error"))
    return e.join(owners, "task_id").select("seq", "task_id", "recipient", subject.alias("subject"),
                                            batch_time().alias("sent_at"))


def start_error_alerts(errors: DataFrame, catalog: DataFrame, target: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    return _writer(error_alerts(errors, catalog), checkpoint, trigger).format("parquet") \
        .option("path", target).start()


def start_task_state(updates: DataFrame, changelog: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest state-changing updates per task.

    The state is a maximum per task ordered by (updated_at, update_id), so
    arrival order, repeats and late rows do not change it, and it stays one
    row per task without a watermark.
    """
    return (_writer(latest_state(updates), checkpoint, trigger, "update")
            .foreachBatch(changelog_writer(changelog)).start())

"""Streaming jobs run to completion over the tables present now.

Each job starts its stream with an ``availableNow`` trigger, waits for it to
drain the source and returns the target's contents. Pointing the same call at
the same ``target`` and ``checkpoint`` again resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.runs import apply_state
from cadence.plans.common import load_catalog
from cadence.session import new_output_path
from cadence.sources.tables import table_path
from cadence.streaming import jobs
from cadence.streaming.io import file_stream, latest_rows, run_available

NOW = {"availableNow": True}


def _paths(spark, name, target, checkpoint):
    base = new_output_path(spark, name)
    return target or f"{base}/table", checkpoint or f"{base}/checkpoint"


def stream_error_ingest(spark: SparkSession, data_dir: str, target: str | None = None,
                        checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Load arriving error rows once each into the clean log table."""
    target, checkpoint = _paths(spark, "stream_error_ingest", target, checkpoint)
    src = file_stream(spark, table_path(data_dir, "task_errors"), max_files)
    run_available(jobs.start_error_ingest(src, target, checkpoint, NOW))
    return spark.read.parquet(target).select("seq", "task_id", "error_timestamp", "run_type", "error",
                                             "loaded_at")


def stream_metrics_ingest(spark: SparkSession, data_dir: str, target: str | None = None,
                          checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Load arriving run metrics exactly once each, with their totals."""
    target, checkpoint = _paths(spark, "stream_metrics_ingest", target, checkpoint)
    src = file_stream(spark, table_path(data_dir, "run_metrics"), max_files)
    run_available(jobs.start_metrics_ingest(src, target, checkpoint, NOW))
    return spark.read.parquet(target).select("task_id", "recorded_at", "total_seconds", "run_type", "loaded_at")


def stream_failure_counts(spark: SparkSession, data_dir: str, target: str | None = None,
                          checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Real failures per task and day, counted as errors arrive."""
    target, checkpoint = _paths(spark, "stream_failure_counts", target, checkpoint)
    src = file_stream(spark, table_path(data_dir, "task_errors"), max_files)
    run_available(jobs.start_failure_counts(src, target, checkpoint, NOW))
    return latest_rows(spark, target, ["task_id", "day"]).select("task_id", "day", "n_errors", "limit_reached")


def stream_error_rate_hourly(spark: SparkSession, data_dir: str, target: str | None = None,
                             checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Live hourly error counts per failing stage."""
    target, checkpoint = _paths(spark, "stream_error_rate_hourly", target, checkpoint)
    src = file_stream(spark, table_path(data_dir, "task_errors"), max_files)
    run_available(jobs.start_hourly_error_rate(src, target, checkpoint, NOW))
    counts = latest_rows(spark, target, ["window_start", "last_action", "task_id"])
    return counts.groupBy("window_start", "last_action").agg(
        F.sum("n_errors").alias("n_errors"), F.count("task_id").alias("n_tasks"))


def stream_alerts(spark: SparkSession, data_dir: str, target: str | None = None,
                  checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """An owner alert for every new real error, sent once."""
    target, checkpoint = _paths(spark, "stream_alerts", target, checkpoint)
    src = file_stream(spark, table_path(data_dir, "task_errors"), max_files)
    run_available(jobs.start_error_alerts(src, load_catalog(spark, data_dir), target, checkpoint, NOW))
    return spark.read.parquet(target).select("seq", "task_id", "recipient", "subject")


def stream_task_state(spark: SparkSession, data_dir: str, target: str | None = None,
                      checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Each task's current status, request flag and run times, kept up to
    date as state changes arrive."""
    target, checkpoint = _paths(spark, "stream_task_state", target, checkpoint)
    src = file_stream(spark, table_path(data_dir, "task_updates"), max_files)
    run_available(jobs.start_task_state(src, target, checkpoint, NOW))
    state = latest_rows(spark, target, ["task_id"])
    return apply_state(load_catalog(spark, data_dir), state)

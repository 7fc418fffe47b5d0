"""Streams must equal their batch counterparts, also across restarts.

Each test lands the source table as several files in arrival order, runs the
stream over the first part, lands the rest and resumes from the checkpoint.
"""

import os

import pytest
from pyspark.sql import functions as F

from cadence.plans import delivery, history, streams
from tests.helpers import spark_rows
from collections import Counter


def _land(spark, src_dir, dst_dir, name, order, parts, upto):
    """Land parts 1..upto of the table as single files in arrival order."""
    from pyspark.sql import Window
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    folder = f"{dst_dir}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    for p in range(1, upto + 1):
        final = f"{folder}/part{p:03d}.parquet"
        if os.path.exists(final):
            continue
        staging = f"{dst_dir}_staging/{name}/part{p:03d}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(staging)
        produced = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        os.replace(f"{staging}/{produced}", final)


@pytest.fixture()
def landing(spark, small_dir, tmp_path):
    d = str(tmp_path / "landing")
    os.makedirs(d)
    spark.read.parquet(f"{small_dir}/report_tasks.parquet").write.parquet(f"{d}/report_tasks.parquet")
    return d


def _run_twice(spark, small_dir, landing, tmp_path, name, order, job):
    target, ckpt = str(tmp_path / "target"), str(tmp_path / "ckpt")
    _land(spark, small_dir, landing, name, order, 6, 3)
    job(spark, landing, target=target, checkpoint=ckpt, max_files=1)
    _land(spark, small_dir, landing, name, order, 6, 6)
    return job(spark, landing, target=target, checkpoint=ckpt, max_files=1)


def _same(a, b, cols):
    assert Counter(spark_rows(a, cols)) == Counter(spark_rows(b, cols))


def test_error_ingest_restart(spark, small_dir, landing, tmp_path):
    out = _run_twice(spark, small_dir, landing, tmp_path, "task_errors", ["logged_at", "seq"],
                     streams.stream_error_ingest)
    want = delivery.error_log_ingest(spark, small_dir, str(tmp_path / "batch"))
    _same(out, want, ["seq", "task_id", "error_timestamp", "run_type", "error"])


def test_metrics_ingest_restart(spark, small_dir, landing, tmp_path):
    out = _run_twice(spark, small_dir, landing, tmp_path, "run_metrics", ["recorded_at", "task_id"],
                     streams.stream_metrics_ingest)
    want = history.run_duration(spark, small_dir).join(
        spark.read.parquet(f"{small_dir}/run_metrics.parquet").select("task_id", "recorded_at", "run_type").distinct(),
        ["task_id", "recorded_at"], "left")
    assert out.count() == spark.read.parquet(f"{small_dir}/run_metrics.parquet").count()
    _same(out, history.run_duration(spark, small_dir), ["task_id", "recorded_at", "total_seconds"])
    del want


def test_failure_counts_restart(spark, small_dir, landing, tmp_path):
    out = _run_twice(spark, small_dir, landing, tmp_path, "task_errors", ["logged_at", "seq"],
                     streams.stream_failure_counts)
    errors = spark.read.parquet(f"{small_dir}/task_errors.parquet").dropDuplicates(["seq"])
    want = (errors.where(F.coalesce(F.lower("run_type") != "testing", F.lit(True)))
            .groupBy("task_id", F.to_date("error_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_errors"))
            .withColumn("limit_reached", F.col("n_errors") >= 5))
    _same(out, want, ["task_id", "day", "n_errors", "limit_reached"])


def test_hourly_rate_restart(spark, small_dir, landing, tmp_path):
    out = _run_twice(spark, small_dir, landing, tmp_path, "task_errors", ["logged_at", "seq"],
                     streams.stream_error_rate_hourly)
    errors = spark.read.parquet(f"{small_dir}/task_errors.parquet").dropDuplicates(["seq"])
    want = (errors.groupBy(F.date_trunc("hour", "error_timestamp").cast("timestamp_ntz").alias("window_start"),
                           "last_action")
            .agg(F.count(F.lit(1)).alias("n_errors"), F.countDistinct("task_id").alias("n_tasks")))
    _same(out, want, ["window_start", "last_action", "n_errors", "n_tasks"])


def test_alerts_restart(spark, small_dir, landing, tmp_path):
    out = _run_twice(spark, small_dir, landing, tmp_path, "task_errors", ["logged_at", "seq"],
                     streams.stream_alerts)
    assert out.count() == out.select("seq").distinct().count()
    errors = spark.read.parquet(f"{small_dir}/task_errors.parquet").dropDuplicates(["seq"])
    real = errors.where(F.coalesce(F.col("run_type") != "Testing", F.lit(True)))
    ids = spark.read.parquet(f"{small_dir}/report_tasks.parquet").select(F.col("id").alias("task_id")).distinct()
    assert out.count() == real.join(ids, "task_id", "left_semi").count()


def test_task_state_matches_batch(spark, small_dir, landing, tmp_path):
    out = _run_twice(spark, small_dir, landing, tmp_path, "task_updates", ["received_at", "update_id"],
                     streams.stream_task_state)
    want = delivery.apply_task_updates(spark, small_dir, "2100-01-01 00:00:00", str(tmp_path / "batch"))
    _same(out, want, ["id", "status", "requested", "last_run", "last_attempt"])

"""Forecasts judged on held-out history."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from cadence.operators import forecast as ops
from cadence.operators.history import run_totals
from cadence.operators.runs import run_outcome
from cadence.operators.catalog import catalog


def test_runtime_forecast_beats_global_mean(spark, sf_dir):
    metrics = spark.read.parquet(f"{sf_dir}/run_metrics.parquet").distinct()
    w = Window.partitionBy("task_id").orderBy(F.col("recorded_at").desc())
    ranked = run_totals(metrics).withColumn("_rk", F.row_number().over(w))
    history = ranked.where(F.col("_rk") > 1).drop("_rk", "total_seconds")
    held = ranked.where(F.col("_rk") == 1).select("task_id", F.col("total_seconds").alias("actual"))
    pred = ops.runtime_forecast(history).join(held, "task_id").where(F.col("n_runs") >= 3)
    mean = run_totals(history).agg(F.avg("total_seconds")).first()[0]
    row = pred.agg(F.avg(F.abs(F.col("forecast_seconds") - F.col("actual"))).alias("model"),
                   F.avg(F.abs(F.lit(mean) - F.col("actual"))).alias("naive")).first()
    assert row["model"] < row["naive"]


def test_failure_risk_ranks_held_out_days(spark, sf_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    cat = catalog(spark.read.parquet(f"{sf_dir}/report_tasks.parquet"))
    outcomes = run_outcome(spark.read.parquet(f"{sf_dir}/task_runs.parquet"), cat)
    activity = ops.daily_activity(spark.read.parquet(f"{sf_dir}/task_errors.parquet"), outcomes,
                                  spark.read.parquet(f"{sf_dir}/run_metrics.parquet"))
    rows = ops.risk_training_rows(activity)
    train = rows.where(F.col("day") < "2024-03-01")
    test = rows.where((F.col("day") >= "2024-03-01") & (F.col("day") < "2024-03-30"))
    model = ops.fit_risk_model(train)
    scored = model.transform(ops._vectors(test))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    assert auc > 0.6


def test_failure_forecast_plan(spark, small_dir):
    from cadence.plans.forecast import failure_forecast
    out = failure_forecast(spark, small_dir)
    cat = catalog(spark.read.parquet(f"{small_dir}/report_tasks.parquet"))
    assert out.count() == cat.where(F.lower("operational") == "operational").count()
    assert out.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0


def test_run_times_reach_the_features(spark):
    day = lambda d, h=5: dt.datetime(2024, 3, d, h)
    errors = spark.createDataFrame([], "seq long, task_id long, error_timestamp timestamp_ntz, run_type string, last_action string, error string")
    outcomes = spark.createDataFrame([(1, day(1), True), (1, day(4), False)], "task_id long, started_at timestamp_ntz, complete boolean")
    runs = [(1, day(1), 10, None, 5), (1, day(1), 10, None, 5), (1, day(1, 9), 40, 0, 0), (1, day(4), 7, 0, 0), (1, day(9), 1, 1, 1)]
    metrics = spark.createDataFrame(runs, "task_id long, recorded_at timestamp_ntz, data_retrieval_time long, data_storage_time long, file_storage_time long")
    activity = ops.daily_activity(errors, outcomes, metrics)
    rows = {r.day.day: (r.runs_7d, r.incomplete_7d, r.seconds_7d, r.longest_7d) for r in ops.risk_training_rows(activity).collect()}
    assert rows == {1: (1, 0, 55, 40), 4: (2, 1, 62, 40), 9: (1, 1, 10, 7)}
    at = ops.risk_rows_at(activity, dt.date(2024, 3, 9)).first()
    assert (at.runs_7d, at.incomplete_7d, at.seconds_7d, at.longest_7d) == rows[9]

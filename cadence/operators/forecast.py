"""Forecasts from run history: the next run's duration, and the risk that
a task is paused or disabled tomorrow.

Both are built from aggregates and joins on the task id, so a task with a
tenth of all history costs no more than any other; the risk model is a
Spark ML logistic regression trained on every (task, day) with activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import dates as d
from cadence.operators.history import MIN_BUDGET_SECONDS, distinct_errors, is_real_failure, run_totals
from cadence.session import checkpoint

#: Half-life, in days, of a run's weight in the duration forecast.
HALF_LIFE_DAYS = 7.0
#: Features of the failure-risk model, per task and day.
RISK_FEATURES = ("errors_1d", "errors_7d", "fail_days_7d", "runs_7d", "incomplete_7d", "seconds_7d", "longest_7d")


def runtime_forecast(metrics: DataFrame, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Per task: a recency-weighted mean of run durations as the forecast of
    the next run, with the median and a budget derived from the forecast.

    A run ``a`` days older than the task's newest run weighs
    ``0.5 ** (a / half_life_days)``.
    """
    runs = run_totals(metrics.distinct()).withColumn("_t", F.unix_timestamp("recorded_at") / 86400.0)
    newest = runs.groupBy("task_id").agg(F.max("_t").alias("_t_last"), F.max("recorded_at").alias("last_run_at"))
    weighted = runs.join(newest, "task_id").withColumn(
        "_w", F.pow(F.lit(0.5), (F.col("_t_last") - F.col("_t")) / half_life_days))
    out = weighted.groupBy("task_id", "last_run_at").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.median("total_seconds").cast("double").alias("median_seconds"),
        (F.sum(F.col("_w") * F.col("total_seconds")) / F.sum("_w")).alias("forecast_seconds"),
        F.max("total_seconds").alias("max_seconds"))
    budget = F.greatest(F.lit(MIN_BUDGET_SECONDS), F.ceil(2 * F.col("forecast_seconds"))).cast("bigint")
    return out.select("task_id", "n_runs", "last_run_at", "median_seconds",
                      F.col("forecast_seconds").cast("double"), budget.alias("forecast_budget"))


def daily_activity(errors: DataFrame, outcomes: DataFrame, metrics: DataFrame) -> DataFrame:
    """``(task_id, day, errors, runs, incomplete, seconds, longest)`` for every
    task-day with a real error, a run attempt or a measured run; ``seconds``
    and ``longest`` are the total and the longest run time of the day."""
    e = (distinct_errors(errors.where(is_real_failure(F.col("run_type"))), "task_id", "error_timestamp")
         .groupBy("task_id", F.to_date("error_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("errors")))
    r = outcomes.groupBy("task_id", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(~F.col("complete")).alias("incomplete"))
    m = run_totals(metrics.distinct()).groupBy("task_id", F.to_date("recorded_at").alias("day")).agg(
        F.sum("total_seconds").alias("seconds"), F.max("total_seconds").alias("longest"))
    return (e.join(r, ["task_id", "day"], "full").join(m, ["task_id", "day"], "full")
            .select("task_id", "day", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("errors", "runs", "incomplete", "seconds", "longest")]))


def risk_training_rows(activity: DataFrame) -> DataFrame:
    """Features of every active task-day over the 7 days up to it, labelled
    1 when the task had a real failure the next day (it would be paused)."""
    day_num = F.datediff(F.col("day"), F.lit("1970-01-01"))
    w = Window.partitionBy("task_id").orderBy(day_num).rangeBetween(-6, 0)
    feats = activity.select(
        "task_id", "day", F.col("errors").alias("errors_1d"),
        F.sum("errors").over(w).alias("errors_7d"),
        F.sum(F.when(F.col("errors") > 0, 1).otherwise(0)).over(w).alias("fail_days_7d"),
        F.sum("runs").over(w).alias("runs_7d"),
        F.sum("incomplete").over(w).alias("incomplete_7d"),
        F.sum("seconds").over(w).alias("seconds_7d"),
        F.max("longest").over(w).alias("longest_7d"))
    nxt = activity.where(F.col("errors") > 0).select("task_id", F.date_sub("day", 1).alias("day"),
                                                     F.lit(1.0).alias("_next"))
    return feats.join(nxt, ["task_id", "day"], "left").withColumn("label", F.coalesce("_next", F.lit(0.0))).drop("_next")


def risk_rows_at(activity: DataFrame, day) -> DataFrame:
    """The same features for every task active in the 7 days up to ``day``."""
    the_day = F.to_date(F.lit(str(day)))
    recent = activity.where(F.col("day").between(F.date_sub(the_day, 6), the_day))
    return recent.groupBy("task_id").agg(
        F.sum(F.when(F.col("day") == the_day, F.col("errors")).otherwise(0)).alias("errors_1d"),
        F.sum("errors").alias("errors_7d"),
        F.sum(F.when(F.col("errors") > 0, 1).otherwise(0)).alias("fail_days_7d"),
        F.sum("runs").alias("runs_7d"), F.sum("incomplete").alias("incomplete_7d"),
        F.sum("seconds").alias("seconds_7d"), F.max("longest").alias("longest_7d"))


def _vectors(rows: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    logged = rows.select("*", *[F.log1p(F.col(c).cast("double")).alias(f"_l_{c}") for c in RISK_FEATURES])
    return VectorAssembler(inputCols=[f"_l_{c}" for c in RISK_FEATURES], outputCol="features").transform(logged)


def fit_risk_model(training: DataFrame):
    """A logistic regression of next-day failure on the activity features."""
    from pyspark.ml.classification import LogisticRegression
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return lr.fit(_vectors(training))


def score_risk(model, rows: DataFrame) -> DataFrame:
    """Adds ``risk``: the model's probability of a failure the next day."""
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(_vectors(rows))
    return scored.withColumn("risk", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction",
        *[f"_l_{c}" for c in RISK_FEATURES])


def failure_forecast(cat: DataFrame, errors: DataFrame, outcomes: DataFrame, metrics: DataFrame, as_of) -> DataFrame:
    """Risk that each operational task is paused or disabled the day after
    ``as_of``, from a model trained on the history before ``as_of``."""
    today = d.ts(as_of)
    activity = daily_activity(errors.where(F.col("error_timestamp") <= today),
                              outcomes.where(F.col("started_at") <= today),
                              metrics.where(F.col("recorded_at") <= today))
    activity = checkpoint(activity)
    day = activity.sparkSession.range(1).select(F.to_date(today)).first()[0]
    training = risk_training_rows(activity).where(F.col("day") < F.date_sub(F.lit(str(day)), 1))
    model = fit_risk_model(training)
    ops = cat.where(F.lower("operational") == "operational").select(F.col("id").alias("task_id"))
    rows = ops.join(risk_rows_at(activity, day), "task_id", "left").fillna(0, list(RISK_FEATURES))
    scored = score_risk(model, rows)
    band = F.when(F.col("risk") >= 0.5, "high").when(F.col("risk") >= 0.2, "medium").otherwise("low")
    return scored.select(F.col("task_id").alias("id"), F.col("risk").cast("double"), band.alias("risk_band"),
                         *[F.col(c).cast("bigint") for c in RISK_FEATURES])

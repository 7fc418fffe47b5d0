"""Forecasting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import forecast as ops
from cadence.operators.runs import run_outcome
from cadence.plans.common import DEFAULT_AS_OF, load_catalog, table


def runtime_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task's forecast next run duration and the budget it implies."""
    return ops.runtime_forecast(table(spark, data_dir, "run_metrics"))


def failure_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Risk that each operational task is paused or disabled tomorrow."""
    cat = load_catalog(spark, data_dir)
    outcomes = run_outcome(table(spark, data_dir, "task_runs"), cat)
    return ops.failure_forecast(cat, table(spark, data_dir, "task_errors"), outcomes, table(spark, data_dir, "run_metrics"), as_of)

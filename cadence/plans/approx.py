"""Approximate jobs for very large logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import approx as ops
from cadence.plans.common import table


def approx_runtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 run duration per task."""
    return ops.runtime_quantiles(table(spark, data_dir, "run_metrics"))


def approx_failing_tasks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct failing tasks per day, with exact error counts."""
    return ops.failing_tasks_daily(table(spark, data_dir, "task_errors"))


def approx_top_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter error signatures found in bounded memory."""
    return ops.top_signatures(table(spark, data_dir, "task_errors"))

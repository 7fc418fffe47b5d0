"""Savings jobs: hours and pay saved by automating reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import savings as ops
from cadence.plans.common import CATALOG_SQL, load_catalog, table


def hours_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manual minutes and weekly hours saved by manual recurrence, owner and department."""
    return ops.hours_saved(load_catalog(spark, data_dir))


def savings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and yearly hours and pay saved per owner and department."""
    return ops.savings_report(load_catalog(spark, data_dir), table(spark, data_dir, "pay_rates"))


# Per-task weekly hours in exact integer arithmetic: with n = minutes * 10^4
# and runs per week = g / 4, hundredths of an hour = n * g / 24000, rounded
# half up.
_WEEKLY_SQL = f"""
  SELECT *, CAST((CAST(manual_time * 10000 AS HUGEINT) *
      CASE manual_recurrence WHEN 'Hourly' THEN 160 WHEN 'Daily' THEN 20 WHEN 'Weekly' THEN 4
        WHEN 'Bi-Weekly' THEN 2 WHEN 'Monthly' THEN 1 END + 12000) // 24000 AS DECIMAL(28,0))
      * CAST(0.01 AS DECIMAL(3,2)) AS weekly
  FROM ({CATALOG_SQL}) c
  WHERE department IS NOT NULL AND operational IS NOT NULL
    AND operational NOT IN ('Non-Operational', 'Cycle')
"""

HOURS_SAVED_SQL = f"""
SELECT manual_recurrence, owner, department,
       CAST(sum(manual_time) AS DECIMAL(28,4)) AS manual_minutes,
       CAST(sum(weekly) AS DECIMAL(28,2)) AS weekly_hours
FROM ({_WEEKLY_SQL}) w
GROUP BY manual_recurrence, owner, department
"""

SAVINGS_REPORT_SQL = f"""
SELECT owner, department, pay, weekly_hours,
       CAST(weekly_hours * pay AS DECIMAL(38,2)) AS weekly_cost,
       CAST(weekly_hours * 52 AS DECIMAL(38,2)) AS yearly_hours,
       CAST(weekly_hours * pay * 52 AS DECIMAL(38,2)) AS yearly_cost
FROM (
  SELECT w.owner, w.department,
         CAST(CASE WHEN w.owner IS NOT NULL THEN coalesce(p.pay, 15) END AS INTEGER) AS pay,
         CAST(sum(w.weekly) AS DECIMAL(28,2)) AS weekly_hours
  FROM ({_WEEKLY_SQL}) w LEFT JOIN pay_rates p ON w.owner = p.owner
  GROUP BY 1, 2, 3) g
"""

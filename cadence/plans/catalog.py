"""Catalog jobs: de-duplication, ingest with quarantine, queues, header
cleaning and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import catalog as ops
from cadence.plans.common import CATALOG_SQL, load_catalog, table
from cadence.session import new_output_path
from cadence.sources.tables import write_table


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """First catalog row of each task id and how many copies were dropped."""
    tasks = table(spark, data_dir, "report_tasks").select(
        "id", "extract_row", "operational", "last_run", "run_requested")
    return ops.first_per_key(tasks)


def classify_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue ('cycle', 'test', 'standard') of every catalog task that has one."""
    return ops.classify_tasks(load_catalog(spark, data_dir))


CLEAN_COLUMNS = ("id", "name", "owner", "department", "status", "requested", "rate", "source",
                 "last_run", "last_attempt", "schedulable")


def catalog_ingest(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Load the raw extract into a clean catalog table, with quarantine.

    Writes three tables under ``output_path`` (a fresh folder by default):
    ``catalog`` (one row per id, coded fields normalised), ``repeated``
    (later copies of an id, with their extract_row) and ``unschedulable``
    (clean rows without a known status, or without a source). Returns the
    clean catalog as written.
    """
    path = output_path or new_output_path(spark, "catalog_ingest")
    raw = table(spark, data_dir, "report_tasks")
    clean = ops.normalize_catalog(ops.catalog(raw))
    write_table(clean, f"{path}/catalog")
    written = spark.read.parquet(f"{path}/catalog")
    write_table(ops.repeated_rows(raw), f"{path}/repeated")
    write_table(written.where(~F.col("schedulable")), f"{path}/unschedulable")
    return written.select(*CLEAN_COLUMNS)


def catalog_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row problem that would upset scheduling or delivery."""
    return ops.validation_problems(table(spark, data_dir, "report_tasks"),
                                   table(spark, data_dir, "stored_queries"))


FIRST_PER_KEY_SQL = """
SELECT id, extract_row, operational, last_run, run_requested, CAST(n - 1 AS INTEGER) AS copies
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_row) AS rn,
             count(*) OVER (PARTITION BY id) AS n FROM report_tasks) WHERE rn = 1
"""

CLASSIFY_TASKS_SQL = f"""
SELECT id, q AS queue FROM (
  SELECT id, CASE WHEN lower(operational) = 'cycle' THEN 'cycle'
    WHEN lower(operational) = 'test only' AND data_source IS NOT NULL THEN 'test'
    WHEN lower(operational) IN ('operational', 'paused', 'disabled') AND data_source IS NOT NULL
      THEN 'standard' END AS q
  FROM ({CATALOG_SQL}) c) WHERE q IS NOT NULL
"""

CATALOG_INGEST_SQL = f"""
SELECT id, name, owner, department, status, requested, rate, source, last_run, last_attempt,
  status IS NOT NULL AND (status = 'Cycle' OR source IS NOT NULL) AS schedulable
FROM (SELECT *,
  CASE lower(operational) WHEN 'operational' THEN 'Operational' WHEN 'paused' THEN 'Paused'
    WHEN 'disabled' THEN 'Disabled' WHEN 'cycle' THEN 'Cycle' WHEN 'test only' THEN 'Test Only'
    WHEN 'non-operational' THEN 'Non-Operational' END AS status,
  coalesce(lower(run_requested) = 'true', FALSE) AS requested,
  CASE lower(trim(auto_recurrence)) WHEN 'hourly' THEN 'Hourly' WHEN 'daily' THEN 'Daily'
    WHEN 'weekly' THEN 'Weekly' WHEN 'monthly' THEN 'Monthly' WHEN 'bi-weekly' THEN 'Bi-Weekly' END AS rate,
  lower(data_source) AS source
  FROM ({CATALOG_SQL}) c)
"""

CATALOG_VALIDATION_REPORT_SQL = """
WITH t AS (SELECT r.*, min(extract_row) OVER (PARTITION BY id) AS first_row,
  EXISTS (SELECT 1 FROM stored_queries q WHERE q.query_id = r.data_source_id) AS has_query
  FROM report_tasks r)
SELECT extract_row, id, 'repeated_id' AS problem FROM t WHERE extract_row > first_row
UNION ALL SELECT extract_row, id, 'bad_status' FROM t WHERE operational IS NULL OR lower(operational)
  NOT IN ('operational', 'paused', 'disabled', 'cycle', 'test only', 'non-operational')
UNION ALL SELECT extract_row, id, 'bad_rate' FROM t
  WHERE auto_recurrence IS NULL OR auto_recurrence NOT IN ('Hourly', 'Daily', 'Weekly', 'Monthly')
UNION ALL SELECT extract_row, id, 'bad_hour' FROM t WHERE recurrence_hour NOT BETWEEN 0 AND 23
UNION ALL SELECT extract_row, id, 'bad_weekday' FROM t WHERE auto_recurrence_day NOT IN
  ('Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday')
UNION ALL SELECT extract_row, id, 'bad_day_of_month' FROM t WHERE recurrence_day_of_month NOT BETWEEN 1 AND 31
UNION ALL SELECT extract_row, id, 'missing_query' FROM t
  WHERE lower(data_source) LIKE 'sql%' AND NOT has_query
"""

"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators.catalog import catalog
from cadence.sources.tables import read_table

#: Default reporting clock (naive local time) of the example catalog.
DEFAULT_AS_OF = "2024-03-27 10:30:00"
#: Default end of the enforcement day: failures of that whole day count.
DEFAULT_DAY_END = "2024-03-27 23:59:59"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated catalog (first row per id by extract order)."""
    return catalog(read_table(spark, data_dir, "report_tasks"))


#: SQL view of the de-duplicated catalog, used inside other ``_SQL`` texts.
CATALOG_SQL = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_row) AS _rn
    FROM report_tasks) WHERE _rn = 1
"""

"""Writes that must not lose what is there or what others write. All rows are made up for the tests."""

import os

from pyspark.sql import functions as F
from cadence.plans import delivery
from cadence.plans import sheets as sheet_jobs

CELLS = "workbook string, sheet string, row long, col int, value string, kind string"
RANGES = "id long, workbook string, sheet string, r0 long, c0 int, r1 long, c1 int"
PAYLOAD = "id long, i long, j int, value string"


def grid(df):
    return {(r.row, r.col): r.value for r in df.collect()}


def sheet(spark):
    cells = spark.createDataFrame([("b", "s", r, c, f"{r}{c}", "string") for r in (1, 2, 3) for c in (1, 2)], CELLS)
    ranges = spark.createDataFrame([(1, "b", "s", 2, 1, 3, 1), (2, "b", "s", 3, 1, None, None)], RANGES)
    return cells, ranges


def test_second_append_goes_below_the_first(spark, small_dir, tmp_path):
    path = f"file://{tmp_path}/grid"
    first = sheet_jobs.range_append(spark, small_dir, path).count()
    second = sheet_jobs.range_append(spark, small_dir, path).count()
    assert first == second > 0
    assert spark.read.parquet(path).select("workbook", "sheet", "row", "col").distinct().count() == first + second


def test_empty_catalog_writes_no_snapshot(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/report_tasks.parquet").where("false").write.parquet(f"{tmp_path}/report_tasks.parquet")
    out = delivery.catalog_snapshot(spark, str(tmp_path), snapshot_path=f"{tmp_path}/snapshots")
    assert out.count() == 0 and not os.path.exists(f"{tmp_path}/snapshots")

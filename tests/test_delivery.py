import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from cadence.plans import delivery as plans
from tests.helpers import assert_same_rows, log_scans

ORACLE = ["table_append", "table_overwrite", "load_timestamp", "error_log_ingest", "metrics_ingest",
          "apply_task_updates", "display_format", "latest_output_per_dataset", "snapshot_retention",
          "retained_storage", "failure_enforcement", "catalog_snapshot"]


@pytest.mark.parametrize("name", ORACLE)
def test_matches_sql(spark, sf_dir, duck_sf, name):
    df = getattr(plans, name)(spark, sf_dir)
    assert_same_rows(df, duck_sf, getattr(plans, name.upper() + "_SQL"))


def test_daily_appends_read_only_their_day(spark, tmp_path, monkeypatch):
    # Made-up log with a repeated row, a late one and texts that are empty or span lines.
    rows = [(1, 7, dt.datetime(2024, 1, 1, 23, 59, 59), "a"), (2, 7, dt.datetime(2024, 1, 2), ""), (2, 7, dt.datetime(2024, 1, 2), ""),
            (3, 8, dt.datetime(2024, 1, 4, 12), "b\nc"), (4, None, dt.datetime(2024, 1, 1), None)]
    schema = "seq bigint, task_id bigint, error_timestamp timestamp_ntz, error string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/task_errors.parquet")
    appended = []
    append = plans.append_by_position

    def noted(df, name):
        appended.append((df.collect(), df._jdf.queryExecution().executedPlan().toString(), df.inputFiles()))
        append(df, name)

    monkeypatch.setattr(plans, "append_by_position", noted)
    out = plans.table_append(spark, str(tmp_path))
    assert Counter(map(tuple, out.collect())) == Counter(rows)
    assert [{r.seq for r in got} for got, _, _ in appended] == [{1, 4}, {2}, {3}]
    # The log itself is not read again, and days are compared before rows are read.
    assert not any("task_errors.parquet" in file for _, _, files in appended for file in files)
    assert all("GreaterThanOrEqual(day," in plan and "LessThan(day," in plan for _, plan, _ in appended)


def test_csv_export_reads_the_log_once(spark, tmp_path, monkeypatch):
    # Made-up tasks: two share a file, then one without a folder, without a file name, without errors, of another kind.
    tasks = [(1, "d", "a", "csv"), (2, "d", "a", "CSV"), (3, None, "b", "csv"), (4, "d", None, "csv"), (5, "d", "c", "csv"), (6, "d", "e", "excel")]
    spark.createDataFrame([(i, *t, None, None) for i, t in enumerate(tasks)], "extract_row bigint, id bigint, data_storage_id string, file_name string, "
                          "data_storage_type string, dynamic_name string, after_before string").write.parquet(f"{tmp_path}/report_tasks.parquet")
    at = dt.datetime(2024, 1, 1)
    errors = [(n, task, at, "", None) for n, task in enumerate([1, 2, 2, 3, 4, 6, None])]
    spark.createDataFrame(errors + errors[:2], "seq bigint, task_id bigint, error_timestamp timestamp_ntz, last_action string, run_type string").write.parquet(f"{tmp_path}/task_errors.parquet")
    ran = []
    checkpoint = plans.checkpoint
    monkeypatch.setattr(plans, "checkpoint", lambda df: ran.append(df) or checkpoint(df))
    listed = plans.csv_export(spark, str(tmp_path), root=f"{tmp_path}/files")
    assert sorted(map(tuple, listed.collect())) == [(1, "d", "a.csv", 1), (2, "d/2", "a.csv", 2), (3, "", "b.csv", 1)]
    assert log_scans(*ran, listed) == 1


def test_snapshot_rerun_replaces_partition(spark, small_dir, tmp_path):
    path = str(tmp_path / "snap")
    first = plans.catalog_snapshot(spark, small_dir, "2024-03-27 10:30:00", path).count()
    plans.catalog_snapshot(spark, small_dir, "2024-03-27 10:45:00", path)
    plans.catalog_snapshot(spark, small_dir, "2024-03-27 11:05:00", path)
    all_rows = spark.read.parquet(path)
    assert all_rows.count() == 2 * first

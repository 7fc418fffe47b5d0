import datetime as dt

import pytest

from cadence.operators import history as ops
from cadence.operators import shifts
from cadence.plans import history as plans
from tests.helpers import assert_same_rows

ORACLE = ["run_duration", "runtime_budget", "latest_errors", "error_digest", "recent_errors",
          "failure_status", "error_signatures", "top_error_signatures_daily", "failure_streaks",
          "time_to_recover", "runtime_anomalies", "budget_breaches", "run_outcome",
          "failure_rate_by_source", "empty_result_policy", "daily_ops_summary", "alert_rows",
          "owner_alert_digest", "runtime_shifts", "status_history", "task_health_scorecard"]


@pytest.mark.parametrize("name", ORACLE)
def test_matches_sql(spark, sf_dir, duck_sf, name):
    df = getattr(plans, name)(spark, sf_dir)
    assert_same_rows(df, duck_sf, getattr(plans, name.upper() + "_SQL"))


def test_budget_golden(spark):
    metrics = spark.createDataFrame(
        [(1, 600, None, None), (1, 601, None, None), (2, 700, None, None), (2, 800, 1, None)],
        "task_id bigint, data_retrieval_time bigint, data_storage_time bigint, file_storage_time bigint")
    ids = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    got = {r["id"]: r["budget"] for r in ops.runtime_budget(ids, metrics).collect()}
    assert got == {1: 1200, 2: 1500, 3: 1200}


def _errors(spark, rows):
    return spark.createDataFrame(
        rows, "seq bigint, task_id bigint, error_timestamp timestamp_ntz, run_type string, "
              "last_action string, error string")


def test_failure_status_golden(spark):
    day = dt.datetime(2024, 3, 27, 8)
    rows = []
    seq = 0
    for task, n_real, n_test_newer in [(1, 4, 0), (2, 5, 0), (3, 5, 10)]:
        for i in range(n_real):
            seq += 1
            rows.append((seq, task, day + dt.timedelta(minutes=i), "Automated", "Task Input", "boom"))
        for i in range(n_test_newer):
            seq += 1
            rows.append((seq, task, day + dt.timedelta(hours=1, minutes=i), "Testing", "Task Input", "boom"))
    cat = spark.createDataFrame([(1, "Operational", None), (2, "Operational", None), (3, "Operational", None),
                                 (4, "Cycle", None)], "id bigint, operational string, last_run timestamp_ntz")
    got = {r["id"]: r["new_status"]
           for r in ops.failure_status(cat, _errors(spark, rows), "2024-03-27 23:59:59").collect()}
    assert got == {1: "Paused", 2: "Disabled", 3: "Operational"}


def test_digest_keeps_text(spark):
    # made-up error text for the test, with trailing spaces and Unicode
    rows = [(1, 7, dt.datetime(2024, 1, 1, 1, 2, 3), None, "Task Input", "bad  \nline é  ")]
    out = ops.error_digest(_errors(spark, rows)).collect()[0]
    assert out["digest"] == "Action: Task Input\nError: bad  \nline é  \nTimestamp: 2024-01-01 01:02:03\n\n"
    assert out["n_errors"] == 1


def test_shift_of_run_times(spark):
    days = [dt.datetime(2024, 3, d) for d in range(1, 9)]
    # Task 1 slows down on the fifth day; task 2 never changes; task 3 ran on one day only.
    rows = [(1, d, 100 + i % 2 if i < 4 else 900 + i) for i, d in enumerate(days)] + [(2, d, 70) for d in days] + [(3, days[0], s) for s in (1, 2)]
    runs = spark.createDataFrame(rows, "task_id long, date timestamp_ntz, seconds long").selectExpr("task_id", "to_date(date) AS date", "seconds")
    out = {r.task_id: r for r in shifts.runtime_shifts(runs).collect()}
    assert set(out) == {1, 2}
    assert tuple(out[1])[1:7] == (dt.date(2024, 3, 5), 16, 4, 4, 100.5, 905.5)
    assert tuple(out[2])[1:] == (dt.date(2024, 3, 2), 0, 1, 7, 70.0, 70.0, 1.0)
    assert shifts.runtime_shifts(runs.where("false")).count() == 0

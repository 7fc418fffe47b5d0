"""Approximate jobs checked against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from cadence.operators import approx as ops
from cadence.operators.history import run_totals, signatures
from cadence.plans import approx as plans


def test_quantile_rank_error(spark, sf_dir):
    out = {r["task_id"]: r for r in plans.approx_runtime_quantiles(spark, sf_dir).collect()}
    runs = run_totals(spark.read.parquet(f"{sf_dir}/run_metrics.parquet").distinct())
    values = {}
    for r in runs.select("task_id", "total_seconds").collect():
        values.setdefault(r[0], []).append(r[1])
    for task, vals in values.items():
        vals.sort()
        n = len(vals)
        assert out[task]["n_runs"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = out[task][name]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (task, name)
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            assert any(lo <= r <= hi for r in ranks), (task, name, v)


def test_failing_tasks_within_five_percent(spark, sf_dir):
    out = plans.approx_failing_tasks_daily(spark, sf_dir)
    errors = spark.read.parquet(f"{sf_dir}/task_errors.parquet").dropDuplicates(["seq"])
    real = errors.where(F.coalesce(F.lower("run_type") != "testing", F.lit(True)))
    exact = {r[0]: (r[1], r[2]) for r in real.groupBy(F.to_date("error_timestamp")).agg(
        F.count(F.lit(1)), F.countDistinct("task_id")).collect()}
    got = {r["day"]: (r["n_errors"], r["failing_tasks"]) for r in out.collect()}
    assert set(got) == set(exact)
    for day, (n, tasks) in exact.items():
        assert got[day][0] == n
        assert abs(got[day][1] - tasks) <= 0.05 * tasks


def _check_heavy(out, counts, n):
    est = {r["signature"]: r["est_errors"] for r in out.collect()}
    for sig, c in counts.items():
        if c > 0.01 * n:
            assert sig in est
    for sig, e in est.items():
        assert counts[sig] >= 0.005 * n
        assert counts[sig] <= e <= counts[sig] + 0.005 * n


def test_top_signatures_bounds(spark, sf_dir):
    sig = signatures(spark.read.parquet(f"{sf_dir}/task_errors.parquet"))
    counts = {r[0]: r[1] for r in sig.groupBy("signature").count().collect()}
    _check_heavy(plans.approx_top_signatures(spark, sf_dir), counts, sum(counts.values()))


def test_misra_gries_on_skewed_keys(spark):
    # one key holds a third of the rows, the rest are spread thin
    rows = [("hot",)] * 3000 + [(f"k{i % 700}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "signature string").repartition(8)
    summary = {r["key"]: r["count"] for r in ops.misra_gries(df, "signature", 99).collect()}
    assert len(summary) <= 99
    assert 3000 - 9000 / 100 <= summary["hot"] <= 3000

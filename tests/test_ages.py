"""Age of report data against a walk over all runs that each report was built on. Small run logs are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from cadence.operators import ages
from cadence.plans import history, lineage


def plain_ages(runs, upstreams):
    """{run_id: (oldest run, its task, its start)}, from ``{run_id: (task_id, started_at)}``."""
    by_task = defaultdict(list)
    for run, (task, at) in runs.items():
        by_task[task].append((at, run))
    oldest = {}
    for at, run in sorted((at, run) for run, (_, at) in runs.items()):
        task = runs[run][0]
        earlier = [[e for e in by_task[u] if e[0] < at] for u in upstreams.get(task, ())]
        oldest[run] = min([(at, run), *(oldest[max(e)[1]] for e in earlier if e)])
    return {run: (first, runs[first][0], at) for run, (at, first) in oldest.items()}


def test_oldest_sources(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 3, 1, 10, 59, 58)
    # Many ties, also around the edges of hours and days.
    runs = {i: (rng.randint(1, 7), start + dt.timedelta(seconds=rng.choice([0, 1, 2, 3600, 86400]) + 3600 * rng.randint(0, 20))) for i in range(300)}
    upstreams = {1: {2, 3}, 2: {4}, 3: {4, 5}, 4: {6}, 6: {9}}
    log = spark.createDataFrame([(i, *r) for i, r in runs.items()], "run_id long, task_id long, started_at timestamp_ntz")
    edges = spark.createDataFrame([(t, u) for t, us in upstreams.items() for u in us], "id long, upstream_id long")
    found = ages.oldest_sources(log, ages.build_edges(log, edges)).collect()
    assert {r.run_id: (r.oldest.run_id, r.oldest.task_id, r.oldest.started_at) for r in found} == plain_ages(runs, upstreams)
    assert ages.oldest_sources(log.where("false"), ages.build_edges(log.where("false"), edges)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_data_age(spark, sf_dir, folder):
    data = f"{sf_dir}/../{folder}"
    loop = {r.id: r.cycle_group for r in lineage.dependency_cycles(spark, data).collect()}
    upstreams = defaultdict(set)
    for r in lineage.dependency_edges(spark, data).where("known").collect():
        if r.id not in loop or loop[r.id] != loop.get(r.upstream_id):
            upstreams[r.id].add(r.upstream_id)
    tasks = {r.id for r in spark.read.parquet(f"{data}/report_tasks.parquet").select("id").collect()}
    complete = {r.run_id for r in history.run_outcome(spark, data).where("complete").collect()}
    runs = {r.run_id: (r.task_id, r.started_at) for r in spark.read.parquet(f"{data}/task_runs.parquet").collect()
            if r.run_id in complete and (r.run_type or "").lower() != "testing" and r.task_id in tasks}
    latest = {}
    for run, (task, at) in runs.items():
        latest[task] = max(latest.get(task, (at, run)), (at, run))
    oldest = plain_ages(runs, upstreams)
    assert {tuple(r) for r in lineage.report_data_age(spark, data).collect()} == {(t, run, at, *oldest[run]) for t, (at, run) in latest.items()}

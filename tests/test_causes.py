"""Root causes against a search of every earlier error. Small logs are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from cadence.operators import causes
from cadence.plans import lineage

DAY = dt.timedelta(hours=24)


def plain_causes(errors, upstreams):
    """(cause, root, hops) of each error, found by looking at every error of its upstreams."""
    by_task = defaultdict(list)
    for seq, (task, at) in errors.items():
        by_task[task].append((at, seq))
    cause = {}
    for seq, (task, at) in errors.items():
        earlier = [e for u in upstreams.get(task, ()) if u != task for e in by_task[u] if at - DAY <= e[0] < at]
        cause[seq] = max(earlier)[1] if earlier else None
    out = {}
    for seq in errors:
        root, hops = seq, 0
        while cause[root] is not None:
            root, hops = cause[root], hops + 1
        out[seq] = (errors[seq][0], cause[seq], root, errors[root][0], hops)
    return out


def test_chains(spark):
    rng = random.Random(2)
    start = dt.datetime(2024, 3, 1, 10, 59, 58)
    # Seconds around hour edges, with many ties, and gaps of exactly a day and a second more.
    offsets = [0, 1, 2, 3, 3600, 3601, 86400, 86401, 90000]
    errors = {seq: (rng.randint(1, 5), start + dt.timedelta(seconds=rng.choice(offsets) + 86400 * rng.randint(0, 3))) for seq in range(300)}
    upstreams = {1: {2, 1}, 2: {3, 4}, 3: {1}, 4: {5}, 5: {9}}
    log = spark.createDataFrame([(s, t, at) for s, (t, at) in errors.items()], "seq long, task_id long, error_timestamp timestamp_ntz")
    edges = spark.createDataFrame([(t, u) for t, us in upstreams.items() for u in us], "id long, upstream_id long")
    out = causes.root_causes(causes.error_causes(log, edges)).collect()
    assert {r.seq: tuple(r)[1:] for r in out} == plain_causes(errors, upstreams) and len(out) == 300
    assert max(r.hops for r in out) > 3
    assert causes.root_causes(causes.error_causes(log.where("false"), edges)).count() == 0
    alone = causes.root_causes(causes.error_causes(log, edges.where("false"))).collect()
    assert all(r.root_seq == r.seq and r.hops == 0 for r in alone)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_failure_root_cause(spark, sf_dir, folder):
    data = f"{sf_dir}/../{folder}"
    first = {}
    for r in sorted(spark.read.parquet(f"{data}/report_tasks.parquet").select("id", "extract_row", "dependencies").collect(), key=lambda r: r.extract_row):
        first.setdefault(r.id, r.dependencies)
    tokens = {i: [t.strip() for t in (text or "").split(",")] for i, text in first.items()}
    upstreams = {i: {int(t) for t in ts if t.lstrip("+-").isdigit()} & first.keys() for i, ts in tokens.items()}
    errors = {r.seq: (r.task_id, r.error_timestamp) for r in spark.read.parquet(f"{data}/task_errors.parquet").collect()
              if (r.run_type or "").lower() != "testing"}
    out = {r.seq: tuple(r)[1:] for r in lineage.failure_root_cause(spark, data).collect()}
    assert out == plain_causes(errors, upstreams)

"""Ordered per-task jobs split by time bucket give the same answers as a
plain walk over each task's whole history."""

import datetime as dt

from cadence.operators import runs as run_ops


def _brute_history(rows):
    out = []
    by_task = {}
    for update_id, task_id, action, ts in sorted(set(rows)):
        status = run_ops.STATUS_ACTIONS.get(action.lower())
        if status:
            by_task.setdefault(task_id, []).append((ts, update_id, status))
    for task_id, items in by_task.items():
        items.sort()
        starts = [items[0]] + [b for a, b in zip(items, items[1:]) if a[2] != b[2]]
        for i, (ts, _, status) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            out.append((task_id, ts, status, nxt))
    return sorted(out, key=str)


def test_status_history_across_buckets(spark):
    t = dt.datetime
    rows = [
        (1, 7, "pause", t(2024, 1, 1, 9, 59, 59)),
        (2, 7, "Success", t(2024, 1, 1, 10, 0, 0)),
        (2, 7, "Success", t(2024, 1, 1, 10, 0, 0)),     # exact repeat
        (3, 7, "resume", t(2024, 1, 1, 12, 30, 0)),      # same status two hours later: merges
        (4, 7, "attempt", t(2024, 1, 1, 13, 0, 0)),      # not a status change
        (5, 7, "disable", t(2024, 1, 2, 0, 0, 0)),
        (7, 7, "pause", t(2024, 1, 2, 0, 0, 0)),         # same second, later id wins the order
        (6, 7, "success", t(2024, 1, 2, 0, 0, 0)),
        (8, 9, "request", t(2024, 1, 1, 8, 0, 0)),       # a task with no status change
        (9, 11, "disable", t(2024, 1, 3, 5, 0, 0)),
    ]
    updates = spark.createDataFrame(rows, "update_id bigint, task_id bigint, action string, updated_at timestamp_ntz")
    got = sorted(((r["task_id"], r["valid_from"], r["status"], r["valid_to"])
                  for r in run_ops.status_history(updates).collect()), key=str)
    assert got == _brute_history(rows)


def test_time_to_recover_across_buckets(spark):
    from cadence.operators import history as hist
    t = dt.datetime
    errors = [
        (1, 5, t(2024, 1, 1, 9, 10), "Automated"),
        (1, 5, t(2024, 1, 1, 9, 10), "Automated"),      # exact repeat
        (2, 5, t(2024, 1, 1, 9, 50), None),             # NULL run type counts
        (3, 5, t(2024, 1, 1, 10, 0), "TESTING"),        # test run: ignored
        (4, 5, t(2024, 1, 1, 10, 0), "Manual"),         # success at the same second is not later
        (5, 5, t(2024, 1, 2, 23, 59, 59), "Cycle"),     # next success two days on
        (6, 8, t(2024, 1, 1, 12, 0), "Automated"),      # never recovers
    ]
    updates = [
        (10, 5, "success", t(2024, 1, 1, 10, 0)),
        (10, 5, "success", t(2024, 1, 1, 10, 0)),       # exact repeat
        (11, 5, "Success", t(2024, 1, 1, 11, 30)),
        (12, 5, "pause", t(2024, 1, 2, 0, 0)),          # not a success
        (13, 5, "success", t(2024, 1, 4, 0, 0, 1)),
        (14, 8, "success", t(2024, 1, 1, 11, 59)),      # before the failure
    ]
    e = spark.createDataFrame(errors, "seq bigint, task_id bigint, error_timestamp timestamp_ntz, run_type string")
    u = spark.createDataFrame(updates, "update_id bigint, task_id bigint, action string, updated_at timestamp_ntz")
    got = {r["seq"]: (r["recovered_at"], r["seconds"]) for r in hist.time_to_recover(e, u).collect()}
    want = {}
    for seq, task, ts, run_type in set(errors):
        if (run_type or "").lower() == "testing":
            continue
        later = [w for _, tk, a, w in set(updates) if tk == task and a.lower() == "success" and w > ts]
        rec = min(later) if later else None
        want[seq] = (rec, int((rec - ts).total_seconds()) if rec else None)
    assert got == want

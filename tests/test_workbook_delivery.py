"""Workbooks that several tasks write, and changes between catalogs, against plain Python. Small rows are made up for the tests."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from cadence.operators import catalog as ops
from cadence.operators.graph import dependency_edges, layer_dag
from cadence.operators.runs import apply_task_updates
from cadence.plans import delivery, sheets
from cadence.plans.common import DEFAULT_AS_OF, load_catalog
from tests.helpers import log_scans


def test_workbook_delivery_reads_the_log_once(spark, small_dir, monkeypatch):
    ran = []
    for name in ("checkpoint", "write_table"):
        monkeypatch.setattr(sheets, name, lambda df, *args, run=getattr(sheets, name): ran.append(df) or run(df, *args))
    sheets.workbook_delivery(spark, small_dir)
    assert log_scans(*ran) == 1


def test_changes_turn_one_catalog_into_the_other(spark):
    schema = "id long, extract_row long, name string, at timestamp_ntz, cost decimal(18,4), on boolean"
    at, cost = dt.datetime(2024, 1, 2, 3, 4, 5, 6), decimal.Decimal("1.5")
    old = spark.createDataFrame([(1, 1, "same", at, cost, True), (2, 2, "a ", None, cost, None), (3, 3, "gone", at, None, False)], schema)
    new = spark.createDataFrame([(1, 9, "same", at, cost, True), (2, 2, "a", at, None, None), (4, 4, "born", None, cost, False)], schema)
    out = ops.catalog_changes(old, new)
    assert {tuple(r) for r in out.collect()} == {
        (2, "name", "update", "a ", "a"), (2, "at", "update", None, "2024-01-02 03:04:05.000006"), (2, "cost", "update", "1.5000", None),
        (3, "name", "delete", "gone", None), (3, "at", "delete", "2024-01-02 03:04:05.000006", None), (3, "on", "delete", "false", None),
        (4, "name", "insert", None, "born"), (4, "cost", "insert", None, "1.5000"), (4, "on", "insert", None, "false")}
    rows = lambda df: {tuple(r) for r in df.drop("extract_row").collect()}
    assert rows(ops.apply_changes(old, out)) == rows(new)
    assert rows(ops.apply_changes(new, out, undo=True)) == rows(old)


def test_catalog_changes(spark, small_dir):
    cat = {r.id: r.asDict() for r in load_catalog(spark, small_dir).collect()}
    state = {r.id: r for r in apply_task_updates(load_catalog(spark, small_dir), spark.read.parquet(f"{small_dir}/task_updates.parquet"), DEFAULT_AS_OF).collect()}
    want = {}
    for i, old in cat.items():
        new = {**old, "operational": state[i].status, "last_run": state[i].last_run, "last_attempt": state[i].last_attempt}
        before, after = old["last_run"] is not None, (state[i].status or "").lower() != "non-operational"
        change = {(False, True): "insert", (True, False): "delete", (True, True): "update"}.get((before, after))
        for c in old.keys() - {"id", "extract_row"}:
            if (old[c] if before else None) != (new[c] if after else None):
                want[i, c] = change
    out = delivery.catalog_changes(spark, small_dir).collect()
    assert {(r.id, r.column_name): r.change for r in out} == want and len(out) == len(want) > 50

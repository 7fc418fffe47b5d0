"""Tables named by stored SQL. The texts are made up for the tests."""

import pytest

from cadence.plans import lineage

SCRIPTS = {
    "SELECT o.x FROM Orders o JOIN `we ird`.`T,1` ON 1 = 1 -- FROM hidden": {("orders", "read"), ("we ird.t.1", "read")},
    "SELECT 'FROM a' FROM x.y WHERE k IN (SELECT k FROM z) AND EXISTS (SELECT 1 FROM w)": {("x.y", "read"), ("z", "read"), ("w", "read")},
    "WITH a AS (SELECT * FROM t), b AS (SELECT * FROM a) SELECT (SELECT max(k) FROM b) FROM b, c": {("t", "read"), ("c", "read")},
    # A definition does not see itself, and its name ends with the statement.
    "WITH t AS (SELECT * FROM t) SELECT * FROM t; SELECT * FROM u": {("t", "read"), ("u", "read")},
    "SELECT * FROM (WITH q AS (SELECT 1) SELECT * FROM q) JOIN q ON true": {("q", "read")},
    "CREATE TABLE IF NOT EXISTS n AS SELECT * FROM o WHERE c LIKE '%;%'; INSERT INTO n SELECT * FROM p;": {("n", "write"), ("o", "read"), ("p", "read")},
    "DROP TABLE a; ALTER TABLE b ADD COLUMNS (x int); TRUNCATE TABLE c; DELETE FROM d WHERE k = 1": {(t, "write") for t in "abcd"},
    "MERGE INTO t USING s ON t.a = s.a WHEN MATCHED THEN DELETE": {("t", "write"), ("s", "read")},
    "INSERT INTO t SELECT * FROM t": {("t", "write"), ("t", "read")},
    "SELECT * FROM good; SELEC bad FROM other": set(),
    "SELECT 1; SELECT * FROM range(3)": set(),
    "": set(),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_targets_are_written(spark, sf_dir, folder):
    data = f"{sf_dir}/../{folder}"
    out = lineage.table_lineage(spark, data)
    assert out.count() == out.distinct().count() > 0
    written = {(r.id, r.table_name) for r in out.where("access = 'write'").collect()}
    for t in lineage.load_catalog(spark, data).collect():
        if (t.data_source or "").lower() in ("sql", "csv", "google sheets") and (t.data_storage_type or "").lower() in ("data warehouse", "postgres") and t.data_storage_id:
            assert (t.id, t.data_storage_id.lower()) in written

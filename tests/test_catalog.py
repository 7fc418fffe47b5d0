import pytest
from pyspark.sql import functions as F

from cadence.operators import catalog as ops
from cadence.plans import catalog as plans
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("name", ["first_per_key", "classify_tasks", "catalog_ingest",
                                  "catalog_validation_report"])
def test_matches_sql(spark, sf_dir, duck_sf, name):
    df = getattr(plans, name)(spark, sf_dir)
    assert_same_rows(df, duck_sf, getattr(plans, name.upper() + "_SQL"))


def test_first_per_key_ignores_later_copies(spark):
    rows = [(1, 3, "Paused"), (1, 1, "Operational"), (1, 2, "Disabled"), (2, 4, None)]
    df = spark.createDataFrame(rows, "id bigint, extract_row bigint, operational string")
    got = {r["id"]: (r["extract_row"], r["operational"], r["copies"])
           for r in ops.first_per_key(df).collect()}
    assert got == {1: (1, "Operational", 2), 2: (4, None, 0)}


def test_header_rule_examples(spark):
    df = spark.createDataFrame([(1, "NAMEX"), (2, "OWNERX"), (3, "EXPORT"), (4, "MAX_INDEX")],
                               "position int, raw string")
    got = [r["clean"] for r in ops.normalize_header_table(df).orderBy("position").collect()]
    assert got == ["name", "owner", "export", "ma_inde"]


def test_normalize_columns_raises_on_collision(spark):
    df = spark.createDataFrame([(1, 2)], "OWNERX int, owner int")
    with pytest.raises(ValueError):
        ops.normalize_columns(df)


def test_ingest_quarantines(spark, small_dir, tmp_path):
    out = str(tmp_path / "ingest")
    clean = plans.catalog_ingest(spark, small_dir, out)
    raw = spark.read.parquet(f"{small_dir}/report_tasks.parquet")
    repeated = spark.read.parquet(f"{out}/repeated")
    assert clean.count() + repeated.count() == raw.count()
    assert clean.select("id").distinct().count() == clean.count()
    bad = spark.read.parquet(f"{out}/unschedulable")
    assert bad.count() == clean.where(~F.col("schedulable")).count()

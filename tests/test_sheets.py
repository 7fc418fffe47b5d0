import pytest
from pyspark.sql import functions as F
from cadence.plans import sheets as plans
from tests.helpers import assert_same_rows

ORACLE = ["range_read", "sheet_profile"]


@pytest.mark.parametrize("name", ORACLE)
def test_matches_sql(spark, sf_dir, duck_sf, name):
    df = getattr(plans, name)(spark, sf_dir)
    assert_same_rows(df, duck_sf, getattr(plans, name.upper() + "_SQL"))


def test_range_extent_matches_sql(spark, sf_dir, duck_sf):
    df = plans.range_extent(spark, sf_dir)
    assert_same_rows(df, duck_sf, plans.RANGE_EXTENT_SQL,
                     ["workbook", "sheet", "n_rows", "width", "end_row", "end_col"])


def _grid(spark, rows, cols):
    cells = [("w", "s", r, c, f"{r}-{c}", "string") for r in range(1, rows + 1) for c in range(1, cols + 1)]
    return spark.createDataFrame(cells, "workbook string, sheet string, row bigint, col int, value string, kind string")


def _ranges(spark, r0, c0, r1, c1):
    return spark.createDataFrame([(1, "w", "s", r0, c0, r1, c1)],
                                 "id bigint, workbook string, sheet string, r0 bigint, c0 int, r1 bigint, c1 int")

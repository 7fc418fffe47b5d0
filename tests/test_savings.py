from decimal import Decimal

from pyspark.sql import functions as F

from cadence.operators.savings import hours_saved, savings_report
from cadence.plans import savings as plans
from tests.helpers import assert_same_rows


def test_savings_report_matches_sql(spark, sf_dir, duck_sf):
    df = plans.savings_report(spark, sf_dir)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string", "string", "int", "decimal(28,2)", "decimal(38,2)", "decimal(38,2)", "decimal(38,2)"]
    assert_same_rows(df, duck_sf, plans.SAVINGS_REPORT_SQL)


def test_hours_saved_matches_sql(spark, sf_dir, duck_sf):
    assert_same_rows(plans.hours_saved(spark, sf_dir), duck_sf, plans.HOURS_SAVED_SQL)


def _six_tasks(spark):
    rows = [(i, r, "owner_a", "Sales", "Operational", Decimal("50.0000"))
            for i, r in enumerate(["Hourly", "Daily", "Weekly", "Bi-Weekly", "Monthly", "Yearly"])]
    return spark.createDataFrame(
        rows, "id bigint, manual_recurrence string, owner string, department string, "
              "operational string, manual_time decimal(18,4)")


def test_weekly_hours_rounded_per_task(spark):
    got = {r["manual_recurrence"]: r["weekly_hours"] for r in hours_saved(_six_tasks(spark)).collect()}
    assert got == {"Hourly": Decimal("33.33"), "Daily": Decimal("4.17"), "Weekly": Decimal("0.83"),
                   "Bi-Weekly": Decimal("0.42"), "Monthly": Decimal("0.21"), "Yearly": None}


def test_savings_report_totals(spark):
    pay = spark.createDataFrame([("owner_a", 21)], "owner string, pay int")
    row = savings_report(_six_tasks(spark), pay).collect()[0]
    assert row["weekly_hours"] == Decimal("38.96")
    assert row["weekly_cost"] == Decimal("818.16")
    assert row["yearly_hours"] == Decimal("2025.92")
    assert row["yearly_cost"] == Decimal("42544.32")


def test_owner_pay_default_and_null(spark):
    tasks = _six_tasks(spark).withColumn("owner", F.when(F.col("id") < 3, F.lit("x")))
    pay = spark.createDataFrame([("owner_a", 21)], "owner string, pay int")
    got = {r["owner"]: r["pay"] for r in savings_report(tasks, pay).collect()}
    assert got == {"x": 15, None: None}

"""Time and money saved by automating reports.

Each catalog task records how many minutes a manual run took and how often
it was run by hand. Weekly hours saved are ``minutes / 60`` times runs per
week, rounded to cents of an hour per task before any summing, in exact
decimal arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Manual runs per week for each manual recurrence (matched case-sensitively).
RUNS_PER_WEEK = {
    "Hourly": Decimal("40"),
    "Daily": Decimal("5"),
    "Weekly": Decimal("1"),
    "Bi-Weekly": Decimal("0.5"),
    "Monthly": Decimal("0.25"),
}
#: Hourly pay of any owner missing from the pay table.
DEFAULT_PAY = 15
#: Weeks in a year for the yearly figures.
WEEKS_PER_YEAR = 52
#: Statuses whose tasks do not count towards savings (compared exactly).
EXCLUDED_STATUSES = ("Non-Operational", "Cycle")


def weekly_hours(manual_time: Column, manual_recurrence: Column) -> Column:
    """Hours a week saved by one task, rounded half up to 2 places; NULL for
    an unknown recurrence."""
    factor = F.lit(None).cast("decimal(4,2)")
    for name, runs in reversed(list(RUNS_PER_WEEK.items())):
        factor = F.when(manual_recurrence == name, F.lit(runs).cast("decimal(4,2)")).otherwise(factor)
    return F.round(manual_time * factor / F.lit(Decimal(60)), 2)


def savings_rows(cat: DataFrame) -> DataFrame:
    """Catalog tasks that count towards savings, with their ``weekly`` hours.

    A task counts when it has a department and a status other than exactly
    Non-Operational or Cycle; a NULL status does not count.
    """
    return (cat.where(F.col("department").isNotNull() & F.col("operational").isNotNull()
                      & ~F.col("operational").isin(*EXCLUDED_STATUSES))
            .withColumn("weekly", weekly_hours(F.col("manual_time"), F.col("manual_recurrence"))))


def hours_saved(cat: DataFrame) -> DataFrame:
    """Manual minutes and weekly hours saved per manual recurrence, owner
    and department (NULLs form their own groups)."""
    return (savings_rows(cat)
            .groupBy("manual_recurrence", "owner", "department")
            .agg(F.sum("manual_time").cast("decimal(28,4)").alias("manual_minutes"),
                 F.sum("weekly").cast("decimal(28,2)").alias("weekly_hours")))


def pay_of(owner: Column, rate: Column) -> Column:
    """The owner's listed pay, :data:`DEFAULT_PAY` when not listed, NULL
    without an owner."""
    return F.when(owner.isNotNull(), F.coalesce(rate, F.lit(DEFAULT_PAY))).cast("int")


def savings_report(cat: DataFrame, pay_rates: DataFrame) -> DataFrame:
    """Weekly and yearly hours and pay saved per owner and department.

    Owners match the pay table exactly (case and spaces count). There is one
    grouping set and so no subtotal rows.
    """
    rates = pay_rates.select(F.col("owner").alias("_owner"), F.col("pay").alias("_rate"))
    rows = (savings_rows(cat)
            .join(rates, F.col("owner") == F.col("_owner"), "left")
            .withColumn("pay", pay_of(F.col("owner"), F.col("_rate"))))
    grouped = rows.groupBy("owner", "department", "pay").agg(
        F.sum("weekly").cast("decimal(28,2)").alias("weekly_hours"))
    weekly_cost = (F.col("weekly_hours") * F.col("pay")).cast("decimal(38,2)")
    return grouped.select(
        "owner", "department", "pay", "weekly_hours",
        weekly_cost.alias("weekly_cost"),
        (F.col("weekly_hours") * WEEKS_PER_YEAR).cast("decimal(38,2)").alias("yearly_hours"),
        (weekly_cost * WEEKS_PER_YEAR).cast("decimal(38,2)").alias("yearly_cost"))

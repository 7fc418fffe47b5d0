"""When a task's run time changed for good, by a rank test over all its runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds of run time that are ranked together in one window.
BAND = 64


def _twice_ranks(counts: DataFrame) -> DataFrame:
    """``(task_id, seconds, rank2)``: twice the mean rank of each run time of a task.

    ``counts`` has ``task_id``, ``seconds`` and ``n``. Run times are ranked band by
    band, so that a task with very many different ones is not sorted in one task.
    """
    values = counts.groupBy("task_id", "seconds").agg(F.sum("n").alias("n")).withColumn("band", F.floor(F.col("seconds") / BAND))
    lower = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    bands = values.groupBy("task_id", "band").agg(F.sum("n").alias("n")).select(
        "task_id", "band", F.coalesce(F.sum("n").over(lower("task_id").orderBy("band")), F.lit(0)).alias("below"))
    within = F.coalesce(F.sum("n").over(lower("task_id", "band").orderBy("seconds")), F.lit(0))
    return values.withColumn("within", within).join(bands, ["task_id", "band"]).select(
        "task_id", "seconds", (2 * (F.col("below") + F.col("within")) + F.col("n") + 1).alias("rank2"))


def runtime_shifts(runs: DataFrame) -> DataFrame:
    """The date that best parts each task's runs into slower and faster ones.

    ``runs`` has ``task_id``, ``date`` and ``seconds``. For a date, ``u`` is the
    number of pairs of an earlier and a later run in which the later one took
    longer, less those in which it was shorter. It follows from the ranks of the
    earlier runs, without forming pairs. ``shift_date`` has the greatest absolute
    ``u``, the first such date for ties; ``p_value`` bounds the chance of such a
    shift without a cause. Tasks with runs on one date only are left out.
    """
    counts = runs.groupBy("task_id", "date", "seconds").agg(F.count(F.lit(1)).alias("n"))
    days = counts.join(_twice_ranks(counts), ["task_id", "seconds"]).groupBy("task_id", "date").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("rank2")).alias("rank2"))
    whole = Window.partitionBy("task_id")
    before = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    parted = days.select("task_id", "date", F.sum("n").over(whole).alias("total"), F.sum("n").over(before).alias("n_before"),
                         F.sum("rank2").over(before).alias("rank2")).where("n_before IS NOT NULL")
    u = F.col("n_before") * (F.col("total") + 1) - F.col("rank2")
    best = parted.withColumn("u", u).groupBy("task_id").agg(
        F.min(F.struct((-F.abs("u")).alias("order"), F.col("date").alias("shift_date"), "u", "n_before", "total")).alias("best")).select("task_id", "best.*")
    early = F.col("date") < F.col("shift_date")
    medians = counts.join(best.select("task_id", "shift_date"), "task_id").groupBy("task_id").agg(
        F.percentile("seconds", F.lit(0.5), F.when(early, F.col("n")).otherwise(0)).alias("median_before"),
        F.percentile("seconds", F.lit(0.5), F.when(early, 0).otherwise(F.col("n"))).alias("median_after"))
    n = F.col("total").cast("double")
    chance = 2 * F.exp(-6 * F.pow(F.col("u").cast("double"), F.lit(2.0)) / (n * n * n + n * n))
    return best.join(medians, "task_id").select(
        "task_id", "shift_date", "u", "n_before", (F.col("total") - F.col("n_before")).alias("n_after"),
        "median_before", "median_after", F.least(F.lit(1.0), chance).alias("p_value"))

"""Tracing failures upstream: which earlier failure each error follows from.

An error's cause is the latest error among the task's upstreams shortly before
it. One task may own a large share of all errors and be upstream of many others,
so the lookup never orders a task's whole history: it runs per task and hour,
and one row per task and hour carries the latest error over to later hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import checkpoint


def latest_before(asked: DataFrame, known: DataFrame) -> DataFrame:
    """``(asked, node, at, latest)``: the latest of the ``known`` events of a node before each question about it.

    ``asked`` has ``node``, ``at`` (a whole number, microseconds) and ``asked``,
    ``known`` has ``node``, ``at`` and ``seq``. ``latest`` is a struct of ``at``
    and ``seq``, the greatest that is strictly earlier, or NULL.
    """
    events = asked.select("node", "at", "asked", F.lit(None).cast("struct<at: long, seq: long>").alias("event")).unionByName(
        known.select("node", "at", F.lit(None).cast("long").alias("asked"), F.struct("at", "seq").alias("event"))).withColumn(
        "hour", F.floor(F.col("at") / 3_600_000_000))
    earlier_hours = Window.partitionBy("node").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy("node", "hour").agg(F.max("event").alias("last")).select("node", "hour", F.max("last").over(earlier_hours).alias("before"))
    same_hour = Window.partitionBy("node", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    return events.withColumn("latest", F.max("event").over(same_hour)).where("asked IS NOT NULL").join(before, ["node", "hour"]).select(
        "asked", "node", "at", F.coalesce("latest", "before").alias("latest"))


def error_causes(errors: DataFrame, edges: DataFrame, hours: int = 24) -> DataFrame:
    """``(seq, task_id, cause_seq)`` for every error.

    ``errors`` has ``seq``, ``task_id`` and ``error_timestamp``, without repeats;
    ``edges`` are ``(id, upstream_id)``. The cause is the upstream error with the
    greatest time, then ``seq``, that is earlier and at most ``hours`` back.
    """
    at = F.unix_micros(F.col("error_timestamp").cast("timestamp"))
    log = errors.select("seq", "task_id", at.alias("at"))
    own = edges.where("id <> upstream_id").select(F.col("id").alias("task_id"), F.col("upstream_id").alias("node")).distinct()
    asked = log.join(own, "task_id").select("node", "at", F.col("seq").alias("asked"))
    known = log.join(own.select(F.col("node").alias("task_id")).distinct(), "task_id", "left_semi").select(F.col("task_id").alias("node"), "at", "seq")
    latest = latest_before(asked, known).where(F.col("latest.at") >= F.col("at") - hours * 3_600_000_000)
    causes = latest.groupBy(F.col("asked").alias("seq")).agg(F.max("latest").alias("cause"))
    return log.join(causes, "seq", "left").select("seq", "task_id", F.col("cause.seq").alias("cause_seq"))


def root_causes(causes: DataFrame) -> DataFrame:
    """``(seq, task_id, cause_seq, root_seq, root_task_id, hops)``: where each chain of causes begins.

    Each round every error points twice as far up its chain, so the number of
    rounds grows with the logarithm of the longest chain.
    """
    causes = checkpoint(causes)
    # Roots point nowhere and are left out of the rounds.
    open_ = causes.where("cause_seq IS NOT NULL").select("seq", F.col("cause_seq").alias("next"), F.lit(1).alias("hops"))
    while True:
        further = open_.select(F.col("seq").alias("next"), F.col("next").alias("_next"), F.col("hops").alias("_hops"))
        step = checkpoint(open_.join(further, "next", "left").select(
            "seq", F.coalesce("_next", "next").alias("next"), (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"), F.col("_next").isNull().alias("ended")))
        if step.where("NOT ended").isEmpty():
            break
        open_ = step.drop("ended")
    roots = causes.select(F.col("seq").alias("root_seq"), F.col("task_id").alias("root_task_id"))
    found = causes.join(step.select("seq", "next", "hops"), "seq", "left").withColumn("root_seq", F.coalesce("next", "seq"))
    return found.join(roots, "root_seq").select("seq", "task_id", "cause_seq", "root_seq", "root_task_id", F.coalesce("hops", F.lit(0)).cast("int").alias("hops"))

"""How old the data behind a report is, traced through the runs it was built on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.causes import latest_before
from cadence.session import checkpoint


def build_edges(runs: DataFrame, edges: DataFrame) -> DataFrame:
    """``(run_id, built_on)``: for each run the latest earlier run of each upstream of its task.

    ``runs`` has ``run_id``, ``task_id`` and ``started_at``; ``edges`` are
    ``(id, upstream_id)``. Of runs that started together the greatest ``run_id``
    counts as the latest. An upstream without an earlier run adds nothing.
    """
    log = runs.select("run_id", "task_id", F.unix_micros(F.col("started_at").cast("timestamp")).alias("at"))
    upstreams = edges.select(F.col("id").alias("task_id"), F.col("upstream_id").alias("node")).distinct()
    asked = log.join(upstreams, "task_id").select("node", "at", F.col("run_id").alias("asked"))
    known = log.select(F.col("task_id").alias("node"), "at", F.col("run_id").alias("seq"))
    return latest_before(asked, known).where("latest IS NOT NULL").select(F.col("asked").alias("run_id"), F.col("latest.seq").alias("built_on"))


def oldest_sources(runs: DataFrame, built: DataFrame) -> DataFrame:
    """``(run_id, task_id, started_at, oldest)``: the run that started first among each run and all it builds on.

    ``oldest`` is a struct of ``started_at``, ``run_id`` and ``task_id``; ties go
    to the smallest ``run_id``. Each round passes on only what the last one
    changed, so there are as many rounds as the longest chain of runs has steps
    and one row per run, however many ways lead to it. ``built`` must have no
    cycles, which holds as runs build on earlier ones.
    """
    built = checkpoint(built)
    state = checkpoint(runs.select("run_id", "task_id", "started_at", F.struct("started_at", "run_id", "task_id").alias("oldest"), F.lit(True).alias("changed")))
    while True:
        news = state.where("changed").select(F.col("run_id").alias("built_on"), F.col("oldest").alias("_oldest"))
        found = built.join(news, "built_on").groupBy("run_id").agg(F.min("_oldest").alias("_oldest"))
        older = F.coalesce(F.col("_oldest") < F.col("oldest"), F.lit(False))
        state = checkpoint(state.join(found, "run_id", "left").select(
            "run_id", "task_id", "started_at", F.when(older, F.col("_oldest")).otherwise(F.col("oldest")).alias("oldest"), older.alias("changed")))
        if state.where("changed").isEmpty():
            return state.drop("changed")

"""Delivered files and their retention.

A dataset keeps its five newest daily generations: the distinct dates of its
snapshots, newest first. A day without a file ages nothing, and all files of
a kept day stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Daily generations a dataset keeps.
GENERATIONS = 5


def latest_output_per_dataset(files: DataFrame) -> DataFrame:
    """Newest file of every dataset (ties by greatest file id) and the
    dataset's file count. An aggregate, so a huge dataset is combined
    map-side."""
    best = files.groupBy("dataset").agg(
        F.max(F.struct("snapshot_ts", "file_id", "file_name")).alias("_best"),
        F.count(F.lit(1)).alias("n_files"))
    return best.select("dataset", F.col("_best.file_id").alias("file_id"),
                       F.col("_best.snapshot_ts").alias("snapshot_ts"),
                       F.col("_best.file_name").alias("file_name"), "n_files")


def generations(files: DataFrame, keep: int = GENERATIONS) -> DataFrame:
    """``(dataset, day, generation)`` for each dataset's ``keep`` newest days.

    Ranks one row per (dataset, day), so the window never holds a dataset's
    files, only its distinct days.
    """
    days = files.select("dataset", F.to_date("snapshot_ts").alias("day")).distinct()
    w = Window.partitionBy("dataset").orderBy(F.col("day").desc())
    return (days.withColumn("generation", F.row_number().over(w).cast("int"))
            .where(F.col("generation") <= keep))


def snapshot_retention(files: DataFrame, keep: int = GENERATIONS) -> DataFrame:
    """The files to keep, with their generation (1 = newest day)."""
    kept = generations(files, keep)
    return (files.withColumn("day", F.to_date("snapshot_ts"))
            .join(kept, ["dataset", "day"])
            .select("file_id", "dataset", "snapshot_ts", "generation"))


def retained_storage(files: DataFrame, keep: int = GENERATIONS) -> DataFrame:
    """Files and bytes each dataset keeps and frees under the retention rule."""
    kept = generations(files, keep).select("dataset", "day", F.lit(True).alias("_kept"))
    t = files.withColumn("day", F.to_date("snapshot_ts")).join(kept, ["dataset", "day"], "left")
    is_kept = F.coalesce(F.col("_kept"), F.lit(False))
    size = F.coalesce(F.col("bytes"), F.lit(0))
    return t.groupBy("dataset").agg(
        F.count_if(is_kept).alias("kept_files"),
        F.sum(F.when(is_kept, size).otherwise(0)).cast("bigint").alias("kept_bytes"),
        F.count_if(~is_kept).alias("freed_files"),
        F.sum(F.when(~is_kept, size).otherwise(0)).cast("bigint").alias("freed_bytes"))

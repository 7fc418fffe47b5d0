"""Stream sources and sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing folder (or one Parquet file).

    The schema is taken from the files present now and then fixed, as a
    streaming source requires. A single file is matched through a glob on its
    folder, since the file source only lists folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not os.path.isdir(path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def event_time(column: str) -> F.Column:
    """A naive timestamp as the zoned timestamp watermarks need."""
    return F.col(column).cast("timestamp")


def batch_time() -> F.Column:
    """The micro-batch's write time, as naive local time."""
    return F.current_timestamp().cast("timestamp_ntz")


def changelog_writer(path: str):
    """A ``foreachBatch`` function that stores each micro-batch's updated
    rows under ``path/batch_id=<n>``. Rewriting a replayed batch replaces its
    own folder, so replays after a failure leave no duplicates."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current value of every key in a changelog: its row from the newest
    batch. An aggregate, so it runs map-side combined."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

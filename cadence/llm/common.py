"""Helpers shared by the corpus operators."""

from __future__ import annotations

from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.session import new_output_path


#: Folders that :func:`store` made in this thread since the last :func:`drop_stored`.
_stored: ContextVar[tuple[str, ...]] = ContextVar("stored", default=())


def store(df: DataFrame, name: str, result: bool = False) -> DataFrame:
    """``df`` written as Parquet to a fresh folder of the shared checkpoint
    folder and read back. Later steps then start from the written rows, also
    after an executor is lost. A ``result`` outlives :func:`drop_stored`."""
    path = new_output_path(df.sparkSession, name)
    if not result:
        _stored.set((*_stored.get(), path))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_stored(spark: SparkSession, needed: DataFrame) -> None:
    """Delete the tables that :func:`store` made in this thread, but for
    results and what ``needed`` reads. Call it once everything computed from
    them has been written."""
    read = needed.inputFiles()
    kept = []
    for path in _stored.get():
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        if any(f"/{folder.getName()}/" in file for file in read):
            kept.append(path)
        else:
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _stored.set(tuple(kept))


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that names inside it cannot
    clash with the columns that an operator adds."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns])


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def number_within(df: DataFrame, keys: list[str], row: str, name: str, buckets: int = 64) -> DataFrame:
    """Gapless numbers from 0 inside each group of ``keys``.

    ``row`` is a stored unique row number. Each group is cut into ``buckets``
    by it and numbered bucket by bucket, so a group that holds a large share
    of all rows is never sorted in one task. ``keys`` must have few distinct
    values, as one count row per key and bucket is kept.
    """
    part = df.withColumn("_bucket", F.pmod(F.col(row), F.lit(buckets)))
    by = [*keys, "_bucket"]
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (part.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
               .select(*by, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    local = F.row_number().over(Window.partitionBy(*by).orderBy(row)) - 1
    return (part.withColumn("_local", local).join(offsets, by)
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_offset"))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row per ``key`` and how many ``rows`` have it.

    Groups that hold over a thousandth of all rows, fewer than a thousand by
    that rule, are broadcast, so that none of them lands in one task. Both
    tables must be stored, as each is read twice.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * 1000 > total
    hot = F.broadcast(groups.where(large))
    spread = rows.join(hot, key)
    return spread.unionByName(rows.join(hot.select(key), key, "left_anti").join(groups.where(~large), key))

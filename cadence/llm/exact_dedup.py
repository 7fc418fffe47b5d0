"""Exact duplicates by radix partitioning, most significant bytes first.

Documents are dealt into groups by their length and first bytes, and each
group is split again by the bytes that follow, with wider steps each time. A
group is finished when it has one document or when its texts have ended; its
texts are then equal byte for byte, without any digest. Only unfinished groups
are carried on, which are the copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import store, whole_row
from cadence.sources.tables import read_table

#: Bytes compared in the first split, and how much wider each further one is.
FIRST_BYTES = 64
WIDER = 64


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                keep: list[str] | None = None) -> DataFrame:
    """The group of equal texts that each row belongs to.

    Returns ``doc`` (a struct of the columns in ``keep``, all by default),
    ``text_sha256``, ``keep_id`` (largest ``key`` of the group), ``group_size``
    and ``kept``, true for one row of each group, that with the largest
    ``key``. Null texts equal empty ones. Of repeated rows one is kept. Null
    keys come before all others. An empty table gives an empty result.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    kept_columns = whole_row(docs if keep is None else docs.select(*[f"`{c}`" for c in keep]))
    rows = docs.select(kept_columns.alias("doc"), F.col(f"`{key}`").alias("id"), body.alias("bytes"),
                       F.sha2(body, 256).alias("text_sha256"), F.length(body).alias("n_bytes"),
                       F.substring(body, 1, FIRST_BYTES).alias("part"))
    split = ["n_bytes", "part"]
    shared = (docs.select(F.length(body).alias("n_bytes"), F.substring(body, 1, FIRST_BYTES).alias("part"))
              .groupBy(*split).agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    # A sort-merge join whose large partitions adaptive execution can split.
    first = store(rows.join(shared, split, "left").select(
        "doc", "id", "text_sha256", *split, F.when(F.col("n") > 1, F.col("bytes")).alias("bytes"),
        F.monotonically_increasing_id().alias("row")), "copies")
    result = ["doc", "text_sha256", "keep_id", "group_size", "kept"]
    done = [first.where("bytes IS NULL").select(
        "doc", "text_sha256", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))]
    open_, seen, width = first.where("bytes IS NOT NULL"), FIRST_BYTES, FIRST_BYTES * WIDER
    while not open_.isEmpty():
        dealt = open_.withColumn("next", F.substring(F.col("bytes"), seen + 1, width))
        by = [*split, "next"]
        groups = dealt.groupBy(*by).agg(
            F.count(F.lit(1)).alias("group_size"), F.min("row").alias("new_group"),
            F.max(F.struct("id", "row")).alias("last"))
        seen, width = seen + width, width * WIDER
        ended = (F.col("group_size") == 1) | (F.col("n_bytes") <= seen)
        state = store(dealt.join(groups, by).select(
            "doc", "id", "text_sha256", "n_bytes", "row", F.col("new_group").alias("group"), "group_size", "last",
            F.when(~ended, F.col("bytes")).alias("bytes")), "copies")
        done.append(state.where("bytes IS NULL").select(
            "doc", "text_sha256", F.col("last.id").alias("keep_id"), "group_size",
            (F.col("row") == F.col("last.row")).alias("kept")))
        open_, split = state.where("bytes IS NOT NULL").drop("group_size", "last"), ["group"]
    return reduce(DataFrame.unionByName, [x.select(*result) for x in done])


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of equal texts, with its own columns."""
    return copy_groups(docs, key, text).where("kept").select("doc.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, dropped ones included."""
    out = copy_groups(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return out.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")

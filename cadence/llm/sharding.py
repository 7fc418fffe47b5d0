"""Dealing documents to shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import number_within, store
from cadence.sources.tables import read_table


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """Shard (0 to ``len(weights) - 1``) of each key.

    Every shard draws a number from the hash of (key, shard); the smallest
    ``-ln(draw) / weight`` wins, which gives each shard a share of the keys in
    proportion to its weight. A new shard adds one more draw and leaves the
    others as they are, so rows only ever move into it. A null key counts as a
    key of its own; shards of weight 0 get nothing.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("weights must be non-negative, one of them positive")
    text = F.coalesce(F.concat(F.lit("k"), key.cast("string")), F.lit("null"))

    def cost(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
        return F.struct((-F.ln(draw) / F.lit(float(weight))).alias("cost"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[cost(s, w) for s, w in enumerate(weights) if w > 0]))["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float], key: str = "doc_id",
                    text: str = "text", next_weight: float = 1.0) -> DataFrame:
    """The shard of every row and its gapless place there.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` (from 0 in each shard) and ``grown_shard`` (the shard
    once another one of ``next_weight`` joins). Null texts have size 1 and the
    checksum of an empty text. Rows with equal keys share a shard and get
    slots of their own. An empty table gives an empty result; other columns
    are ignored.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    id_ = F.col(f"`{key}`")
    placed = store(docs.select(
        id_.alias("key"),
        (F.octet_length(body).cast("long") + 1).alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        rendezvous(id_, weights).alias("shard"),
        rendezvous(id_, [*weights, next_weight]).alias("grown_shard"),
        F.monotonically_increasing_id().alias("_row")), "shards")
    return number_within(placed, ["shard"], "_row", "slot", buckets=1024).select(
        F.col("key").alias(key), "size", "text_crc32", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to eight equal shards by their id."""
    out = shard_documents(read_table(spark, data_dir, "documents"), [1.0] * 8)
    return out.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")

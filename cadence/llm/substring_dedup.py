"""Removing passages that occur earlier in the corpus.

A byte goes if it lies in a string of ``width`` bytes that also starts
earlier. Deciding this from a table of all suffixes would take many times the
space of the texts, so the suffixes are first told apart by a sample of
positions and sorted in ranges of keys, one range per task:

1. In every string of ``width`` bytes the short substring with the smallest
   hash is sampled, so equal strings sample equal places. Neighbouring strings
   with the same sample form a stretch.
2. Stretches are sorted by sample and content. A stretch equal to an earlier
   one is repeated as a whole; one whose sample is found nowhere else is not
   repeated at all. That settles nearly all of the text.
3. The strings of the stretches that are left, which agree in part, are sorted
   one by one.

Hot passages are cut by the sorted ranges like any others, and no group is held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.common import store
from cadence.sources.tables import read_table

#: Bytes of a repeated string, and of the samples inside it.
WIDTH, SAMPLE = 100, 32
#: Strings of a text handled at a time.
BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_VALUES = np.random.default_rng(41).integers(1, 2**63, 256, dtype=np.uint64)
_U = np.uint64


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, BLOCK + 1024), _powers(_INVERSE, BLOCK + 1024)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return (h ^ (h >> _U(29))) * _U(0xD6E8FEB86659FD93) ^ (h >> _U(32))


class Hashes:
    """Hashes of any substring of ``data`` (at most :data:`BLOCK` and some bytes) in constant time."""

    def __init__(self, data: bytes):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[np.frombuffer(data, np.uint8)] * _UP[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * _DOWN[start])

    def all(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return _mixed((self.sums[size:] - self.sums[:n]) * _DOWN[:n])


def stretches(data: bytes, width: int, sample: int) -> tuple[np.ndarray, ...]:
    """(sample hash, content hash, first string, number of strings) of each stretch of ``data``."""
    parts = []
    for at in range(0, len(data) - width + 1, BLOCK):
        hashes = Hashes(data[at:at + BLOCK + width - 1])
        grams = hashes.all(sample)
        # The place in the low bits lets a minimum tell where it was; of equal samples the first counts.
        lowest = (grams & ~_U(0x3FFFFF)) | np.arange(len(grams), dtype=np.uint64)
        reach, wanted = 1, width - sample + 1
        while reach < wanted:
            step = min(reach, wanted - reach)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            reach += step
        place = (lowest & _U(0x3FFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        count = np.diff(np.append(first, len(place)))
        parts.append((grams[place[first]], hashes.of(first, first + count + width - 1), first + at, count))
    return tuple(map(np.concatenate, zip(*parts))) if parts else tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))


def _emit_stretches(width: int, sample: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(x.as_py(), width, sample) for x in batch.column(1)]
            grams, content, first, count = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64),) * 4
            doc = np.repeat(batch.column(0).to_numpy(), [len(x[0]) for x in found])
            key = (grams & ~_U(0xFFFFF)) | (content >> _U(44))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(content.astype(np.uint32).view(np.int32)), pa.array(doc, pa.int64()), pa.array(first.astype(np.int64)), pa.array(count.astype(np.int32))],
                ["key", "more", "doc", "first", "count"])
    return emit


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [c.to_numpy(zero_copy_only=False) for c in batch.columns]


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted stretches, those repeated as a whole, and those left open.

    Where a sample's rows reach the start or end of the sorted range, others
    may lie in the next range, so the first of each content stays open.
    """
    def judge(rows: list[np.ndarray], edge: bool) -> pa.RecordBatch:
        key, more, doc, first, count = rows
        sample = key >> 20
        new_sample = np.concatenate([[True], sample[1:] != sample[:-1]])
        new = new_sample | np.concatenate([[True], (key[1:] != key[:-1]) | (more[1:] != more[:-1])])
        group = np.cumsum(new_sample) - 1
        kinds = np.bincount(group, new)
        mixed = kinds > 1
        if edge:
            mixed[0] = True
        open_ = new & mixed[group]
        keep = ~new | open_
        return pa.RecordBatch.from_arrays([pa.array(doc[keep]), pa.array(first[keep]), pa.array(count[keep]), pa.array(open_[keep])], ["doc", "first", "count", "open"])

    held, edge = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = _columns(batch)
        rows = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
        sample = rows[0] >> 20
        cut = int(np.searchsorted(sample, sample[-1]))
        if cut:
            yield judge([x[:cut] for x in rows], edge)
            edge = False
        held = [x[cut:] for x in rows]
        if len(held[0]) > 200_000:  # a hot sample: settle what is there, the rest counts as another range
            yield judge(held, True)
            held, edge = None, True
    if held is not None and len(held[0]):
        yield judge(held, True)


def _emit_strings(width: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                spans = np.array([(x["first"], x["count"]) for x in spans], np.int64)
                place = np.repeat(spans[:, 0] - np.concatenate([[0], np.cumsum(spans[:, 1])[:-1]]), spans[:, 1]) + np.arange(spans[:, 1].sum())
                place = np.unique(place)
                for at in range(0, len(text), BLOCK):
                    own = place[(place >= at) & (place < at + BLOCK)] - at
                    if len(own):
                        key = Hashes(text[at:at + BLOCK + width - 1]).of(own, own + width)
                        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(np.full(len(own), doc, np.int64)), pa.array(own + at)], ["key", "doc", "first"])
    return emit


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted strings, all but the first of each content; and the first and last row of the range, to be compared with its neighbours."""
    part, last, names = TaskContext.get().partitionId(), None, ["key", "doc", "first", "part", "mark"]

    def rows(key, doc, first, mark):
        n = len(key)
        return pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc), pa.array(first), pa.array(np.full(n, part, np.int32)), pa.array([mark] * n, pa.string())], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        key, doc, first = _columns(batch)
        if last is None:
            yield rows(key[:1], doc[:1], first[:1], "start")
        again = np.concatenate([[last is not None and last[0][0] == key[0]], key[1:] == key[:-1]])
        yield rows(key[again], doc[again], first[again], "again")
        last = key[-1:], doc[-1:], first[-1:]
    if last is not None:
        yield rows(*last, "end")


def _cut(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, kept = [], [], []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                runs = np.array([(x["first"], x["first"] + x["count"] + width - 1) for x in runs], np.int64)
                runs = runs[np.argsort(runs[:, 0], kind="stable")]
                reach = np.maximum.accumulate(runs[:, 1])
                new = np.flatnonzero(np.concatenate([[True], runs[1:, 0] > reach[:-1]]))
                start, end = runs[new, 0].tolist(), reach[np.append(new[1:], len(runs)) - 1].tolist()
                removed.append(sum(end) - sum(start))
                spans.append(len(start))
                kept.append(b"".join(text[a:b] for a, b in zip([0, *end], [*start, len(text)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], ["doc", "n_removed", "n_spans", "kept"])
    return cut


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH,
                 sample: int = SAMPLE, digests: bool = False) -> DataFrame:
    """Every document without the bytes that repeat earlier text.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept``, the other bytes, or their SHA-256 as text with ``digests``.
    "Earlier" means a smaller ``key``, or an earlier place in the same text; of
    rows with equal or no keys any one comes first. Null texts count as empty.
    An empty table gives an empty result; other columns are ignored.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    rows = docs.select(F.col(f"`{key}`").alias("id"), body.alias("text"))
    whole = isinstance(docs.schema[key].dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    if whole and rows.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR id IS NULL").isEmpty():
        rows = rows.withColumn("doc", F.col("id").cast("long"))
    else:  # numbers that rise with the key
        rows = store(rows.orderBy("id").withColumn("doc", F.monotonically_increasing_id()), "ordered")

    order = ["key", "more", "doc", "first"]
    found = (rows.where(F.length("text") >= width).select("doc", "text").mapInArrow(_emit_stretches(width, sample), "key long, more int, doc long, first long, count int")
             .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_settle, "doc long, first long, count int, open boolean"))
    run = F.struct("first", "count")
    settled = found.groupBy("doc").agg(F.collect_list(F.when(F.col("open"), run)).alias("open"), F.collect_list(F.when(~F.col("open"), run)).alias("again"))
    digest = lambda c: F.sha2(c, 256) if digests else c
    # One pass moves the texts; only documents with a repeat keep theirs.
    joined = store(rows.join(settled, "doc", "left").select(
        "doc", "id", F.length("text").cast("long").alias("n_bytes"), "open", "again",
        F.when(F.col("open").isNull(), digest(F.col("text"))).alias("kept"), F.when(F.col("open").isNotNull(), F.col("text")).alias("text")), "repeats")

    order = ["key", "doc", "first"]
    strings = store(joined.where(F.size("open") > 0).select("doc", "text", "open").mapInArrow(_emit_strings(width), "key long, doc long, first long")
                    .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_later, "key long, doc long, first long, part int, mark string"), "strings")
    ends = strings.where("mark = 'end'").select("key", F.col("part").alias("before"))
    # A row or two for each range: a string that starts a range is repeated if it also ended an earlier one.
    over = strings.where("mark = 'start'").join(ends, "key").where("before < part").select("doc", "first").distinct()
    later = strings.where("mark = 'again'").select("doc", "first").unionByName(over).groupBy("doc").agg(
        F.collect_list(F.struct("first", F.lit(1).alias("count"))).alias("later"))
    runs = joined.where("text IS NOT NULL").join(later, "doc", "left").select(
        "doc", "text", F.concat("again", F.coalesce("later", F.array().cast("array<struct<first:long,count:int>>"))).alias("runs"), "id", "n_bytes")
    changed = runs.where(F.size("runs") > 0)
    cut = changed.select("doc", "text", "runs").mapInArrow(_cut(width), "doc long, n_removed long, n_spans long, kept binary")
    none = F.lit(0).cast("long")
    same = joined.where("text IS NULL").select("id", "n_bytes", none.alias("n_removed"), none.alias("n_spans"), "kept").unionByName(
        runs.where(F.size("runs") == 0).select("id", "n_bytes", none.alias("n_removed"), none.alias("n_spans"), digest(F.col("text")).alias("kept")))
    names = joined.where("text IS NOT NULL").select("doc", "id", "n_bytes")
    return same.unionByName(cut.join(names, "doc").select("id", "n_bytes", "n_removed", "n_spans", digest(F.col("kept")).alias("kept"))).withColumnRenamed("id", key)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    return drop_repeats(read_table(spark, data_dir, "documents"), digests=True).withColumnRenamed("kept", "kept_sha256")

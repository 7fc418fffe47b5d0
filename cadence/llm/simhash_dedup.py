"""Near duplicates by SimHash fingerprints and chains of close segments.

A fingerprint has 64 bits. Two that differ in at most k of them, cut into a
ring of k + 1 segments, have a start from which the first segment is equal, the
first two differ in at most one bit, the first three in at most two, and so on.
Fingerprints therefore only meet in buckets of one equal segment, and a pair
leaves the comparison as soon as its chain passes its budget. Buckets that
many fingerprints share are split by the next segment of the chain.

Each bucket puts out just the links that hold its groups together, never all
its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import join_groups, store, whole_row
from cadence.operators.graph import components
from cadence.sources.tables import read_table

SEED = 42
#: Buckets with more fingerprints are split by the next segment.
CROWD = 1024


def fingerprint(text: str | None, width: int = 3) -> int:
    """The 64 bits that are set in over half the hashes of a text's shingles.

    A-Z is lower-cased, words are separated by ASCII white space, and repeated
    shingles count each time. Fewer words than ``width`` form one shingle; a
    text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - width + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())), "<u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 65536):
        part = hashes[i:i + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def _fingerprints(width: int):
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return fingerprints


def _turned(bits: Column, by: int) -> Column:
    """``bits`` turned to the left, so that another segment comes first."""
    return bits if by == 0 else F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by))


def _longer_chains(depth: int, width: int):
    """Rows for buckets of one more segment.

    Two fingerprints meet where both have cleared the bits that only they have
    set. A chain of ``depth`` + 1 segments may differ in ``depth`` bits, so each
    clears no more than that in all.
    """
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, print_, masked, spent = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            found = [(np.arange(len(start)), masked, spent)]
            for bit in range(64 - width * (depth + 1), 64 - width * depth):
                one = np.uint64(1 << bit).astype(np.int64)
                for rows, values, cost in list(found):
                    free = ((values & one) != 0) & (cost < depth)
                    if free.any():
                        found.append((rows[free], values[free] & ~one, cost[free] + 1))
            rows, values, cost = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (start[rows], print_[rows], values, cost.astype(np.int32))], names=batch.schema.names)

    return extend


def _bucket_links(buckets: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of close fingerprints of the same bucket: enough pairs to hold their groups together.

    ``buckets`` is sorted, and ``prints`` begin with the segment that the bucket shares.
    """
    width = 64 // (distance + 1)
    budgets = [(np.uint64((1 << 64) - (1 << (64 - width * n))), n - 1) for n in range(2, distance + 2)]
    ends = np.searchsorted(buckets, buckets, side="right")
    group = np.arange(len(buckets))
    links = []
    left, step = group, 1
    while len(left := left[left + step < ends[left]]):
        near = left
        for segments, most in budgets:
            near = near[np.bitwise_count((prints[near] ^ prints[near + step]) & segments) <= most]
        near = near[group[near] != group[near + step]]
        for i in near.tolist():
            a, b = i, i + step
            while group[a] != a:
                a = group[a]
            while group[b] != b:
                b = group[b]
            if a != b:
                group[max(a, b)] = min(a, b)
                links.append((i, i + step))
        if len(near):
            while (group[group] != group).any():
                group = group[group]
        step += 1
    found = np.array(links, np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def _links(distance: int):
    """Links from rows sorted by bucket."""
    width = np.uint64(64 // (distance + 1))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(start, key, prints):
            new = np.concatenate([[True], (start[1:] != start[:-1]) | (key[1:] != key[:-1])])
            turn = start.astype(np.uint64) * width
            # A shift by all 64 bits is undefined, so the way back takes two steps.
            own = (prints >> turn) | ((prints << (np.uint64(63) - turn)) << np.uint64(1))
            a, b = _bucket_links(np.cumsum(new), prints, distance)
            return pa.RecordBatch.from_arrays([pa.array(own[x].view(np.int64)) for x in (a, b)], names=["a", "b"])

        held = None
        for batch in batches:
            start, key, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            rows = (start, key, prints.view(np.uint64))
            rows = rows if held is None else tuple(np.concatenate(x) for x in zip(held, rows))
            new = np.flatnonzero((rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1]))
            end = int(new[-1]) + 1 if len(new) else 0
            if end:
                yield linked(*(x[:end] for x in rows))
            held = tuple(x[end:] for x in rows)
        if held is not None and len(held[0]):
            yield linked(*held)

    return find


def close_prints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """``(a, b)``: links between the distinct values of ``print`` that differ in
    at most ``distance`` bits. They join the same values into the same groups as
    all such pairs would. ``distance`` is 1, 3, 7 or 15."""
    if distance not in (1, 3, 7, 15):
        raise ValueError("distance must be 1, 3, 7 or 15, so that segments have the same width")
    width = 64 // (distance + 1)
    starts = F.array(*[F.struct(F.lit(s).alias("start"), _turned(F.col("print"), width * s).alias("print")) for s in range(distance + 1)])
    chains = prints.select(F.explode(starts).alias("s")).select("s.start", "s.print", F.col("s.print").alias("masked"), F.lit(0).alias("spent"))
    found = []
    for depth in range(1, distance + 1):
        keyed = chains.withColumn("key", F.shiftrightunsigned("masked", 64 - width * depth))
        calm = keyed
        # With all segments but one equal, a bucket's size is bounded.
        if depth < distance:
            crowded = store(keyed.groupBy("start", "key").count().where(F.col("count") > CROWD).select("start", "key"), "crowded-buckets")
            if not crowded.isEmpty():
                calm = keyed.join(crowded, ["start", "key"], "left_anti")
                chains = store(keyed.join(crowded, ["start", "key"], "left_semi").select("start", "print", "masked", "spent")
                               .mapInArrow(_longer_chains(depth, width), "start int, print long, masked long, spent int"), "longer-chains")
            else:
                chains = None
        found.append(calm.select("start", "key", "print").repartition("start", "key").sortWithinPartitions("start", "key")
                     .mapInArrow(_links(distance), "a long, b long"))
        if chains is None:
            break
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, distance: int = 3,
                   keep: list[str] | None = None) -> DataFrame:
    """The group of documents with close fingerprints that each row belongs to.

    Returns ``doc`` (a struct of the columns in ``keep``, all by default),
    ``fingerprint`` (long), ``component_id`` (smallest ``key`` that links of at
    most ``distance`` differing bits lead to) and ``kept``, true for one row of
    each group, that with the smallest ``key``. Null and empty texts have
    fingerprint zero and are linked like any other. Null keys come after all
    others; of repeated rows one is kept. Texts of any length are read whole.
    An empty table gives an empty result.
    """
    kept_columns = whole_row(docs if keep is None else docs.select(*[f"`{c}`" for c in keep]))
    rows = store(docs.select(kept_columns.alias("doc"), F.col(f"`{key}`").alias("id"), _fingerprints(width)(F.col(f"`{text}`")).alias("print"))
                 .withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    least = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("least")
    prints = store(rows.groupBy("print").agg(least, F.count(F.lit(1)).alias("n")), "distinct-fingerprints")
    links = store(close_prints(prints, distance), "links")
    named = prints.join(components(links, "a", "b").withColumnRenamed("id", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    named = store(named, "groups")
    groups = store(named.groupBy("component").agg(F.min("least").alias("first"), F.count(F.lit(1)).alias("size")), "groups")
    placed = store(join_groups(named.select("print", "component", "n"), groups, "component", "size").select("print", "first", "n"), "groups")
    return join_groups(rows, placed, "print", "n").select(
        "doc", F.col("print").alias("fingerprint"), F.col("first.id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of those within three bits."""
    out = simhash_groups(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return out.select("doc.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "kept")

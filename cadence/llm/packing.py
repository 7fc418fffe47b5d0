"""Packing documents into training sequences with a grouping genetic algorithm.

How well documents pack depends only on how many pieces there are of each
length, and lengths are bounded by the sequence. A solution is therefore a
list of bin patterns (such as "one piece of 700 and two of 162") with the
number of sequences filled by each, however many documents there are. Several
populations of solutions (islands) evolve as Spark tasks and pass their best
on to each other; afterwards each piece takes its place in the best solution.
"""

from __future__ import annotations

import json
import os
import random
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import number_within, store
from cadence.llm.tokens import packed, text_encoder
from cadence.sources.tables import read_table

#: Tokens of a sequence, and the id that closes each document.
CAPACITY = 1024
END = 2
#: Populations, solutions in each, crossovers between migrations, and migrations.
ISLANDS, MEMBERS, CROSSOVERS, EPOCHS = 6, 6, 12, 2

#: Patterns: lengths with how often each occurs in a bin, and the number of such bins.
Solution = list[tuple[dict[int, int], int]]


def best_fit(left: dict[int, int], capacity: int, rng: random.Random | None = None) -> Solution:
    """Bins for ``left`` (pieces by length): the longest piece first, then always the longest that still fits.

    Equal bins are made at once. With ``rng`` some choices take the next
    shorter piece, which gives different solutions.
    """
    left = {k: n for k, n in left.items() if n}
    sizes, out = sorted(left), []
    while sizes:
        room, pattern = capacity, {}
        at = len(sizes) - 1
        while at >= 0:
            size = sizes[at]
            if pattern.get(size, 0) < left[size]:
                if rng and pattern and at and rng.random() < 0.15:
                    at -= 1
                    size = sizes[at]
                    if pattern.get(size, 0) >= left[size]:
                        continue
                pattern[size] = pattern.get(size, 0) + 1
                room -= size
                at = bisect_right(sizes, room) - 1
            else:
                at -= 1
        times = min(left[k] // n for k, n in pattern.items())
        out.append((pattern, times))
        for k, n in pattern.items():
            left[k] -= n * times
            if not left[k]:
                sizes.remove(k)
    return out


def crossover(a: Solution, b: Solution, demand: dict[int, int], capacity: int, rng: random.Random) -> Solution:
    """A child that takes well-filled bins of ``b`` whole, keeps the bins of
    ``a`` that hold none of the pieces placed by then, and best-fits the rest."""
    left, child = dict(demand), []

    def take(bins: Solution, chance: float, fill: float) -> None:
        for pattern, times in bins:
            if sum(k * n for k, n in pattern.items()) >= fill * capacity and rng.random() < chance:
                times = min(times, *(left[k] // n for k, n in pattern.items()))
                if times:
                    child.append((pattern, times))
                    for k, n in pattern.items():
                        left[k] -= n * times

    take(b, 0.5, 1.0)
    take(a, 0.95, 0.995)
    return child + best_fit(left, capacity, rng)


def bins_of(solution: Solution) -> int:
    return sum(times for _, times in solution)


def _dump(solution: Solution) -> str:
    return json.dumps([[list(p.items()), n] for p, n in solution])


def _load(text: str) -> Solution:
    return [({int(k): n for k, n in p}, times) for p, times in json.loads(text)]


def evolve(spark: SparkSession, demand: dict[int, int], capacity: int) -> Solution:
    """The best solution for ``demand`` (pieces by length) that the islands find."""
    members = spark.range(ISLANDS * MEMBERS, numPartitions=1).select(
        (F.col("id") % ISLANDS).cast("int").alias("island"), F.lit("").alias("plan"), F.lit(0).cast("long").alias("bins"))

    def epoch(number: int):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            island = int(group["island"].iloc[0])
            rng = random.Random(1000 * number + island)
            population = [_load(p) for p in sorted(group["plan"]) if p]
            while len(population) < MEMBERS:
                population.append(best_fit(demand, capacity, rng if population or island else None))
            for _ in range(CROSSOVERS):
                population.append(crossover(*rng.sample(population, 2), demand, capacity, rng))
                population = sorted(population, key=bins_of)[:MEMBERS]
            return pd.DataFrame({"island": island, "plan": map(_dump, population), "bins": map(bins_of, population)})
        return run

    for number in range(EPOCHS):
        if number:  # each island's best also goes to the next island
            best = members.groupBy("island").agg(F.min_by("plan", "bins").alias("plan"), F.min("bins").alias("bins"))
            members = members.unionByName(best.withColumn("island", (F.col("island") + 1) % ISLANDS))
        members = members.groupBy("island").applyInPandas(epoch(number), "island int, plan string, bins long")
        members = store(members, "islands")
    return _load(members.orderBy("bins", "plan").first()["plan"])


def _places(solution: Solution) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first and last rank, times in a bin, first sequence, offset) of each length in each pattern."""
    out, taken, sequence = [], Counter(), 0
    for pattern, times in solution:
        offset = 0
        for size, n in pattern.items():
            out.append((size, taken[size], taken[size] + n * times - 1, n, sequence, offset))
            taken[size] += n * times
            offset += n * size
        sequence += times
    return out


def cut_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                  capacity: int = CAPACITY, end: int = END, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``key``, ``piece``, ``start``,
    ``length``, ``ids_crc32`` and, if wanted, ``ids`` (unsigned 32-bit, little-endian).

    Each document's ids are followed by ``end``. If it is too long, its first
    piece takes what is over and all others are full.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    close = packed([end])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(sent.value)
        for batch in batches:
            row, piece, start, length, crc, ids = [], [], [], [], [], []
            for i, value in enumerate(batch.column(1)):
                data = encoder.ids(value.as_py()) + close
                total = len(data) // 4
                stop = total % capacity or capacity
                stops = range(min(stop, total), total + 1, capacity)
                for k, b in enumerate(stops):
                    a = max(0, b - capacity)
                    part = data[4 * a:4 * b]
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(part)
            out = {"key": batch.column(0).take(pa.array(row, pa.int32())), "piece": pa.array(piece, pa.int32()),
                   "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())}
            if with_ids:
                out["ids"] = pa.array(ids, pa.binary())
            yield pa.RecordBatch.from_pydict(out)

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY, end: int = END, with_ids: bool = False) -> DataFrame:
    """The pieces of :func:`cut_documents` with their ``sequence_id`` and ``offset``.

    Every token is in exactly one sequence, and sequences have no gaps. Null
    and empty texts are one closing token. Repeated rows are packed each; an
    empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = store(cut_documents(docs, tokenizer, key, text, capacity, end, with_ids)
                   .withColumn("_row", F.monotonically_increasing_id()), "pieces")
    # At most ``capacity`` rows: one count for each length.
    demand = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    full = [({capacity: 1}, demand.pop(capacity))] if capacity in demand else []
    solution = full + (evolve(spark, demand, capacity) if demand else [])
    places = spark.createDataFrame(_places(solution), "length long, first long, last long, times long, sequence long, at long")
    ranked = number_within(pieces, ["length"], "_row", "rank", buckets=16)
    place = F.col("rank") - F.col("first")
    found = ranked.join(places.hint("broadcast"), (ranked["length"] == places["length"]) & F.col("rank").between(F.col("first"), F.col("last")))
    return found.select(
        F.col("key").alias(key), "piece", "start", ranked["length"], "ids_crc32",
        (F.col("sequence") + F.floor(place / F.col("times"))).cast("long").alias("sequence_id"),
        (F.col("at") + place % F.col("times") * ranked["length"]).cast("long").alias("offset"), *["ids"] * with_ids)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json")

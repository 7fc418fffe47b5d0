"""Near duplicates with a MinHash forest.

Every distinct set of word shingles gets a MinHash signature, cut into several
labels. For each label all sets are sorted by it, so that sets which agree on
a long prefix become neighbours. A region of neighbours is compared at the
prefix depth that its size allows: sparse regions at a shallow depth, crowded
ones deeper. Proposed pairs are confirmed on the full sets, and confirmed
links are joined into groups. Sets with more close neighbours than they could
propose, and all sets of regions that were not compared as a whole, are then
compared with everything in their regions that belongs to other groups, however
large the regions are. As one link joins two groups, only the closest pairs
between them are put out and confirmed; more follow, round by round, where groups
stay apart, until no close pair is left untried.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import join_groups, store, whole_row
from cadence.operators.graph import components
from cadence.sources.tables import read_table

#: Sorted orders, and hash values in the label of each.
ORDERS, DEPTH = 12, 8
#: Neighbours must agree on this many values at least; regions up to this size are compared as a whole.
LEAST_DEPTH, REGION = 2, 1024
#: Closest neighbours that each set proposes first in each region, besides the region's centre.
PARTNERS = 6
#: Proposals whose signatures agree on a share less than the similarity asked for by this much are dropped: over four standard errors.
SLACK = 0.175
#: Most sets on each side of one comparison between groups; larger regions take several.
BLOCK = 4096
#: Shingles, those with the smallest hashes, that sets with many close neighbours take along. Smaller sets are compared
#: whole; larger ones are estimated, with four standard errors to spare.
FINE, FINE_SLACK = 1024, 0.05
#: Closest pairs between two groups that one comparison puts out first, and how many times more in each further round.
#: Further rounds are for groups of large sets only, whose closest pairs may turn out not to be linked.
CLOSEST, WIDER = 4, 64

_HASHES = ORDERS * DEPTH
_RANDOM = np.random.default_rng(23)
_FACTORS = _RANDOM.integers(1, 2**63, _HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, _HASHES, dtype=np.uint64)
_TOP = np.uint32(2**32 - 1)


def _mixed(h: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles, A-Z lower-cased.

    Words are separated by ASCII white space. Fewer words form one shingle;
    without words there is none.
    """
    words = (text or "").encode().lower().split()
    if len(words) <= width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - width + 1
    total = h[:n].copy()
    for i in range(1, width):
        total = _mixed(total) + h[i:i + n]
    return np.unique(_mixed(total))


def signature(hashes: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over the set."""
    out = np.full(_HASHES, _TOP)
    for i in range(0, len(hashes), 2048):
        part = (hashes[i:i + 2048, None] * _FACTORS + _OFFSETS) >> np.uint64(32)
        out = np.minimum(out, part.min(axis=0).astype(np.uint32))
    return out


def least_hashes(hashes: np.ndarray) -> np.ndarray:
    """The first 32 bits of the ``FINE`` smallest hashes of a set."""
    return (hashes[:FINE] >> np.uint64(32)).astype(np.uint32)


def _fine_sketch(width: int):
    """The short sketch, what names the set's region in each order, and its smallest hashes."""
    @F.pandas_udf("binary")
    def sketch(texts: pd.Series) -> pd.Series:
        def one(text: str) -> bytes:
            hashes = shingles(text, width)
            s = signature(hashes)
            return s.astype(np.uint8).tobytes() + s.reshape(ORDERS, DEPTH)[:, :LEAST_DEPTH].tobytes() + least_hashes(hashes).tobytes()

        return texts.map(one)

    return sketch


def _profile(width: int):
    @F.pandas_udf("n long, set binary, labels binary, sketch binary")
    def profile(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes = shingles(text, width)
            if len(hashes):
                s = signature(hashes)
                rows.append((len(hashes), hashlib.blake2b(hashes.tobytes(), digest_size=16).digest(), s.astype(">u4").tobytes(), s.astype(np.uint8).tobytes()))
            else:
                rows.append((0, None, None, None))
        return pd.DataFrame(rows, columns=["n", "set", "labels", "sketch"])

    return profile


def _agreement(sketches: np.ndarray) -> np.ndarray:
    """On how many values each two sketches agree; -1 for a sketch with itself."""
    m = len(sketches)
    if m <= 48:
        same = (sketches[:, None, :] == sketches[None, :, :]).sum(axis=2, dtype=np.int16)
    else:
        same = np.zeros((m, m), np.int16)
        for column in sketches.T:
            same += column[:, None] == column[None, :]
    np.fill_diagonal(same, -1)
    return same


def _propose(sketches: np.ndarray, least: int) -> np.ndarray:
    """(row, partner, rank) in one region; rank 0 is the closest partner or the region's centre.

    A row that may have more partners than it can propose is also paired with
    itself, at rank 2.
    """
    same = _agreement(sketches)
    m = len(same)
    k = min(PARTNERS, m - 1)
    best = np.argpartition(-same, k - 1, axis=1)[:, :k]
    scores = np.take_along_axis(same, best, axis=1)
    order = np.argsort(-scores, axis=1, kind="stable")
    best, scores = np.take_along_axis(best, order, axis=1), np.take_along_axis(scores, order, axis=1)
    rows, ranks = np.repeat(np.arange(m), k), np.tile(np.arange(k), m)
    centre = int(np.where(same >= least, same, 0).sum(axis=1, dtype=np.int64).argmax())
    out = np.stack([rows, best.ravel(), np.minimum(ranks, 1)], axis=1)[scores.ravel() >= least]
    hub = np.flatnonzero(same[centre] >= least)
    full = np.flatnonzero(scores[:, -1] >= least) if m - 1 > k else np.array([], np.int64)
    return np.concatenate([out, np.stack([hub, np.full_like(hub, centre), np.zeros_like(hub)], axis=1),
                           np.stack([full, full, np.full_like(full, 2)], axis=1)])


def _closest(found: np.ndarray, groups: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Of (row, partner, agreement) the ``most`` closest pairs between any two groups, and the next one where more are left out."""
    ends = np.sort(groups[found[:, :2]], axis=1)
    order = np.lexsort((found[:, 1], found[:, 0], -found[:, 2], ends[:, 1], ends[:, 0]))
    ends = ends[order]
    new = np.flatnonzero(np.concatenate([[True], (ends[1:] != ends[:-1]).any(axis=1)])) if len(found) else np.array([], np.int64)
    place = np.arange(len(found)) - np.repeat(new, np.diff(np.append(new, len(found))))
    return found[order[place < most]], found[order[place == most]]


def _similar(one: np.ndarray, others: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Similarity of a set with each of ``others``, all given by their smallest hashes, and whether it may reach ``similarity``.

    It is never too low if both sets are whole. Otherwise it is estimated from the
    hashes up to the last one that both would have kept.
    """
    last = lambda x: x[-1] if len(x) == FINE else _TOP
    ends = np.minimum(last(one), np.fromiter(map(last, others), np.uint32, len(others)))
    owner, theirs = np.repeat(np.arange(len(others)), [len(x) for x in others]), np.concatenate(others)
    inside = theirs <= ends[owner]
    owner, theirs = owner[inside], theirs[inside]
    found = one[np.minimum(np.searchsorted(one, theirs), len(one) - 1)] == theirs
    both = np.bincount(owner[found], minlength=len(others))
    size = np.bincount(owner, minlength=len(others)) + np.searchsorted(one, ends, side="right")
    share = both / np.maximum(size - both, 1)
    return share, share >= similarity - np.where(ends == _TOP, 1e-9, FINE_SLACK)


def _between(sketches: np.ndarray, sets: list[np.ndarray], groups: np.ndarray, similarity: float, left: np.ndarray | None = None,
             right: np.ndarray | None = None, most: int = CLOSEST, met: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row, partner, closeness) of the ``most`` closest rows between any two groups, and one more pair for groups with others.

    The row comes from ``left`` and its later partner from ``right``, by default
    from all rows. Rows with an equal value in a column of ``met`` have met before.
    """
    left = np.arange(len(groups)) if left is None else left
    right = np.arange(len(groups)) if right is None else right
    least = int(np.ceil((similarity - SLACK) * _HASHES))
    out, more = np.empty((0, 3), np.int64), np.empty((0, 3), np.int64)
    columns = np.ascontiguousarray(sketches[right].T)
    for i in range(0, len(left), 256):
        some = left[i:i + 256]
        same = np.zeros((len(some), len(right)), np.uint8)
        for mine, theirs in zip(sketches[some].T, columns):
            same += mine[:, None] == theirs[None, :]
        near = (same >= least) & (groups[some][:, None] != groups[right][None, :]) & (some[:, None] < right[None, :])
        found = [out]
        for row, partners in zip(some, near):
            partners = right[partners]
            if met is not None and len(partners):
                partners = partners[~(met[row] == met[partners]).any(axis=1)]
            for j in range(0, len(partners), 1024):
                part = partners[j:j + 1024]
                share, close = _similar(sets[row], [sets[k] for k in part], similarity)
                found.append(np.stack([np.full(close.sum(), row), part[close], (share[close] * 1e6).astype(np.int64)], axis=1))
        out, cut = _closest(np.concatenate(found), groups, most)
        more = _closest(np.concatenate([more, cut]), groups, 1)[0]
    return out, more


def _regions(labels: np.ndarray, lo: int, hi: int, depth: int) -> Iterator[tuple[int, int]]:
    """Ranges of sorted ``labels`` that agree on ``depth`` values or, if crowded, on more."""
    if depth > DEPTH + 1:
        yield from ((i, min(i + REGION, hi)) for i in range(lo, hi - 1, REGION - 1))
        return
    cuts = np.flatnonzero((labels[lo + 1:hi, :depth] != labels[lo:hi - 1, :depth]).any(axis=1)) + lo + 1
    edges = np.concatenate([[lo], cuts, [hi]])
    for i in np.flatnonzero(np.diff(edges) > 1):
        a, b = int(edges[i]), int(edges[i + 1])
        if b - a <= REGION:
            yield a, b
        else:
            yield from _regions(labels, a, b, depth + 1)


_PAIRS = pa.schema([("a", pa.binary()), ("b", pa.binary()), ("rank", pa.int32())])


def _named(sets: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
    """(row, partner, rank) with the names of the sets, the smaller first."""
    x, y = sets[found[:, 0]], sets[found[:, 1]]
    return pa.RecordBatch.from_arrays([pa.array(c.tolist(), pa.binary()) for c in (np.minimum(x, y), np.maximum(x, y))]
                                      + [pa.array(found[:, 2], pa.int32())], schema=_PAIRS)


def _uncompared(labels: np.ndarray, first: bool, last: bool) -> np.ndarray:
    """Rows of regions that are not compared as a whole: the crowded ones, and the ``first`` and ``last`` if they may go on elsewhere."""
    cuts = np.flatnonzero((labels[1:, :LEAST_DEPTH + 1] != labels[:-1, :LEAST_DEPTH + 1]).any(axis=1)) + 1
    sizes = np.diff(np.concatenate([[0], cuts, [len(labels)]]))
    cut = sizes > REGION
    cut[0] |= first
    cut[-1] |= last
    return np.flatnonzero(np.repeat(cut, sizes))


def _neighbours(similarity: float):
    """Proposals from rows sorted by tree and label. Sets that may have more partners are paired with themselves, at rank 2."""
    least = int(np.ceil((similarity - SLACK) * _HASHES))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = None
        # Whether the first region may have begun in rows that are gone: in another partition or an earlier part.
        begun = True

        def pairs(labels, sketches, sets, last=False):
            for lo, hi in _regions(labels, 0, len(labels), LEAST_DEPTH + 1):
                found = _propose(sketches[lo:hi], least)
                if len(found):
                    yield _named(sets[lo:hi], found)
            rows = _uncompared(labels, begun, last)
            if len(rows):
                yield _named(sets, np.stack([rows, rows, np.full_like(rows, 2)], axis=1))

        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            tree = batch.column(0).to_numpy(zero_copy_only=False).astype(np.uint32)
            whole = lambda i, kind, size: np.frombuffer(b"".join(batch.column(i).to_pylist()), kind).reshape(n, size)
            new = (np.column_stack([tree, whole(1, ">u4", DEPTH)]), whole(2, np.uint8, _HASHES), np.array(batch.column(3).to_pylist(), object))
            rows = new if open_ is None else tuple(np.concatenate(x) for x in zip(open_, new))
            # The last region may go on in the next batch, unless it is crowded already.
            labels = rows[0]
            last = np.flatnonzero((labels[1:, :LEAST_DEPTH + 1] != labels[:-1, :LEAST_DEPTH + 1]).any(axis=1))
            end = int(last[-1]) + 1 if len(last) else 0
            crowded = len(labels) - end > 16 * REGION
            if crowded:
                end = len(labels)
            if end:
                yield from pairs(*(x[:end] for x in rows))
                begun = crowded
            open_ = tuple(x[end:] for x in rows)
        if open_ is not None and len(open_[0]):
            yield from pairs(*open_, last=True)

    return find


def _links_between(similarity: float, most: int):
    """Closest pairs between the groups of one block of a region: a set on the ``left`` with one that is not.

    Each pair is put out in the first order in which it shares a region. One with
    ``more`` stands for all the close pairs of its groups that were left out.
    """
    names_end = _HASHES + 4 * ORDERS * LEAST_DEPTH

    def find(block: pa.Table) -> pa.Table:
        # In this order each pair of sets outside the main group is taken once, though both stand on both sides.
        block = block.sort_by([("main", "ascending"), ("set", "ascending")])
        left, names = block["left"].to_numpy(), np.array(block["set"].to_pylist(), object)
        whole = block["sketch"].to_pylist()
        heads = np.frombuffer(b"".join(x[:names_end] for x in whole), np.uint8).reshape(len(left), -1)
        regions = np.ascontiguousarray(heads[:, _HASHES:]).view(f"V{4 * LEAST_DEPTH}")[:, :block["region"][0]["tree"].as_py()]
        sets = [np.frombuffer(x, np.uint32, offset=names_end) for x in whole]
        found, more = _between(heads[:, :_HASHES], sets, block["group"].to_numpy(), similarity, np.flatnonzero(left), np.flatnonzero(~left), most, regions)
        pairs = pa.Table.from_batches([_named(names, np.concatenate([found, more]))]).select(["a", "b"])
        return pairs.append_column("more", pa.array(np.arange(len(found) + len(more)) >= len(found)))

    return find


def _blocks(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Sets that have to meet, dealt into blocks.

    ``members`` has ``region``, ``set`` and ``group``. In each region with
    several groups, every set outside the main group meets all sets: it stands
    on the left of a row of blocks, and every set on the right of a column.
    """
    sizes = members.groupBy("region", "group").agg(F.count(F.lit(1)).alias("n"))
    regions = sizes.groupBy("region").agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("main")).where("n > main.n")
    blocks = lambda n: F.ceil(n / F.lit(BLOCK))
    numbers = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    placed = members.join(regions.select("region", F.col("main.group").alias("largest"), blocks(F.col("n") - F.col("main.n")).alias("rows"), blocks(F.col("n")).alias("columns")), "region").select(
        "region", "set", "group", (F.col("group") == F.col("largest")).alias("main"), "rows", "columns",
        F.pmod(F.xxhash64("set"), F.col("rows")).alias("row"), F.pmod(F.xxhash64("set"), F.col("columns")).alias("column"))
    on_left = F.transform(numbers(F.col("columns")), lambda c: F.struct(F.lit(True).alias("left"), F.col("row").alias("row"), c.alias("column")))
    on_right = F.transform(numbers(F.col("rows")), lambda r: F.struct(F.lit(False).alias("left"), r.alias("row"), F.col("column").alias("column")))
    places = F.when(F.col("main"), on_right).otherwise(F.concat(on_left, on_right))
    return placed.join(sketches, "set").select("region", "set", "group", "main", "sketch", F.explode(places).alias("place")).select(
        "region", "set", "group", "main", "sketch", "place.*")


def _confirm(width: int, percent: int):
    """Whether two texts share ``percent`` of their shingles."""
    @F.pandas_udf("boolean")
    def confirm(a: pd.Series, b: pd.Series) -> pd.Series:
        sets = functools.lru_cache(maxsize=256)(lambda text: shingles(text, width))

        def linked(x: str, y: str) -> bool:
            p, q = sets(x), sets(y)
            if 100 * min(len(p), len(q)) < percent * max(len(p), len(q)):
                return False
            both = len(np.intersect1d(p, q, assume_unique=True))
            return 100 * both >= percent * (len(p) + len(q) - both)

        return pd.Series([linked(x, y) for x, y in zip(a, b)], dtype=bool)

    return confirm


def _name(docs: DataFrame, key: str, text: str) -> list:
    """Columns that find a text again: its key, never null, and a checksum for keys that repeat."""
    return [F.coalesce(F.col(f"`{key}`").cast("string"), F.lit("")).alias("id"), F.xxhash64(F.col(f"`{text}`")).alias("code")]


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80,
                keep: list[str] | None = None) -> DataFrame:
    """The group of near duplicates that each row belongs to.

    Two texts are linked if they share at least ``percent`` of their distinct
    ``width``-word shingles. Returns ``doc`` (a struct of the columns in
    ``keep``, all by default), ``n_shingles``, ``component_id`` (smallest
    ``key`` that links lead to) and ``kept``, true for one row of each group,
    that with the smallest ``key``. Texts without words are linked with
    nothing and kept. Of repeated rows one is kept. An empty table gives an
    empty result.
    """
    kept_columns = whole_row(docs if keep is None else docs.select(*[f"`{c}`" for c in keep]))
    profiled = store(docs.select(kept_columns.alias("doc"), F.col(f"`{key}`").alias("id"), F.struct(*_name(docs, key, text)).alias("one"), _profile(width)(F.col(f"`{text}`")).alias("p"))
                     .select("doc", "id", "one", "p.*", F.monotonically_increasing_id().alias("row")), "shingles")
    sets = profiled.where("n > 0").groupBy("set").agg(
        F.min("one").alias("one"), F.first("labels").alias("labels"), F.first("sketch").alias("sketch"))
    size = 4 * DEPTH
    trees = sets.select("set", "sketch", F.posexplode(F.array(*[F.substring("labels", size * t + 1, size) for t in range(ORDERS)])).alias("tree", "label"))

    ordered = trees.repartitionByRange("tree", "label", "set").sortWithinPartitions("tree", "label")
    neighbours = ordered.select("tree", "label", "sketch", "set").mapInArrow(_neighbours(percent / 100), "a binary, b binary, rank int")
    found = store(neighbours.groupBy("a", "b").agg(F.min("rank").alias("rank")), "pairs")
    proposed, crowded = found.where("rank < 2"), found.where("rank = 2").select(F.col("a").alias("set"))
    # The text of one document stands for each set that is in a pair or has to meet others.
    ends = found.select(F.col("a").alias("set")).unionByName(found.select(F.col("b").alias("set"))).distinct()
    named = sets.select("set", "one.*").join(ends, "set")
    texts = store(docs.select(*_name(docs, key, text), F.col(f"`{text}`").alias("text")).join(named, ["id", "code"]).select("set", "text"), "texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        side = lambda s: texts.select(F.col("set").alias(s), F.col("text").alias(f"text_{s}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").where(_confirm(width, percent)("text_a", "text_b")).select("a", "b")

    def apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        """Pairs of sets that are not in the same group yet."""
        of = lambda s: groups.select(F.col("id").alias(s), F.col("component").alias(f"group_{s}"))
        return pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").where(
            "group_a IS NULL OR group_b IS NULL OR group_a <> group_b").select("a", "b")

    # Closest pairs first: they join most groups, and the others matter only between groups.
    links = store(confirmed(proposed.where("rank = 0")), "links")
    groups = components(links, "a", "b")
    more = store(confirmed(apart(proposed.where("rank = 1"), groups)), "links")
    groups = components(links.unionByName(more), "a", "b")
    # What crowded sets could not propose: everything close to them outside their own group.
    links, crowded = links.unionByName(more), store(crowded, "crowded")
    region = F.struct("tree", F.substring("label", 1, 4 * LEAST_DEPTH).alias("label")).alias("region")
    sketches = texts.join(crowded, "set", "left_semi").select("set", _fine_sketch(width)("text").alias("sketch"))
    most, tried = CLOSEST, proposed.select("a", "b")
    while not crowded.isEmpty():
        grouped = crowded.join(groups.withColumnRenamed("id", "set"), "set", "left").select("set", F.xxhash64(F.coalesce("component", "set")).alias("group"))
        found = store(_blocks(trees.select(region, "set").join(grouped, "set"), sketches).groupBy("region", "row", "column").applyInArrow(
            _links_between(percent / 100, most), "a binary, b binary, more boolean"), "pairs")
        missed = found.select("a", "b").distinct()
        last = store(confirmed(missed.join(tried, ["a", "b"], "left_anti")), "links")
        if not last.isEmpty():
            links = links.unionByName(last)
            groups = components(links, "a", "b")
        # Only groups that are still apart, and had more close pairs than were tried, go on.
        unsettled = apart(found.where("more").select("a", "b"), groups).select(F.explode(F.array("a", "b")).alias("set")).distinct()
        name = groups.select(F.col("id").alias("set"), "component")
        group_of = lambda df: df.join(name, "set", "left").withColumn("component", F.coalesce("component", "set"))
        crowded = store(group_of(crowded.select("set")).join(group_of(unsettled).select("component").distinct(), "component", "left_semi").select("set"), "crowded")
        most, tried = most * WIDER, tried.unionByName(missed)
    first = profiled.select("id", "row", "n", "set").join(groups.select(F.col("id").alias("set"), "component"), "set", "left").withColumn(
        "component", F.coalesce("component", "set", F.col("row").cast("string").cast("binary")))
    named = store(first.select("id", "row", F.col("n").alias("n_shingles"), "component"), "groups")
    least = store(named.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("least"), F.count(F.lit(1)).alias("size")), "groups")
    found = join_groups(named, least, "component", "size").select("row", "n_shingles", F.col("least.id").alias("component_id"), (F.col("row") == F.col("least.row")).alias("kept"))
    return profiled.select("row", "doc").join(found, "row").select("doc", "n_shingles", "component_id", "kept")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with its own columns."""
    return near_groups(docs, key, text, width, percent).where("kept").select("doc.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents that share four fifths of their four-word shingles."""
    out = near_groups(read_table(spark, data_dir, "documents"), width=4, keep=["doc_id"])
    return out.select("doc.doc_id", "n_shingles", "component_id", "kept")

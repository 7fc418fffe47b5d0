"""A Merkle manifest of a document table, with a proof for every document.

Documents are leaves. Those of one source, in key order, form a tree in which
every three neighbours become one node; the roots of all sources form the tree
above. One root then vouches for the whole table, and a document is checked
with the few digests beside its way up.

Proofs are made for many documents at once. A block of leaves works out which
nodes its ways up need and cannot be derived from the block itself, fetches
each of them once, derives the nodes between, and writes out the single proofs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.common import join_groups, store, whole_row

#: Neighbours that become one node.
ARITY = 3
#: Levels that one task derives from a block, and the leaves of a block.
BLOCK_LEVELS = 7
BLOCK = ARITY ** BLOCK_LEVELS
#: Name of the tree over the roots of all sources; those of sources are empty or begin with "=".
TOP = "*"


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, ``:`` and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _widths(width: int) -> list[int]:
    """Nodes on each level of a tree, from its leaves to its root."""
    out = [width]
    while out[-1] > 1:
        out.append(-(-out[-1] // ARITY))
    return out


def missing_nodes(leaves: list[int], width: int) -> Iterator[tuple[int, int]]:
    """(level, position) of the fewest nodes that, with these ``leaves``, give all their ways up a tree of ``width`` leaves."""
    known = set(leaves)
    for level, n in enumerate(_widths(width)[:-1]):
        parents = {at // ARITY for at in known}
        yield from ((level, at) for p in sorted(parents) for at in range(ARITY * p, min(ARITY * p + ARITY, n)) if at not in known)
        known = parents


def _ways_up(leaves: dict[int, str], fetched: dict[tuple[int, int], str], width: int) -> tuple[str, list[dict[int, tuple[str, str]]]]:
    """The root, and for each level what stands before and after each node among its neighbours."""
    known, beside = leaves, []
    for level, n in enumerate(_widths(width)[:-1]):
        parents, around = {}, {}
        for p in {at // ARITY for at in known}:
            places = range(ARITY * p, min(ARITY * p + ARITY, n))
            row = [known[at] if at in known else fetched[level, at] for at in places]
            parents[p] = _joined(row)
            for i, at in enumerate(places):
                if at in known:
                    around[at] = ("".join(row[:i]), "".join(row[i + 1:]))
        beside.append(around)
        known = parents
    return next(iter(known.values())), beside


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their position ``at`` in each ``tree`` and its ``width``. No tree is sorted in one task."""
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    by = ["tree", *order, "_row"]
    placed = store(rows.repartitionByRange(*by).sortWithinPartitions(*by).drop("_row")
                   .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")), "leaves")
    parts = placed.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset"), F.sum("_n").over(tree).alias("width"))
    return placed.join(parts, ["tree", "_part"]).withColumn("at", F.col("_at") + F.col("_offset")).drop("_part", "_at", "_offset")


_NODES = "tree string, level int, at long, width long, digest string"


def _grown(level: int):
    """All nodes above a block, up to the next block's leaves or the root."""
    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        tree, at, width, digests = block["tree"][0].as_py(), block["at"][0].as_py(), block["width"][0].as_py(), block["digest"].to_pylist()
        out = []
        for above in range(level + 1, level + BLOCK_LEVELS + 1):
            if width == 1:
                break
            digests = [_joined(digests[i:i + ARITY]) for i in range(0, len(digests), ARITY)]
            at, width = at // ARITY, -(-width // ARITY)
            out += [(tree, above, at + i, width, d) for i, d in enumerate(digests)]
        columns = list(zip(*out)) if out else [[]] * 5
        kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
        return pa.table({n: pa.array(c, k) for n, c, k in zip(["tree", "level", "at", "width", "digest"], columns, kinds)})

    return grow


def _tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves`` (``tree``, ``at``, ``width``, ``digest``), leaves included."""
    nodes = leaves.select("tree", F.lit(0).alias("level"), "at", "width", "digest")
    lower, level = nodes, 0
    while True:
        above = store(lower.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).applyInArrow(_grown(level), _NODES), "nodes")
        nodes, level = nodes.unionByName(above), level + BLOCK_LEVELS
        lower = above.where((F.col("level") == level) & (F.col("width") > 1))
        if lower.isEmpty():
            return nodes


def _asked(block: pa.Table) -> pa.Table:
    """Nodes that a block of leaves has to fetch."""
    one = {c: block[c][0].as_py() for c in ("tree", "block", "width", "top_at", "top_width")}
    nodes = [(one["tree"], *n) for n in missing_nodes(block["at"].to_pylist(), one["width"])]
    nodes += [(TOP, *n) for n in missing_nodes([one["top_at"]], one["top_width"])]
    return pa.table({"tree": pa.array([one["tree"]] * len(nodes), pa.string()), "block": pa.array([one["block"]] * len(nodes), pa.int64()),
                     "node": pa.array([dict(zip(("tree", "level", "at"), n)) for n in nodes],
                                      pa.struct([("tree", pa.string()), ("level", pa.int32()), ("at", pa.int64())]))})


def _proved(block: pa.Table, fetched: pa.Table) -> pa.Table:
    """The proof of each leaf of a block, and what the received rows lead to with it."""
    tree, width, top_at, top_width = (block[c][0].as_py() for c in ("tree", "width", "top_at", "top_width"))
    own, top = {}, {}
    for node, digest in zip(fetched["node"].to_pylist(), fetched["digest"].to_pylist()):
        (top if node["tree"] == TOP else own)[node["level"], node["at"]] = digest
    places, leaves = block["at"].to_pylist(), block["digest"].to_pylist()
    subroot, lower = _ways_up(dict(zip(places, leaves)), own, width)
    root, upper = _ways_up({top_at: subroot}, top, top_width)
    proofs, folded = [], []
    for at, digest in zip(places, block["received"].to_pylist()):
        beside = []
        for levels, at in ((lower, at), (upper, top_at)):
            for around in levels:
                before, after = around[at]
                beside += [before, after]
                digest = _joined([before, digest, after])
                at //= ARITY
        proofs.append(_joined(beside))
        folded.append(digest)
    n = len(places)
    return pa.table({"doc": block["doc"], "leaf": block["digest"], "subroot": [subroot] * n, "root": [root] * n, "proof_sha256": proofs,
                     "folded_root": folded, "verified": [f == root for f in folded]})


def verified_documents(docs: DataFrame, columns: list[str], key: str = "doc_id", group: str = "source",
                       received: dict[str, str] | None = None, wanted: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """Check rows against the manifest of ``docs``.

    A leaf covers ``columns``. ``received`` names, for columns that may have
    changed since, the column with the value to check; without it each row is
    checked as it is. With ``wanted`` only the rows it holds for are proved,
    against the same root. Returns ``doc`` (a struct of the columns in ``keep``,
    all by default), ``leaf``, ``subroot`` (of its source), ``root``,
    ``proof_sha256`` (digest of the digests beside its way up), ``folded_root``
    (where the received row leads with them) and ``verified``.

    Rows without a source form one tree, which comes first; null keys come
    first in theirs. Repeated rows are leaves of their own. Null and empty texts
    differ, and texts of any length count whole. An empty table gives an empty
    result.
    """
    received = received or {}
    kept_columns = whole_row(docs if keep is None else docs.select(*[f"`{c}`" for c in keep]))
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    value = lambda names: leaf_digest([F.col(f"`{c}`") for c in names])
    rows = docs.select(kept_columns.alias("doc"), tree.alias("tree"), F.col(f"`{key}`").alias("key"), value(columns).alias("digest"),
                       value([received.get(c, c) for c in columns]).alias("received"), (F.lit(True) if wanted is None else wanted).alias("wanted"))
    leaves = store(_numbered(rows, ["key", "digest"]), "leaves")
    nodes = _tree_nodes(leaves)
    roots = nodes.where("width = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("source"), "digest")
    tops = store(_numbered(roots, ["source"]), "roots")
    nodes = nodes.unionByName(_tree_nodes(tops)).select(F.struct("tree", "level", "at").alias("node"), "digest")

    sizes = leaves.where("at = 0").select("tree", F.col("width").alias("size"))
    places = store(tops.select(F.col("source").alias("tree"), F.col("at").alias("top_at"), F.col("width").alias("top_width")).join(sizes, "tree"), "roots")
    asked_for = join_groups(leaves.where("wanted").withColumn("block", F.floor(F.col("at") / BLOCK)), places, "tree", "size")
    blocks = asked_for.groupBy("tree", "block")
    asked = store(blocks.applyInArrow(_asked, "tree string, block long, node struct<tree: string, level: int, at: long>"), "asked")
    # Many blocks ask for the same nodes near a root.
    found = store(nodes.join(asked.groupBy("node").agg(F.count(F.lit(1)).alias("times")), "node"), "asked")
    fetched = join_groups(asked, found, "node", "times").groupBy("tree", "block")
    out = T.StructType([T.StructField("doc", rows.schema["doc"].dataType), *[T.StructField(c, T.StringType()) for c in (
        "leaf", "subroot", "root", "proof_sha256", "folded_root")], T.StructField("verified", T.BooleanType())])
    return blocks.cogroup(fetched).applyInArrow(_proved, out)

"""The dependency graph of the catalog, and iterative graph jobs on Spark.

Each task lists the ids it depends on as comma-separated text. Resolved,
that is an edge table ``(id, upstream_id)``. Graph questions are answered
with rounds of joins over edge tables, never by collecting the graph:

* :func:`layer_dag` peels the graph in topological rounds (Kahn's algorithm
  run level by level): a node resolves once all its upstreams have, so its
  round number is its longest-path depth. Nodes on cycles, or behind unknown
  ids, never resolve.
* :func:`reachability` is a semi-naive transitive closure: each round only
  extends the pairs found in the round before.
* :func:`components` contracts undirected edges into one star per component.

Every round's state is written with ``checkpoint()`` to the session's
checkpoint folder, which cuts the lineage (a failed executor recomputes one
round, not all of them) and keeps plans small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import by_shuffle, checkpoint

#: A dependency token that names an id: a whole decimal integer, optional sign.
ID_TOKEN = r"^[+-]?[0-9]+$"


def _trim_ws(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def dependency_tokens(cat: DataFrame) -> DataFrame:
    """``(id, position, token)`` for every comma-separated dependency token,
    white space trimmed, position 1-based."""
    exploded = cat.select("id", F.posexplode(F.split(F.col("dependencies"), ",")).alias("pos", "raw"))
    return exploded.select("id", (F.col("pos") + 1).cast("int").alias("position"),
                           _trim_ws(F.col("raw")).alias("token"))


def dependency_edges(cat: DataFrame) -> DataFrame:
    """Distinct ``(id, upstream_id, known)`` edges; ``known`` tells whether
    the upstream id is a catalog task. Tokens that are not integers give no
    edge."""
    tokens = dependency_tokens(cat).where(F.col("token").rlike(ID_TOKEN))
    edges = tokens.select("id", F.col("token").try_cast("bigint").alias("upstream_id")) \
        .where(F.col("upstream_id").isNotNull()).distinct()
    ids = cat.select(F.col("id").alias("_known_id")).distinct()
    return (edges.join(by_shuffle(ids), edges.upstream_id == ids._known_id, "left")
            .select("id", "upstream_id", F.col("_known_id").isNotNull().alias("known")))


def unknown_dependencies(cat: DataFrame) -> DataFrame:
    """Dependency tokens that resolve to no task: 'empty', 'not_a_number' or
    'unknown_id', one row per bad token position."""
    tokens = dependency_tokens(cat)
    ids = cat.select(F.col("id").alias("_known_id")).distinct()
    num = F.when(F.col("token").rlike(ID_TOKEN), F.col("token").try_cast("bigint"))
    t = tokens.withColumn("_num", num).join(ids, F.col("_num") == F.col("_known_id"), "left")
    problem = (F.when(F.col("token") == "", F.lit("empty"))
               .when(F.col("_num").isNull(), F.lit("not_a_number"))
               .when(F.col("_known_id").isNull(), F.lit("unknown_id")))
    return t.select("id", "position", "token", problem.alias("problem")) \
        .where(F.col("problem").isNotNull())


def _checkpoint(df: DataFrame) -> DataFrame:
    return checkpoint(df)


def layer_dag(nodes: DataFrame, edges: DataFrame, cost: str | None = None) -> DataFrame:
    """Topological layering of ``nodes`` (``id`` and optionally ``cost``).

    ``edges`` are ``(id, upstream_id)``; an upstream that is not a node
    blocks its dependents forever. Returns ``(id, depth, path)``: depth is 0
    without upstreams, else 1 + the deepest upstream; path is the node's
    cost plus the greatest path among its upstreams. Both are NULL for nodes
    that never resolve (on a cycle, behind an unknown id or behind such a
    node).
    """
    cost_col = F.col(cost).cast("double") if cost else F.lit(0.0)
    n = nodes.select("id", cost_col.alias("cost"))
    e = _checkpoint(edges.select("id", "upstream_id").distinct())
    indegree = e.groupBy("id").agg(F.count(F.lit(1)).alias("remaining"))
    base = _checkpoint(n.join(by_shuffle(indegree), "id", "left").select(
        "id", "cost", F.coalesce("remaining", F.lit(0)).alias("remaining"),
        F.lit(None).cast("double").alias("best")))
    # One checkpoint per round: the frontier and the remaining state are
    # both filters of the round's checkpointed table.
    frontier = base.where(F.col("remaining") == 0).select("id", F.lit(0).alias("depth"), F.col("cost").alias("path"))
    state = base.where(F.col("remaining") > 0)
    layers = [frontier]
    depth = 0
    while not frontier.isEmpty():
        depth += 1
        reached = (e.join(by_shuffle(frontier.select(F.col("id").alias("upstream_id"), "path")), "upstream_id")
                   .groupBy("id").agg(F.count(F.lit(1)).alias("_hits"), F.max("path").alias("_best")))
        updated = _checkpoint(state.join(by_shuffle(reached), "id", "left").select(
            "id", "cost",
            (F.col("remaining") - F.coalesce(F.col("_hits"), F.lit(0))).alias("remaining"),
            F.greatest(F.col("best"), F.col("_best")).alias("best")))
        frontier = updated.where(F.col("remaining") == 0).select(
            "id", F.lit(depth).alias("depth"), (F.col("cost") + F.coalesce(F.col("best"), F.lit(0.0))).alias("path"))
        state = updated.where(F.col("remaining") > 0)
        layers.append(frontier)
    unresolved = state.select("id", F.lit(None).cast("int").alias("depth"),
                              F.lit(None).cast("double").alias("path"))
    out = layers[0]
    for layer in layers[1:]:
        out = out.unionByName(layer)
    return out.unionByName(unresolved).select("id", F.col("depth").cast("int"), "path")


def reachability(edges: DataFrame, src: str = "src", dst: str = "dst",
                 sources: DataFrame | None = None) -> DataFrame:
    """All ``(src, dst, hops)`` with a directed path of ``hops`` >= 1 edges
    from src to dst, hops being the shortest such path. With ``sources``
    (one ``src`` column) only paths starting there are followed."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()
    e = _checkpoint(e)
    start = e if sources is None else e.join(by_shuffle(sources.select("src").distinct()), "src", "left_semi")
    found = _checkpoint(start.withColumn("hops", F.lit(1)))
    delta = found
    hops = 1
    while not delta.isEmpty():
        hops += 1
        step = (delta.select("src", F.col("dst").alias("mid"))
                .join(by_shuffle(e.select(F.col("src").alias("mid"), "dst")), "mid")
                .select("src", "dst").distinct())
        delta = _checkpoint(step.join(by_shuffle(found), ["src", "dst"], "left_anti").withColumn("hops", F.lit(hops)))
        found = _checkpoint(found.unionByName(delta))
    return found


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(id, component)`` of every id that an edge names: the smallest id
    connected to it, ignoring direction.

    Each round moves a node's larger neighbours, then its smaller ones, to the
    smallest id among them. That shortens all paths at once, so the number of
    rounds grows with the logarithm of the longest path, and the edges end as
    one star around the smallest id of each component.
    """
    def both(e: DataFrame) -> DataFrame:
        return e.unionByName(e.select(F.col("y").alias("x"), F.col("x").alias("y")))

    def star(e: DataFrame, larger: bool) -> DataFrame:
        e = both(e) if larger else e
        least = e.groupBy("x").agg(F.min("y").alias("_least")).select("x", F.least("x", "_least").alias("_least"))
        moved = e.join(by_shuffle(least), "x")
        if larger:
            return moved.where("y > x").select(F.col("y").alias("x"), F.col("_least").alias("y")).distinct()
        own = least.select("x", F.col("_least").alias("y"))
        return moved.where("y > _least").select(F.col("y").alias("x"), F.col("_least").alias("y")).unionByName(own).distinct()

    pairs = edges.select(F.greatest(a, b).alias("x"), F.least(a, b).alias("y"))
    stars = _checkpoint(pairs.where("x > y").distinct())
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        stars = _checkpoint(star(star(stars, larger=True), larger=False))
    roots = stars.select(F.col("y").alias("id"), F.col("y").alias("component")).distinct()
    return stars.select(F.col("x").alias("id"), F.col("y").alias("component")).unionByName(roots)


def connected_components(nodes: DataFrame, edges: DataFrame, a: str = "id", b: str = "upstream_id") -> DataFrame:
    """``(id, component)``: the smallest node id connected to each node,
    ignoring edge direction. Edges to ids that are not nodes are ignored."""
    ids = nodes.select("id").distinct()
    known = (edges.select(a, b).join(ids.withColumnRenamed("id", a), a, "left_semi")
             .join(ids.withColumnRenamed("id", b), b, "left_semi"))
    return ids.join(components(known, a, b), "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def cycle_core(edges: DataFrame) -> DataFrame:
    """Edges among nodes that can lie on a cycle: repeatedly drop nodes with
    no incoming or no outgoing edge. Returns ``(src, dst)``."""
    e = _checkpoint(edges.select("src", "dst").distinct())
    while True:
        has_in = e.select(F.col("dst").alias("n")).distinct()
        has_out = e.select(F.col("src").alias("n")).distinct()
        alive = has_in.join(by_shuffle(has_out), "n")
        kept = (e.join(by_shuffle(alive.withColumnRenamed("n", "src")), "src", "left_semi")
                .join(by_shuffle(alive.withColumnRenamed("n", "dst")), "dst", "left_semi"))
        kept = _checkpoint(kept.select("src", "dst"))
        if kept.count() == e.count():
            return kept
        e = kept


def _outermost(edges: DataFrame) -> DataFrame:
    """``(id, above, below)``: the smallest ids that lead to each node and that
    it leads to, itself included. Labels spread along all edges at once, so
    there is one row per node however many paths there are."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    labels, seen = ends.select("id", F.col("id").alias("above"), F.col("id").alias("below")), None
    none = F.lit(None).cast("bigint")
    while True:
        labels = _checkpoint(labels)
        state = labels.agg(F.sum(F.col("above").cast("decimal(38,0)")), F.sum(F.col("below").cast("decimal(38,0)"))).first()
        if state == seen:
            return labels
        seen = state
        down = edges.join(by_shuffle(labels.withColumnRenamed("id", "src")), "src").select(F.col("dst").alias("id"), "above", none.alias("below"))
        up = edges.join(by_shuffle(labels.withColumnRenamed("id", "dst")), "dst").select(F.col("src").alias("id"), none.alias("above"), "below")
        labels = labels.unionByName(down).unionByName(up).groupBy("id").agg(F.min("above").alias("above"), F.min("below").alias("below"))


def strongly_connected(edges: DataFrame) -> DataFrame:
    """``(id, cycle_group, group_size)`` for every node lying on a directed
    cycle (a self-edge counts); the group is the smallest id of its strongly
    connected component.

    A node whose smallest ids above and below are the same lies on a cycle with
    that id. The others go on among nodes with equal labels, as a component's
    nodes share both; each round settles at least the smallest id that is left.
    """
    core = left = cycle_core(edges)
    groups = core.where("false").select(F.col("src").alias("id"), F.col("src").alias("cycle_group"))
    while not left.isEmpty():
        labels = _outermost(left)
        groups = groups.unionByName(labels.where("above = below").select("id", F.col("above").alias("cycle_group")))
        rest = labels.where("above <> below")
        left = cycle_core(left.join(by_shuffle(rest.withColumnRenamed("id", "src")), "src")
                          .join(by_shuffle(rest.withColumnRenamed("id", "dst")), ["dst", "above", "below"], "left_semi"))
    sizes = groups.groupBy("cycle_group").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    loops = core.where("src = dst").select(F.col("src").alias("id"), F.lit(True).alias("loop"))
    # A node between two cycles is settled on its own, but lies on none.
    return (groups.join(sizes, "cycle_group").join(loops, "id", "left").where("group_size > 1 OR loop")
            .select("id", "cycle_group", "group_size"))

"""Dependency jobs: edges, freshness, depth, readiness, cycles, impact,
families and critical paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import ages, causes, graph
from cadence.operators import readiness as ready_ops
from cadence.operators.history import distinct_errors, is_real_failure, run_totals
from cadence.operators.catalog import queue_of
from cadence.operators.runs import ROW_SOURCES, run_outcome
from cadence.plans.common import CATALOG_SQL, DEFAULT_AS_OF, load_catalog, table
from cadence.plans.schedule import AS_OF_SQL, _due_sql
from cadence.session import by_shuffle, checkpoint, new_output_path
from cadence.sources.sql import script_tables
from cadence.sources.tables import write_table


def _known(cat: DataFrame) -> DataFrame:
    return graph.dependency_edges(cat).where("known").select("id", "upstream_id")


def dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved dependency edges, flagging upstream ids missing from the catalog."""
    return graph.dependency_edges(load_catalog(spark, data_dir))


def unknown_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependency tokens that name no task."""
    return graph.unknown_dependencies(load_catalog(spark, data_dir))


def upstream_fresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per task, whether none of its known upstreams is due at ``as_of``."""
    cat = load_catalog(spark, data_dir)
    return ready_ops.upstream_fresh(cat, graph.dependency_edges(cat), as_of)


def _depths(cat: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    e = graph.dependency_edges(cat) if edges is None else edges
    return graph.layer_dag(cat.select("id"), e.select("id", "upstream_id"))


def dependency_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priority level of each task: longest chain of upstreams below it."""
    return _depths(load_catalog(spark, data_dir)).select("id", "depth")


def refresh_readiness(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which tasks are ready to refresh at ``as_of``."""
    cat = load_catalog(spark, data_dir)
    fresh = ready_ops.upstream_fresh(cat, graph.dependency_edges(cat), as_of)
    return ready_ops.refresh_readiness(cat, fresh, as_of)


def refresh_plan(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                 output_path: str | None = None) -> DataFrame:
    """The scheduled cycle's plan: queue, level and run decision per task.

    Writes the plan table to ``output_path`` (a fresh folder by default) and
    returns it as written. Tasks that run now run in ascending depth.
    """
    cat = load_catalog(spark, data_dir)
    edges = graph.dependency_edges(cat)
    fresh = ready_ops.upstream_fresh(cat, edges, as_of)
    ready = ready_ops.refresh_readiness(cat, fresh, as_of)
    depth = _depths(cat, edges).select("id", "depth")
    queue = queue_of(F.col("operational"), F.col("data_source"), test_queue=False, default="none")
    plan = (cat.select("id", queue.alias("queue")).join(by_shuffle(depth), "id", "left")
            .join(by_shuffle(ready.select("id", "due", F.col("fresh").alias("upstream_fresh"), "ready")), "id", "left")
            .withColumn("runs_now", (F.col("queue") == "cycle") | ((F.col("queue") == "standard") & F.col("ready"))))
    path = output_path or new_output_path(spark, "refresh_plan")
    write_table(plan, path)
    return spark.read.parquet(path)


def module_test_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test Only tasks with a source, as the test entry point would queue them."""
    cat = load_catalog(spark, data_dir)
    depth = _depths(cat).select("id", "depth")
    tests = cat.where((F.lower("operational") == "test only") & F.col("data_source").isNotNull())
    return tests.select("id", "name").join(by_shuffle(depth), "id", "left") \
        .select("id", "name", "depth", F.lit("Testing").alias("run_type"))


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks on dependency loops, grouped by strongly connected component."""
    known = _known(load_catalog(spark, data_dir))
    return graph.strongly_connected(known.select(F.col("upstream_id").alias("src"), F.col("id").alias("dst")))


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tasks depend on each task, directly and transitively."""
    cat = load_catalog(spark, data_dir)
    known = _known(cat)
    direct = known.groupBy(F.col("upstream_id").alias("id")).agg(F.countDistinct("id").alias("direct"))
    reach = graph.reachability(known, src="upstream_id", dst="id")
    total = (reach.where(F.col("src") != F.col("dst"))
             .groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("total")))
    return (cat.select("id").join(by_shuffle(direct), "id", "left").join(by_shuffle(total), "id", "left")
            .select("id", F.coalesce("direct", F.lit(0)).cast("bigint").alias("direct"),
                    F.coalesce("total", F.lit(0)).cast("bigint").alias("total")))


def blocked_by_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operational tasks with a paused or disabled task anywhere upstream."""
    cat = load_catalog(spark, data_dir)
    known = _known(cat)
    status = cat.select("id", F.lower("operational").alias("status"))
    blockers = status.where(F.col("status").isin("paused", "disabled")).select(F.col("id").alias("src"))
    reach = graph.reachability(known, src="upstream_id", dst="id", sources=blockers)
    victims = status.where(F.col("status") == "operational").select(F.col("id").alias("dst"))
    return (reach.join(victims, "dst", "left_semi")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.countDistinct("src").alias("n_blocking"), F.min("hops").cast("int").alias("nearest")))


def dependency_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent dependency families (weakly connected components)."""
    cat = load_catalog(spark, data_dir)
    comp = graph.connected_components(cat.select("id"), _known(cat))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("id", "component", "size")


def critical_path_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest chain of median run times ending at each task."""
    cat = load_catalog(spark, data_dir)
    runs = run_totals(table(spark, data_dir, "run_metrics").distinct())
    cost = runs.groupBy("task_id").agg(F.median("total_seconds").alias("_cost"))
    nodes = (cat.select("id").join(by_shuffle(cost), cat.id == cost.task_id, "left")
             .select("id", F.coalesce("_cost", F.lit(0.0)).alias("cost")))
    edges = graph.dependency_edges(cat).select("id", "upstream_id")
    layered = graph.layer_dag(nodes, edges, cost="cost")
    return nodes.join(by_shuffle(layered), "id").select("id", F.col("cost").cast("double"), "path") \
        .withColumnRenamed("path", "path_seconds")


def failure_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every real failure with the upstream failure it follows from and the one that started it all."""
    errors = table(spark, data_dir, "task_errors").where(is_real_failure(F.col("run_type")))
    log = checkpoint(distinct_errors(errors, "task_id", "error_timestamp"))
    return causes.root_causes(causes.error_causes(log, _known(load_catalog(spark, data_dir))))


def report_data_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oldest run behind each report's latest complete run, traced upstream.

    Upstreams on the same dependency loop as a task are left out.
    """
    cat = load_catalog(spark, data_dir)
    known = checkpoint(_known(cat))
    loops = graph.strongly_connected(known.select(F.col("upstream_id").alias("src"), F.col("id").alias("dst")))
    loop_of = lambda side: loops.select(F.col("id").alias(side), F.col("cycle_group").alias(f"loop_{side}"))
    edges = known.join(loop_of("id"), "id", "left").join(loop_of("upstream_id"), "upstream_id", "left").where(
        "NOT coalesce(loop_id = loop_upstream_id, false)").select("id", "upstream_id")
    outcomes = run_outcome(table(spark, data_dir, "task_runs"), cat)
    done = outcomes.where(F.col("complete") & is_real_failure(F.col("run_type"))).join(
        cat.select(F.col("id").alias("task_id")), "task_id", "left_semi")
    runs = checkpoint(done.select("run_id", "task_id", "started_at"))
    traced = ages.oldest_sources(runs, ages.build_edges(runs, edges))
    latest = traced.groupBy(F.col("task_id").alias("id")).agg(F.max(F.struct("started_at", "run_id", "oldest")).alias("run"))
    return latest.select("id", "run.run_id", "run.started_at", F.col("run.oldest.run_id").alias("oldest_run_id"),
                         F.col("run.oldest.task_id").alias("oldest_task_id"), F.col("run.oldest.started_at").alias("oldest_started_at"))


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that each task reads and writes, by its stored SQL and its target."""
    cat = load_catalog(spark, data_dir).withColumn("source", F.lower("data_source"))
    stored = cat.where(F.col("source").isin("sql", "sql command")).select("id", F.col("data_source_id").alias("query_id"))
    texts = table(spark, data_dir, "stored_queries").join(stored.select("query_id").distinct(), "query_id", "left_semi")
    used = stored.join(script_tables(spark, texts), "query_id").select("id", "table_name", "access")
    targets = cat.where(F.col("source").isin(*ROW_SOURCES) & F.lower("data_storage_type").isin("data warehouse", "postgres") & F.col("data_storage_id").isNotNull())
    return used.unionByName(targets.select("id", F.lower(F.replace("data_storage_id", F.lit('"'), F.lit(""))).alias("table_name"), F.lit("write").alias("access"))).distinct()


# ---------------------------------------------------------------- reference SQL

_EDGES_SQL = f"""
  SELECT DISTINCT c.id, TRY_CAST(tok AS BIGINT) AS upstream_id
  FROM (SELECT id, regexp_replace(unnest(string_split(dependencies, ',')), '^\\s+|\\s+$', '', 'g') AS tok
        FROM ({CATALOG_SQL}) x) c
  WHERE regexp_full_match(tok, '[+-]?[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL
"""

DEPENDENCY_EDGES_SQL = f"""
SELECT e.id, e.upstream_id, k.id IS NOT NULL AS known
FROM ({_EDGES_SQL}) e LEFT JOIN (SELECT DISTINCT id FROM report_tasks) k ON e.upstream_id = k.id
"""

UNKNOWN_DEPENDENCIES_SQL = f"""
WITH t AS (
  SELECT id, CAST(pos AS INTEGER) AS position, regexp_replace(tok, '^\\s+|\\s+$', '', 'g') AS token
  FROM (SELECT id, unnest(string_split(dependencies, ',')) AS tok,
               unnest(range(1, len(string_split(dependencies, ',')) + 1)) AS pos
        FROM ({CATALOG_SQL}) x WHERE dependencies IS NOT NULL))
SELECT id, position, token, problem FROM (
  SELECT t.*, CASE WHEN token = '' THEN 'empty'
    WHEN NOT regexp_full_match(token, '[+-]?[0-9]+') OR TRY_CAST(token AS BIGINT) IS NULL THEN 'not_a_number'
    WHEN NOT EXISTS (SELECT 1 FROM report_tasks r WHERE r.id = TRY_CAST(token AS BIGINT)) THEN 'unknown_id'
    END AS problem FROM t) WHERE problem IS NOT NULL
"""

UPSTREAM_FRESH_SQL = f"""
WITH c AS ({CATALOG_SQL}),
d AS (SELECT id, {_due_sql(AS_OF_SQL)} AS due FROM c),
n AS (SELECT e.id, CAST(count(*) FILTER (WHERE d.due) AS INTEGER) AS n_due
      FROM ({DEPENDENCY_EDGES_SQL}) e JOIN d ON e.upstream_id = d.id WHERE e.known GROUP BY e.id)
SELECT c.id, coalesce(n.n_due, 0) = 0 AS fresh, coalesce(n.n_due, 0) AS n_due
FROM c LEFT JOIN n ON c.id = n.id
"""

# Reachability by recursion over pairs (UNION removes repeats, so cycles end).
_REACH_SQL = f"""
  c AS ({CATALOG_SQL}),
  e AS ({DEPENDENCY_EDGES_SQL}),
  ke AS (SELECT id, upstream_id FROM e WHERE known),
  r(src, dst) AS (SELECT upstream_id, id FROM ke
                  UNION SELECT r.src, ke.id FROM r JOIN ke ON ke.upstream_id = r.dst),
  bad0 AS (SELECT id FROM e WHERE NOT known UNION SELECT src FROM r WHERE src = dst),
  bad AS (SELECT id FROM bad0 UNION SELECT r.dst FROM r JOIN bad0 ON r.src = bad0.id)
"""

# A task is unresolved when an unknown id or a cycle lies at or above it;
# the others take the longest path from a task without upstreams.
DEPENDENCY_DEPTH_SQL = f"""
WITH RECURSIVE {_REACH_SQL},
p(id, depth) AS (
  SELECT id, 0 FROM c WHERE id NOT IN (SELECT id FROM e)
  UNION SELECT ke.id, p.depth + 1 FROM ke JOIN p ON ke.upstream_id = p.id
  WHERE ke.id NOT IN (SELECT id FROM bad))
SELECT c.id, CAST(CASE WHEN c.id NOT IN (SELECT id FROM bad)
  THEN (SELECT max(depth) FROM p WHERE p.id = c.id) END AS INTEGER) AS depth
FROM c
"""

DOWNSTREAM_IMPACT_SQL = f"""
WITH RECURSIVE {_REACH_SQL}
SELECT c.id,
  (SELECT count(DISTINCT ke.id) FROM ke WHERE ke.upstream_id = c.id) AS direct,
  (SELECT count(DISTINCT r.dst) FROM r WHERE r.src = c.id AND r.dst <> c.id) AS total
FROM c
"""

DEPENDENCY_CYCLES_SQL = f"""
WITH RECURSIVE {_REACH_SQL},
m AS (SELECT a.dst AS id, a.src AS member FROM r a JOIN r b ON a.src = b.dst AND a.dst = b.src)
SELECT id, min(member) AS cycle_group, CAST(count(*) AS INTEGER) AS group_size FROM m GROUP BY id
"""

BLOCKED_BY_FAILURE_SQL = f"""
WITH RECURSIVE {_REACH_SQL},
s AS (SELECT id, lower(operational) AS status FROM c),
h(src, dst, hops) AS (
  SELECT ke.upstream_id, ke.id, 1 FROM ke JOIN s ON ke.upstream_id = s.id
  WHERE s.status IN ('paused', 'disabled')
  UNION SELECT h.src, ke.id, h.hops + 1 FROM h JOIN ke ON ke.upstream_id = h.dst WHERE h.hops < 64)
SELECT h.dst AS id, count(DISTINCT h.src) AS n_blocking, CAST(min(h.hops) AS INTEGER) AS nearest
FROM h JOIN s ON h.dst = s.id WHERE s.status = 'operational' GROUP BY h.dst
"""

DEPENDENCY_COMPONENTS_SQL = f"""
WITH RECURSIVE c AS ({CATALOG_SQL}),
e AS ({DEPENDENCY_EDGES_SQL}),
u AS (SELECT id AS a, upstream_id AS b FROM e WHERE known AND id <> upstream_id
      UNION SELECT upstream_id, id FROM e WHERE known AND id <> upstream_id),
ur(a, b) AS (SELECT id, id FROM c UNION SELECT ur.a, u.b FROM ur JOIN u ON u.a = ur.b),
comp AS (SELECT a AS id, min(b) AS component FROM ur GROUP BY a)
SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""

CRITICAL_PATH_RUNTIME_SQL = f"""
WITH RECURSIVE {_REACH_SQL},
m AS (SELECT task_id, median(coalesce(data_retrieval_time, 0) + coalesce(data_storage_time, 0)
        + coalesce(file_storage_time, 0)) AS med
      FROM (SELECT DISTINCT * FROM run_metrics) GROUP BY task_id),
k AS (SELECT c.id, CAST(coalesce(m.med, 0) AS DOUBLE) AS cost FROM c LEFT JOIN m ON c.id = m.task_id),
p(id, path) AS (
  SELECT k.id, k.cost FROM k WHERE k.id NOT IN (SELECT id FROM e)
  UNION SELECT ke.id, p.path + k.cost FROM ke JOIN p ON ke.upstream_id = p.id JOIN k ON k.id = ke.id
  WHERE ke.id NOT IN (SELECT id FROM bad))
SELECT k.id, k.cost, CASE WHEN k.id NOT IN (SELECT id FROM bad)
  THEN (SELECT max(path) FROM p WHERE p.id = k.id) END AS path_seconds
FROM k
"""

MODULE_TEST_PLAN_SQL = f"""
SELECT c.id, c.name, d.depth, 'Testing' AS run_type
FROM ({CATALOG_SQL}) c JOIN ({DEPENDENCY_DEPTH_SQL}) d ON c.id = d.id
WHERE lower(c.operational) = 'test only' AND c.data_source IS NOT NULL
"""

_DUE_BY_STATUS = """CASE lower(operational)
    WHEN 'operational' THEN {due}
    WHEN 'paused' THEN last_attempt IS NULL
      OR date_trunc('hour', last_attempt) < date_trunc('hour', TIMESTAMP '2024-03-27 10:30:00')
    WHEN 'disabled' THEN last_attempt IS NULL
      OR (DATE '2024-03-27' - CAST(last_attempt AS DATE)) >= 1
    ELSE FALSE END""".format(due=_due_sql(AS_OF_SQL))

REFRESH_READINESS_SQL = f"""
WITH c AS ({CATALOG_SQL}),
f AS ({UPSTREAM_FRESH_SQL}),
r AS (SELECT c.id, lower(c.operational) AS status, coalesce({_DUE_BY_STATUS}, FALSE) AS due,
        coalesce(lower(c.run_requested) = 'true', FALSE) AS requested, coalesce(f.fresh, TRUE) AS fresh
      FROM c LEFT JOIN f ON c.id = f.id)
SELECT id, status, due, requested, fresh,
  coalesce(CASE WHEN status IN ('operational', 'paused', 'disabled') THEN (due AND fresh) OR (requested AND NOT due)
    WHEN status = 'cycle' THEN TRUE ELSE FALSE END, FALSE) AS ready
FROM r
"""

REFRESH_PLAN_SQL = f"""
WITH c AS ({CATALOG_SQL}),
r AS ({REFRESH_READINESS_SQL}),
d AS ({DEPENDENCY_DEPTH_SQL})
SELECT c.id, q.queue, d.depth, r.due, r.fresh AS upstream_fresh, r.ready,
  q.queue = 'cycle' OR (q.queue = 'standard' AND r.ready) AS runs_now
FROM c JOIN (SELECT id, CASE WHEN lower(operational) = 'cycle' THEN 'cycle'
    WHEN lower(operational) = 'test only' THEN 'test'
    WHEN lower(operational) IN ('operational', 'paused', 'disabled') AND data_source IS NOT NULL THEN 'standard'
    ELSE 'none' END AS queue FROM ({CATALOG_SQL}) x) q ON c.id = q.id
LEFT JOIN r ON c.id = r.id LEFT JOIN d ON c.id = d.id
"""

import pytest
from pyspark.sql import functions as F

from cadence.operators import graph
from cadence.plans import lineage as plans
from cadence.plans import sheets
from cadence.session import checkpoint
from cadence.sources.tables import write_table
from tests.helpers import assert_same_rows

ORACLE = ["dependency_edges", "unknown_dependencies", "upstream_fresh", "dependency_depth",
          "downstream_impact", "dependency_cycles", "blocked_by_failure", "dependency_components",
          "critical_path_runtime", "module_test_plan", "refresh_readiness", "refresh_plan"]


@pytest.mark.parametrize("name", ORACLE)
def test_matches_sql(spark, sf_dir, duck_sf, name):
    df = getattr(plans, name)(spark, sf_dir)
    assert_same_rows(df, duck_sf, getattr(plans, name.upper() + "_SQL"))


def _cat(spark, deps):
    return spark.createDataFrame(list(deps.items()), "id bigint, dependencies string")


def test_depth_golden(spark):
    cat = _cat(spark, {1: None, 2: "1", 3: "1,2", 4: "3, 1"})
    got = {r["id"]: r["depth"] for r in graph.layer_dag(cat.select("id"), graph.dependency_edges(cat)).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 3}


def test_depth_unresolved_on_cycles_and_unknown_ids(spark):
    cat = _cat(spark, {1: None, 2: "3", 3: "2", 4: "2", 5: "99", 6: "6", 7: "1, abc"})
    got = {r["id"]: r["depth"] for r in graph.layer_dag(cat.select("id"), graph.dependency_edges(cat)).collect()}
    assert got == {1: 0, 2: None, 3: None, 4: None, 5: None, 6: None, 7: 1}


def test_depth_rises_along_edges(spark, sf_dir):
    depth = plans.dependency_depth(spark, sf_dir)
    edges = plans.dependency_edges(spark, sf_dir).where("known")
    bad = (edges.join(depth, "id").join(depth.select(F.col("id").alias("upstream_id"), F.col("depth").alias("ud")),
                                        "upstream_id")
           .where(F.col("depth").isNotNull() & F.col("ud").isNotNull() & (F.col("depth") <= F.col("ud"))))
    assert bad.count() == 0


def test_cycles_and_components(spark):
    cat = _cat(spark, {1: "2", 2: "3", 3: "1", 4: "4", 5: "1", 6: None})
    edges = graph.dependency_edges(cat).where("known")
    scc = {r["id"]: (r["cycle_group"], r["group_size"]) for r in graph.strongly_connected(
        edges.select(F.col("upstream_id").alias("src"), F.col("id").alias("dst"))).collect()}
    assert scc == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}
    comp = {r["id"]: r["component"] for r in graph.connected_components(cat.select("id"), edges).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 5: 1, 4: 4, 6: 6}


def test_nodes_between_cycles_lie_on_none(spark):
    # Two cycles (5, 6) and (2, 9, 7) with 1 and 8 on paths between them, and a chain of cycles in falling order.
    edges = [(5, 6), (6, 5), (6, 1), (1, 8), (8, 2), (2, 9), (9, 7), (7, 2), (5, 9),
             (40, 41), (41, 40), (41, 30), (30, 31), (31, 30), (31, 20), (20, 20)]
    got = {r["id"]: (r["cycle_group"], r["group_size"]) for r in graph.strongly_connected(
        spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    assert got == {5: (5, 2), 6: (5, 2), 2: (2, 3), 9: (2, 3), 7: (2, 3), 40: (40, 2), 41: (40, 2), 30: (30, 2), 31: (30, 2), 20: (20, 1)}
    assert graph.strongly_connected(spark.createDataFrame([(1, 2)], "src bigint, dst bigint")).count() == 0


def test_unknown_token_kinds(spark):
    cat = _cat(spark, {1: "2,, abc,12a, 99", 2: None})
    got = sorted((r["position"], r["token"], r["problem"]) for r in graph.unknown_dependencies(cat).collect())
    assert got == [(2, "", "empty"), (3, "abc", "not_a_number"), (4, "12a", "not_a_number"),
                   (5, "99", "unknown_id")]


@pytest.mark.parametrize("query", [
    plans.dependency_depth, plans.blocked_by_failure, plans.refresh_plan, plans.module_test_plan, sheets.workbook_delivery,
    plans.critical_path_runtime, plans.downstream_impact])
def test_rounds_pass_no_table_through_the_driver(spark, small_dir, monkeypatch, query):
    ran = []

    def kept(df):
        out = checkpoint(df)
        ran.append(df._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(graph, "checkpoint", kept)
    query(spark, small_dir)
    rounds = ran[2:]
    assert rounds and not any("Broadcast" in plan for plan in rounds)


@pytest.mark.parametrize("query", [
    plans.refresh_plan, plans.module_test_plan, sheets.workbook_delivery, plans.critical_path_runtime, plans.downstream_impact])
def test_no_part_of_the_catalog_passes_through_the_driver(spark, small_dir, monkeypatch, query):
    ran = []

    def noted(run):
        def call(df, *args):
            ran.append(df._jdf.queryExecution().executedPlan().toString())
            return run(df, *args)
        return call

    monkeypatch.setattr(graph, "checkpoint", noted(checkpoint))
    monkeypatch.setattr(sheets, "checkpoint", noted(checkpoint))
    monkeypatch.setattr(plans, "write_table", noted(write_table))
    noted(lambda df: df)(query(spark, small_dir))
    assert len(ran) > 2 and not any("Broadcast" in plan for plan in ran)

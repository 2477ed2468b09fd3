"""Connected components against hand-made graphs and a union-find."""

import random

from adlens.operators import graph
from adlens.operators.graph import component_members, connected_components, identity_components
from tests.helpers import log_rows, skew_settings


def _components(spark, edges, vertices=None):
    e = spark.createDataFrame(edges, "src string, dst string")
    v = None if vertices is None else spark.createDataFrame([(x,) for x in vertices], "id string")
    return {r["id"]: r["component"] for r in connected_components(e, v).collect()}


def _union_find(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_two_small_components(spark):
    got = _components(spark, [("d", "b"), ("b", "a"), ("c", "d"), ("q", "p"), ("r", "q"), ("r", "r")])
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "p": "p", "q": "p", "r": "p"}


def test_edges_of_a_hub_are_split_over_tasks(spark):
    """With broadcasting off and low skew thresholds, both joins of a round
    read the hub's edges as a split, skewed partition."""
    with skew_settings(spark):
        hub = spark.range(20_000, numPartitions=8).selectExpr("id + 10 as u", "cast(5 as bigint) as v")
        edges = graph.cut_lineage(hub, "test")
        for step in (graph._large_star, graph._small_star):
            source = edges if step is graph._large_star else edges.selectExpr("cast(9e9 as bigint) as u", "u as v")
            out = step(graph.cut_lineage(source, "test"))
            out.collect()
            plan = out._jdf.queryExecution().executedPlan().toString()
            assert "skew=true" in plan, plan


def test_long_chain_and_isolated_vertices(spark):
    n = 300
    names = [f"v{i:04d}" for i in range(n)]
    order = names[:]
    random.Random(7).shuffle(order)
    edges = list(zip(order, order[1:]))
    got = _components(spark, edges, names + ["zz-alone"])
    assert set(got.values()) == {"v0000", "zz-alone"}


def test_random_graphs_match_union_find(spark):
    rng = random.Random(11)
    for trial in range(3):
        vertices = [f"n{rng.randrange(10**6):06d}" for _ in range(400)]
        vertices = sorted(set(vertices))
        edges = [(rng.choice(vertices), rng.choice(vertices)) for _ in range(300)]
        got = _components(spark, edges, vertices)
        assert got == _union_find(edges, vertices)


def test_ids_with_one_neighbour_stay_out_of_the_rounds(spark, monkeypatch):
    rng, seen = random.Random(13), []
    edges = {(f"n{rng.randrange(90):02d}", f"{rng.choice('amz')}{rng.randrange(400):03d}") for _ in range(250)}
    edges |= {(src, src) for src, _ in edges}
    solve = graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda e: seen.append(e.count()) or solve(e))
    got = graph.star_components(spark.createDataFrame(sorted(edges), "src string, dst string")).collect()
    assert {r["id"]: r["component"] for r in got} == _union_find(edges, sorted({dst for _, dst in edges})) and len(got) == len({dst for _, dst in edges})
    ends = [dst for _, dst in edges]
    assert 0 < seen[0] <= len(ends) - len(set(ends))


def test_finished_stars_and_loose_ends_stay_out_of_the_rounds(spark, monkeypatch):
    seen, large_star = [], graph._large_star
    monkeypatch.setattr(graph, "_large_star", lambda e: seen.append(e.count()) or large_star(e))
    pairs = [(f"p{i:03d}", f"q{i:03d}") for i in range(100)]
    chain = [("a", "d"), ("b", "d"), ("b", "c"), ("c", "e")]
    loose = [("a", f"s{i:02d}") for i in range(50)]
    edges = pairs + chain + loose
    assert _components(spark, edges) == _union_find(edges, {v for edge in edges for v in edge})
    assert seen and max(seen) <= len(chain)


def test_a_days_new_ids_with_one_label_stay_out_of_the_rounds(spark, monkeypatch):
    seen, solve = [], graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda e: seen.append(e.count()) or solve(e))
    edges = [("m", f"n{i:03d}") for i in range(50)] + [("x", f"y{i:03d}") for i in range(50)] + [("p", "x"), ("p", "b")]
    known = spark.createDataFrame([("x", "k"), ("b", "b")], "id string, component string")
    got = graph.merge_components(spark.createDataFrame(edges, "src string, dst string"), known).collect()
    want = {("m", "m", False), ("k", "b", True), ("b", "b", True), ("p", "b", False)}
    want |= {(f"n{i:03d}", "m", False) for i in range(50)} | {(f"y{i:03d}", "b", False) for i in range(50)}
    assert {(r["id"], r["component"], r["stored"]) for r in got} == want and len(got) == len(want)
    assert 0 < seen[0] <= 2


def test_hub_with_many_spokes(spark):
    edges = [("hub", f"s{i:05d}") for i in range(2000)] + [("s00001", "a-first")]
    got = _components(spark, edges)
    assert set(got.values()) == {"a-first"}


def test_identity_ids_compare_exactly(spark):
    # 'Aa' and 'BB' share a 32-bit string hash; they must stay apart.
    log = log_rows(spark, [{"imei": "Aa"}, {"imei": "BB"}, {"imei": "x", "mac": "X "}, {"mac": "X"}])
    comps = {r["id"]: r["component"] for r in identity_components(log).collect()}
    assert comps == {"IM:Aa": "IM:Aa", "IM:BB": "IM:BB", "IM:x": "IM:x", "MAC:X ": "IM:x", "MAC:X": "MAC:X"}
    members = {r["component"]: (r["members"], r["size"]) for r in component_members(identity_components(log)).collect()}
    assert members["IM:x"] == (["IM:x", "MAC:X "], 2)

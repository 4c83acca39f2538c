"""Graph operators on the seven-node graph described in the fixtures, against hand-derived
values and brute-force versions."""

import random
from collections import deque
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reelnet.operators import graph as gr
from reelnet.operators import iterative as it
from reelnet.operators import metrics as me
from reelnet.operators import selection as sel
from reelnet.session import cut_lineage

NODES = [(1, "Ada", "red", "lead", 3.0), (2, "Bo", "red", "lead", 0.0), (3, "Cy", "blue", "crew", 2.0),
         (4, "Di", "blue", "crew", None), (5, "Ed", "green", "", 1.0), (6, "Flo", "green", "guest", 2.0),
         (7, "Gus", "green", "guest", 5.0)]
EDGES = [(1, 2, "film", 2), (3, 1, "film", 1), (2, 3, "tv", 1), (3, 4, "tv", 0), (4, 5, "stage", 3),
         (5, 6, "stage", 1)]


@pytest.fixture(scope="module")
def g(spark):
    nodes = spark.createDataFrame(NODES, "node_id long, label string, color string, role string, score double")
    edges = spark.createDataFrame(EDGES, "src long, dst long, kind string, weight long")
    return nodes, edges


def seeds(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "seed long")


def pairs(df, a="seed", b="node_id"):
    return sorted((r[a], r[b]) for r in df.collect())


def test_neighbourhoods(spark, g):
    nodes, edges = g
    adj = gr.adjacency(edges)
    assert pairs(gr.neighbors(adj, seeds(spark, [1]))) == [(1, 2), (1, 3)]
    assert pairs(gr.two_hop_neighbors(adj, seeds(spark, [1]))) == [(1, 1), (1, 2), (1, 3), (1, 4)]
    tiers = {r.node_id: r.hop for r in gr.neighborhood_tiers(adj, seeds(spark, [1])).collect()}
    assert tiers == {1: 0, 2: 1, 3: 1, 4: 2}
    t = gr.neighborhood_tiers(adj, seeds(spark, [7, 99])).collect()
    assert sorted((r.seed, r.node_id, r.hop) for r in t) == [(7, 7, 0), (99, 99, 0)]


def test_neighbourhood_view_and_selection(spark, g):
    nodes, edges = g
    view = {r.node_id: r for r in sel.neighborhood_view(nodes, edges, [1, 6]).collect()}
    assert view[1].color == "red" and view[2].label == "Bo" and view[3].hop == 1
    assert view[4].color == "rgba(150,150,150,0.75)" and view[4].label == "Di"
    for i in (5, 6, 7):
        assert view[i].label is None and view[i].color == "rgba(200,200,200,0.5)" and view[i].hop is None
    empty = sel.neighborhood_view(nodes, edges, [])
    assert sorted((r.node_id, r.label, r.color) for r in empty.collect()) == sorted((n[0], n[1], n[2]) for n in NODES)
    shown = sel.select_nodes(nodes, [2, 2, 5]).collect()
    assert len(shown) == 7 and sorted(r.node_id for r in shown if not r.hidden) == [2, 5]
    assert all(r.label is None for r in shown if r.hidden)
    assert all(not r.hidden for r in sel.select_nodes(nodes, [99]).collect())
    assert all(r.hidden for r in sel.select_nodes(nodes, [99], on_empty="none").collect())


def test_property_filters(spark, g):
    nodes, edges = g
    ids = lambda df: sorted(r.node_id for r in df.collect())
    assert ids(sel.match_nodes(nodes, "role", ["crew"])) == [3, 4]
    assert ids(sel.match_nodes(nodes, "score", ["0", "2"])) == [3, 6]
    assert ids(sel.match_nodes(nodes, "score", ["0", "2"], match_falsy=True)) == [2, 3, 6]
    assert ids(sel.match_nodes(nodes, "score", ["x"])) == []
    assert ids(sel.match_edge_endpoints(edges, "weight", ["0"])) == []
    vn, ve = sel.filter_graph(nodes, edges, "edge", "kind", ["film"])
    assert ids(vn) == [1, 2, 3] and sorted((r.src, r.dst) for r in ve.collect()) == [(1, 2), (2, 3), (3, 1)]
    vn, ve = sel.filter_graph(nodes, edges, "node", "role", [""])
    assert len(ids(vn)) == 7 and ve.count() == 6
    vn, ve = sel.filter_graph(nodes, edges, "node", "role", [""], on_empty="none")
    assert vn.count() == 0 and ve.count() == 0
    with pytest.raises(ValueError):
        sel.filter_graph(nodes, edges, "path", "role", ["x"])


def test_update_nodes_clears_values(spark, g):
    nodes, _ = g
    # Made-up edit log; node 9 does not exist.
    upd = spark.createDataFrame(
        [(1, 1, "Old", "x", "2024-01-02 00:00:00"), (2, 1, None, "y", "2024-01-03 00:00:00"),
         (3, 9, "Nope", "z", "2024-01-01 00:00:00"), (4, 2, "B1", None, "2024-01-01 00:00:00"),
         (5, 2, "B2", "c", "2024-01-01 00:00:00")],
        "change_id long, node_id long, label string, color string, changed_at string"
    ).withColumn("changed_at", F.to_timestamp("changed_at"))
    out, unknown = sel.update_nodes(nodes, upd)
    got = {r.node_id: (r.label, r.color) for r in out.collect()}
    assert got[1] == (None, "y") and got[2] == ("B2", "c") and got[3] == ("Cy", "blue")
    assert [r.node_id for r in unknown.collect()] == [9]


def _bfs_all(n_ids, links):
    adj = {i: set() for i in n_ids}
    for u, v in links:
        adj[u].add(v)
        adj[v].add(u)
    dist, sigma = {}, {}
    for s in n_ids:
        d, sg, q = {s: 0}, {s: 1.0}, deque([s])
        while q:
            x = q.popleft()
            for y in adj[x]:
                if y not in d:
                    d[y] = d[x] + 1
                    sg[y] = 0.0
                    q.append(y)
                if d[y] == d[x] + 1:
                    sg[y] += sg[x]
        dist[s], sigma[s] = d, sg
    return adj, dist, sigma


def test_measures(spark, g):
    nodes, edges = g
    links = gr.simple_links(nodes, edges)
    deg = {r.node_id: r.degree for r in me.degrees(nodes, links).collect()}
    assert deg == {1: 2, 2: 2, 3: 3, 4: 2, 5: 2, 6: 1, 7: 0}
    assert sum(deg.values()) == 2 * links.count()
    comp = {r.node_id: (r.component, r.size) for r in it.connected_components(nodes, links).collect()}
    assert all(comp[i] == (1, 6) for i in range(1, 7)) and comp[7] == (7, 1)
    pc = {r.node_id: r for r in it.path_centrality(nodes, links).collect()}
    assert [round(pc[i].betweenness, 6) for i in range(1, 8)] == [0, 0, 6, 6, 4, 0, 0]
    assert round(pc[1].harmonic, 6) == 3.083333
    tri = {r.node_id: round(r.coefficient, 6) for r in me.triangles(nodes, links).collect()}
    assert [tri[i] for i in range(1, 8)] == [1, 1, 0.333333, 0, 0, 0, 0]
    assert round(me.degree_assortativity(nodes, links).first().r, 6) == -0.090909
    com = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, "b"), (6, "b"), (7, "c")],
                                "node_id long, c string")
    assert round(me.modularity(com, links, "c").first().q, 6) == 0.319444
    pr = it.pagerank(nodes, links).collect()
    assert abs(sum(r.rank for r in pr) - 1) < 1e-9


def test_shortest_paths_match_brute_force(spark, g):
    nodes, edges = g
    links = gr.simple_links(nodes, edges)
    lk = [(r.u, r.v) for r in links.collect()]
    ids = [n[0] for n in NODES]
    _, dist, sigma = _bfs_all(ids, lk)
    got = it.shortest_paths(links, seeds(spark, ids), max_hops=None).collect()
    want = {(s, v): (d, sigma[s][v]) for s in ids for v, d in dist[s].items()}
    assert {(r.seed, r.node_id): (r.hop, r.n_paths) for r in got} == want
    two = it.shortest_paths(links, seeds(spark, [1]), max_hops=2).collect()
    tiers = gr.neighborhood_tiers(gr.both_directions(links), seeds(spark, [1])).collect()
    assert sorted((r.node_id, r.hop) for r in two) == sorted((r.node_id, r.hop) for r in tiers)


def _dependencies(adj, dist, sigma, s):
    """Brandes' dependencies of every node on paths from s, summed from the far end in."""
    delta = {v: 0.0 for v in dist[s]}
    for w in sorted(dist[s], key=lambda v: -dist[s][v]):
        for v in adj[w]:
            if dist[s].get(v) == dist[s][w] - 1:
                delta[v] += sigma[s][v] / sigma[s][w] * (1 + delta[w])
    return delta


def test_approx_betweenness_is_the_scaled_pivot_sum(spark, g):
    nodes, edges = g
    links = gr.simple_links(nodes, edges)
    lk = [(r.u, r.v) for r in links.collect()]
    ids = [n[0] for n in NODES]
    adj, dist, sigma = _bfs_all(ids, lk)
    exact = {r.node_id: r.betweenness for r in it.path_centrality(nodes, links).collect()}
    every = it.approx_betweenness(nodes, links, n_pivots=50).collect()
    assert {r.n_pivots for r in every} == {7}
    assert all(abs(r.betweenness - exact[r.node_id]) < 1e-9 for r in every)
    piv = sorted(r.node_id for r in it.hash_pivots(nodes, 3).collect())
    assert len(piv) == 3 and piv == sorted(r.node_id for r in it.hash_pivots(nodes.repartition(4), 3).collect())
    want = {i: 0.0 for i in ids}
    for s in piv:
        for v, d in _dependencies(adj, dist, sigma, s).items():
            if v != s:
                want[v] += d
    got = {r.node_id: r.betweenness for r in it.approx_betweenness(nodes, links, n_pivots=3).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[i] - want[i] / 2 * 7 / 3) < 1e-9 for i in ids)


def test_results_do_not_depend_on_partitioning(spark, g):
    nodes, edges = g
    links = gr.simple_links(nodes, edges)
    a = sorted(tuple(r) for r in it.label_propagation(nodes, links).collect())
    b = sorted(tuple(r) for r in it.label_propagation(nodes.repartition(5), links.repartition(3)).collect())
    assert a == b
    c1 = sorted(tuple(r) for r in it.connected_components(nodes.repartition(4), links.repartition(7)).collect())
    c2 = sorted(tuple(r) for r in it.connected_components(nodes, links.coalesce(1)).collect())
    assert c1 == c2


def test_components_on_a_long_path(spark):
    n = 200
    nodes = spark.range(1, n + 1).select(F.col("id").alias("node_id"))
    links = spark.range(1, n).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    got = it.connected_components(nodes, links)
    assert got.select("component").distinct().collect()[0][0] == 1 and got.filter("size = 200").count() == n
    with pytest.raises(it.RoundLimitReached):
        it.connected_components(nodes, links, max_rounds=1)


def test_load_graph_quarantines_unknown_ends(spark, g):
    nodes, edges = g
    extra = edges.unionByName(spark.createDataFrame([(1, 42, "tv", 1), (5, 5, "film", 2)], edges.schema))
    kept, bad = gr.load_graph(nodes, extra)
    assert kept.count() == 7 and [r.missing_id for r in bad.collect()] == [42]
    dup = nodes.unionByName(nodes.limit(1))
    with pytest.raises(ValueError):
        gr.load_graph(dup, edges)


def test_triangles_are_counted_once_in_however_many_cells(spark):
    # Two networks of 40 nodes on the same ids: one of casts that overlap, one of every third pair.
    pairs = [(a, b) for a in range(40) for b in range(a + 1, 40)]
    networks = {2001: {p for p in pairs if p[0] // 8 == p[1] // 8 or (p[0] % 5 == p[1] % 5)}, 2002: set(pairs[::3])}
    rows = [(year, a, b) for year, links in networks.items() for a, b in links]
    want = {}
    for year, links in networks.items():
        for a, b, c in combinations(range(40), 3):
            if {(a, b), (a, c), (b, c)} <= links:
                for node in (a, b, c):
                    want[year, node] = want.get((year, node), 0) + 1
    table = spark.createDataFrame(rows, "year int, u long, v long")
    for cell_links in (1000, 150, 20):
        found = me.triangle_corners(table, "year", cell_links).groupBy("year", "node").agg(F.sum("triangles").alias("n")).collect()
        assert {(r.year, r.node): r.n for r in found} == want


def test_neighbourhoods_of_a_hub_are_spread_over_tasks(spark):
    # Node 0 is linked with 1 to 400; seeds are 1 to 40, which reach each other only through it.
    edges = spark.range(1, 401).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    seeds = spark.range(1, 41).withColumnRenamed("id", "seed")
    adj = gr.adjacency(edges)
    two = gr.two_hop_neighbors(adj, seeds)
    assert {tuple(r) for r in two.collect()} == {(s, n) for s in range(1, 41) for n in range(1, 401)}
    tiers = gr.neighborhood_tiers(adj, seeds).collect()
    assert {(r.seed, r.node_id): r.hop for r in tiers} == {(s, n): 0 if s == n else 1 if n == 0 else 2 for s in range(1, 41) for n in range(401)}
    assert len(tiers) == 40 * 401
    _, lists = gr._reached(adj, seeds)
    assert lists.filter("seed = 1").select("slot").distinct().count() == gr.SLOTS


def stored_tables(monkeypatch):
    """The tables that iterative jobs store from now on, in order."""
    stored = []
    monkeypatch.setattr(it, "cut_lineage", lambda df: stored.append(df) or cut_lineage(df))
    return stored


def test_each_search_step_joins_links_only(g, spark, monkeypatch):
    nodes, edges = g
    stored = stored_tables(monkeypatch)
    found = it.shortest_paths(gr.simple_links(nodes, edges), seeds(spark, [1])).collect()
    assert {r.node_id: (r.hop, r.n_paths) for r in found} == {1: (0, 1), 2: (1, 1), 3: (1, 1), 4: (2, 1), 5: (3, 1), 6: (4, 1)}
    steps = [df._jdf.queryExecution().optimizedPlan().toString() for df in stored[2:]]
    assert len(steps) == 5 and all(plan.count("Join ") == 1 for plan in steps)


def test_pagerank_stores_links_without_weights(g, monkeypatch):
    nodes, edges = g
    stored = stored_tables(monkeypatch)
    assert sum(r["rank"] for r in it.pagerank(nodes, gr.simple_links(nodes, edges), rounds=2).collect()) == pytest.approx(1)
    assert [df.columns for df in stored if "dst" in df.columns] == [["src", "dst"]]


def test_nodes_are_not_broadcast(g):
    nodes, edges = g
    plan = gr.simple_links(nodes, edges)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_walks_are_not_broadcast(g, spark, monkeypatch):
    stored = []
    monkeypatch.setattr(gr, "cut_lineage", lambda df: stored.append(df) or cut_lineage(df))
    _, two = gr._reached(gr.adjacency(g[1]), seeds(spark, [1]))
    for df in (stored[-1], two):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan

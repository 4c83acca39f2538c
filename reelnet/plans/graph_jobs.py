"""Jobs on the exported person network (graph_nodes, graph_edges, node_updates).

Neighbourhood and filter jobs use the edges as stored; the measures use the simple graph
G: known nodes, and distinct unordered links between two different known nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelnet.operators import graph as gr
from reelnet.operators import iterative as it
from reelnet.operators import metrics as me
from reelnet.operators import selection as sel
from reelnet.session import cut_lineage, new_work_path, read_table, write_beside


def _nodes_edges(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "graph_nodes"), read_table(spark, root, "graph_edges")


def _simple(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, links) of G; the links, a validated and deduplicated edge set that every
    measure reads several times, are stored once in the shared folder."""
    nodes, edges = _nodes_edges(spark, root)
    return nodes, cut_lineage(gr.simple_links(nodes, edges))


def lead_seeds(nodes: DataFrame) -> DataFrame:
    """Seed nodes: role 'lead' and a score of at least 7 (NaN is not)."""
    return nodes.filter((F.col("role") == "lead") & (F.col("score") >= 7) & ~F.isnan("score")).select(
        F.col("node_id").alias("seed"))


SEEDS_SQL = "SELECT node_id AS seed FROM graph_nodes WHERE role = 'lead' AND score >= 7 AND NOT isnan(score)"
ADJ_SQL = "SELECT src, dst FROM graph_edges UNION SELECT dst, src FROM graph_edges"
LINKS_SQL = """SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM graph_edges
  WHERE src <> dst AND src IN (SELECT node_id FROM graph_nodes) AND dst IN (SELECT node_id FROM graph_nodes)"""


def load_graph(spark: SparkSession, root: str, rejected: str | None = None) -> DataFrame:
    """Edges whose both ends are known nodes, unchanged; fails if a node id repeats.

    Edges with an unknown end are written to ``rejected`` with the missing id (by default to
    a new folder ``rejected-edges-...`` under the shared one).
    """
    nodes, edges = _nodes_edges(spark, root)
    kept, unknown = gr.load_graph(nodes, edges)
    write_beside(unknown, rejected, "rejected-edges")
    return kept


LOAD_GRAPH_SQL = """SELECT src, dst, kind, weight FROM graph_edges
WHERE src IN (SELECT node_id FROM graph_nodes) AND dst IN (SELECT node_id FROM graph_nodes)"""


def neighbors(spark: SparkSession, root: str) -> DataFrame:
    """(seed, node_id) adjacent to each lead seed."""
    nodes, edges = _nodes_edges(spark, root)
    return gr.neighbors(gr.adjacency(edges), lead_seeds(nodes))


NEIGHBORS_SQL = f"""WITH s AS ({SEEDS_SQL}), adj AS ({ADJ_SQL})
SELECT DISTINCT s.seed, adj.dst AS node_id FROM s JOIN adj ON adj.src = s.seed"""


def two_hop_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """(seed, node_id) at the end of a two-edge walk from each lead seed."""
    nodes, edges = _nodes_edges(spark, root)
    return gr.two_hop_neighbors(gr.adjacency(edges), lead_seeds(nodes))


TWO_HOP_NEIGHBORS_SQL = f"""WITH s AS ({SEEDS_SQL}), adj AS ({ADJ_SQL})
SELECT DISTINCT s.seed, b.dst AS node_id FROM s JOIN adj a ON a.src = s.seed JOIN adj b ON b.src = a.dst"""


def neighborhood_tiers(spark: SparkSession, root: str) -> DataFrame:
    """(seed, node_id, hop) within two hops of each lead seed."""
    nodes, edges = _nodes_edges(spark, root)
    return gr.neighborhood_tiers(gr.adjacency(edges), lead_seeds(nodes))


NEIGHBORHOOD_TIERS_SQL = f"""WITH s AS ({SEEDS_SQL}), adj AS ({ADJ_SQL}),
t AS (SELECT seed, seed AS node_id, 0 AS hop FROM s
      UNION ALL SELECT s.seed, a.dst, 1 FROM s JOIN adj a ON a.src = s.seed
      UNION ALL SELECT s.seed, b.dst, 2 FROM s JOIN adj a ON a.src = s.seed JOIN adj b ON b.src = a.dst)
SELECT seed, node_id, CAST(min(hop) AS INTEGER) AS hop FROM t GROUP BY 1, 2"""


def _hub(nodes: DataFrame, adj: DataFrame) -> DataFrame:
    deg = gr.node_degrees(adj, nodes)
    return gr.top_node(deg)


def neighborhood_view(spark: SparkSession, root: str, selection=None) -> DataFrame:
    """(node_id, hop, label, color) of all nodes, dimmed by distance from the selected node;
    by default the node with most distinct neighbours is selected."""
    nodes, edges = _nodes_edges(spark, root)
    if selection is None:
        selection = _hub(nodes, gr.adjacency(edges))
    return sel.neighborhood_view(nodes, edges, selection)


NEIGHBORHOOD_VIEW_SQL = f"""WITH adj AS ({ADJ_SQL}),
d AS (SELECT n.node_id, count(a.dst) AS deg FROM graph_nodes n LEFT JOIN adj a ON a.src = n.node_id GROUP BY 1),
hub AS (SELECT node_id AS seed FROM d ORDER BY deg DESC, node_id LIMIT 1),
t0 AS (SELECT seed, seed AS node_id, 0 AS hop FROM hub
      UNION ALL SELECT s.seed, a.dst, 1 FROM hub s JOIN adj a ON a.src = s.seed
      UNION ALL SELECT s.seed, b.dst, 2 FROM hub s JOIN adj a ON a.src = s.seed JOIN adj b ON b.src = a.dst),
t AS (SELECT node_id, CAST(min(hop) AS INTEGER) AS hop FROM t0 GROUP BY 1)
SELECT n.node_id, t.hop, CASE WHEN t.hop IS NOT NULL THEN n.label END AS label,
       CASE WHEN t.hop <= 1 THEN n.color WHEN t.hop = 2 THEN 'rgba(150,150,150,0.75)'
            ELSE 'rgba(200,200,200,0.5)' END AS color
FROM graph_nodes n LEFT JOIN t USING (node_id)"""


def select_nodes(spark: SparkSession, root: str, selection=None, on_empty: str = "all") -> DataFrame:
    """(node_id, hidden, label): nodes outside the selection hidden; by default the
    selection is every node coloured '#7be141'."""
    nodes = read_table(spark, root, "graph_nodes")
    if selection is None:
        selection = nodes.filter(F.col("color") == "#7be141").select("node_id")
    return sel.select_nodes(nodes, selection, on_empty=on_empty)


SELECT_NODES_SQL = """WITH s AS (SELECT DISTINCT node_id FROM graph_nodes WHERE color = '#7be141'),
any_sel AS (SELECT count(*) > 0 AS x FROM graph_nodes WHERE node_id IN (SELECT node_id FROM s))
SELECT n.node_id,
       CASE WHEN (SELECT x FROM any_sel) THEN n.node_id NOT IN (SELECT node_id FROM s) ELSE false END AS hidden,
       CASE WHEN NOT (SELECT x FROM any_sel) OR n.node_id IN (SELECT node_id FROM s) THEN n.label END AS label
FROM graph_nodes n"""


def match_nodes(spark: SparkSession, root: str) -> DataFrame:
    """(prop, node_id) for role in ['crew', 'guest'] and, separately, score in ['0', '2']."""
    nodes = read_table(spark, root, "graph_nodes")
    a = sel.match_nodes(nodes, "role", ["crew", "guest"]).select(F.lit("role").alias("prop"), "node_id")
    b = sel.match_nodes(nodes, "score", ["0", "2"]).select(F.lit("score").alias("prop"), "node_id")
    return a.unionByName(b)


MATCH_NODES_SQL = """SELECT DISTINCT 'role' AS prop, node_id FROM graph_nodes WHERE role IN ('crew', 'guest') AND role <> ''
UNION ALL
SELECT DISTINCT 'score', node_id FROM graph_nodes WHERE score IN (0.0, 2.0) AND score <> 0 AND NOT isnan(score)"""


def match_edge_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """(node_id) at either end of an edge of kind 'stage'."""
    edges = read_table(spark, root, "graph_edges")
    return sel.match_edge_endpoints(edges, "kind", ["stage"])


MATCH_EDGE_ENDPOINTS_SQL = """SELECT src AS node_id FROM graph_edges WHERE kind IN ('stage') AND kind <> ''
UNION SELECT dst FROM graph_edges WHERE kind IN ('stage') AND kind <> ''"""


def filter_graph(spark: SparkSession, root: str, item: str = "edge", prop: str = "kind",
                 values=("short",), on_empty: str = "all", edges_out: str | None = None) -> DataFrame:
    """Visible nodes after filtering by an edge or node property (edge kind 'short' by default).

    The visible edges are written to ``edges_out`` (by default to a new folder
    ``visible-edges-...`` under the shared one).
    """
    nodes, edges = _nodes_edges(spark, root)
    vis_nodes, vis_edges = sel.filter_graph(nodes, edges, item, prop, list(values), on_empty=on_empty)
    write_beside(vis_edges, edges_out, "visible-edges")
    return vis_nodes.select("node_id", "label", "color", "role", "score")


FILTER_GRAPH_SQL = """WITH ids AS (SELECT src AS id FROM graph_edges WHERE kind = 'short'
                UNION SELECT dst FROM graph_edges WHERE kind = 'short'),
v AS (SELECT * FROM graph_nodes WHERE node_id IN (SELECT id FROM ids))
SELECT node_id, label, color, role, score FROM v
UNION ALL
SELECT node_id, label, color, role, score FROM graph_nodes WHERE NOT EXISTS (SELECT 1 FROM v)"""


def update_nodes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Node table after applying the edit log, newest edit per node winning; the result is
    written to ``out`` (a fresh folder in the shared folder by default), and edits of
    unknown nodes are logged."""
    import logging
    nodes = read_table(spark, root, "graph_nodes")
    updated, unknown = sel.update_nodes(nodes, read_table(spark, root, "node_updates"))
    out = out or new_work_path(spark, "graph_nodes_updated")
    updated.write.mode("errorifexists").parquet(out)
    n_unknown = unknown.count()
    if n_unknown:
        logging.getLogger(__name__).warning("%d edits name unknown nodes and were ignored", n_unknown)
    return spark.read.schema(updated.schema).parquet(out).select("node_id", "label", "color", "role", "score")


UPDATE_NODES_SQL = """WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node_id
          ORDER BY changed_at DESC, change_id DESC) AS rn FROM node_updates) WHERE rn = 1)
SELECT n.node_id, CASE WHEN u.node_id IS NULL THEN n.label ELSE u.label END AS label,
       CASE WHEN u.node_id IS NULL THEN n.color ELSE u.color END AS color, n.role, n.score
FROM graph_nodes n LEFT JOIN u USING (node_id)"""


def degrees(spark: SparkSession, root: str) -> DataFrame:
    """(node_id, degree, strength) in G."""
    nodes, edges = _nodes_edges(spark, root)
    links = gr.simple_links(nodes, edges)
    return (me.degrees(nodes, links).join(me.strengths(nodes, edges), "node_id")
            .select("node_id", "degree", "strength"))


DEGREES_SQL = f"""WITH l AS ({LINKS_SQL}),
d AS (SELECT x AS node_id, count(*) AS degree FROM (SELECT u AS x FROM l UNION ALL SELECT v FROM l) GROUP BY 1),
e AS (SELECT * FROM graph_edges WHERE src <> dst AND src IN (SELECT node_id FROM graph_nodes)
      AND dst IN (SELECT node_id FROM graph_nodes)),
s AS (SELECT x AS node_id, sum(w) AS strength FROM (SELECT src AS x, weight AS w FROM e UNION ALL
      SELECT dst, weight FROM e) GROUP BY 1)
SELECT n.node_id, coalesce(d.degree, 0) AS degree, CAST(coalesce(s.strength, 0) AS BIGINT) AS strength
FROM graph_nodes n LEFT JOIN d USING (node_id) LEFT JOIN s USING (node_id)"""


def degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """(degree, n, share, ccdf) over all nodes of G."""
    nodes, links = _simple(spark, root)
    return me.degree_distribution(me.degrees(nodes, links))


DEGREE_DISTRIBUTION_SQL = f"""WITH l AS ({LINKS_SQL}),
d0 AS (SELECT x AS node_id, count(*) AS degree FROM (SELECT u AS x FROM l UNION ALL SELECT v FROM l) GROUP BY 1),
d AS (SELECT n.node_id, coalesce(d0.degree, 0) AS degree FROM graph_nodes n LEFT JOIN d0 USING (node_id)),
h AS (SELECT degree, count(*) AS n FROM d GROUP BY 1)
SELECT degree, n, n / sum(n) OVER () AS share,
       sum(n) OVER (ORDER BY degree DESC ROWS UNBOUNDED PRECEDING) / sum(n) OVER () AS ccdf FROM h"""


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    """(node_id, component, size): component is the smallest id in it."""
    nodes, links = _simple(spark, root)
    return it.connected_components(nodes, links)


CONNECTED_COMPONENTS_SQL = f"""WITH RECURSIVE l AS ({LINKS_SQL}),
adj AS (SELECT u AS a, v AS b FROM l UNION ALL SELECT v, u FROM l),
r(node_id, reach) AS (SELECT node_id, node_id FROM graph_nodes
     UNION SELECT r.node_id, adj.b FROM r JOIN adj ON adj.a = r.reach),
c AS (SELECT node_id, min(reach) AS component FROM r GROUP BY 1)
SELECT node_id, component, count(*) OVER (PARTITION BY component) AS size FROM c"""


def shortest_paths(spark: SparkSession, root: str, max_hops: int = 4) -> DataFrame:
    """(seed, node_id, hop, n_paths) from each lead seed within ``max_hops`` in G."""
    nodes, links = _simple(spark, root)
    return it.shortest_paths(links, lead_seeds(nodes), max_hops).select(
        "seed", "node_id", F.col("hop").cast("int"), "n_paths")


def path_centrality(spark: SparkSession, root: str) -> DataFrame:
    """(node_id, harmonic, betweenness): exact, every node a pivot, no hop limit."""
    nodes, links = _simple(spark, root)
    return it.path_centrality(nodes, links)


def approx_betweenness(spark: SparkSession, root: str, n_pivots: int = 64, seed: int = 17) -> DataFrame:
    """(node_id, betweenness, n_pivots): betweenness of G estimated from ``n_pivots`` pivots
    chosen by a seeded hash of the node id, for networks too large for ``path_centrality``."""
    nodes, links = _simple(spark, root)
    return it.approx_betweenness(nodes, links, n_pivots, seed)


def approx_harmonic(spark: SparkSession, root: str) -> DataFrame:
    """(node_id, harmonic): harmonic closeness of every node of G, estimated within a few percent
    from one sketch a node, for networks too large for a row per connected pair."""
    nodes, links = _simple(spark, root)
    return it.approx_harmonic(nodes, links)


def pagerank(spark: SparkSession, root: str) -> DataFrame:
    """(node_id, rank) after 10 rounds with damping 0.85."""
    nodes, links = _simple(spark, root)
    return it.pagerank(nodes, links)


def _pagerank_sql(rounds: int = 10, d: float = 0.85) -> str:
    parts = [f"""l AS ({LINKS_SQL}),
e AS (SELECT u AS src, v AS dst FROM l UNION ALL SELECT v, u FROM l),
deg AS (SELECT n.node_id, count(e.dst) AS degree FROM graph_nodes n LEFT JOIN e ON e.src = n.node_id GROUP BY 1),
nn AS (SELECT count(*)::DOUBLE AS n FROM deg),
r0 AS (SELECT node_id, 1.0 / (SELECT n FROM nn) AS rank FROM deg)"""]
    for i in range(1, rounds + 1):
        parts.append(f"""r{i} AS (
  SELECT deg.node_id, (1 - {d}) / (SELECT n FROM nn) + {d} * (coalesce(c.s, 0)
         + (SELECT coalesce(sum(r.rank), 0) FROM r{i-1} r JOIN deg d2 USING (node_id) WHERE d2.degree = 0)
           / (SELECT n FROM nn)) AS rank
  FROM deg LEFT JOIN (SELECT e.dst AS node_id, sum(r.rank / dd.degree) AS s FROM e
                      JOIN r{i-1} r ON r.node_id = e.src JOIN deg dd ON dd.node_id = e.src GROUP BY 1) c
  USING (node_id))""")
    return "WITH " + ",\n".join(parts) + f"\nSELECT node_id, rank FROM r{rounds}"


PAGERANK_SQL = _pagerank_sql()


def clustering(spark: SparkSession, root: str) -> DataFrame:
    """(node_id, triangles, coefficient) in G."""
    nodes, links = _simple(spark, root)
    return me.triangles(nodes, links).select("node_id", "triangles", "coefficient")


CLUSTERING_SQL = f"""WITH l AS ({LINKS_SQL}),
e AS (SELECT u AS a, v AS b FROM l UNION ALL SELECT v, u FROM l),
deg AS (SELECT a AS node_id, count(*) AS d FROM e GROUP BY 1),
t AS (SELECT e1.a AS node_id, count(*) / 2 AS t FROM e e1 JOIN e e2 ON e1.a = e2.a AND e1.b <> e2.b
      JOIN l ON l.u = least(e1.b, e2.b) AND l.v = greatest(e1.b, e2.b) GROUP BY 1)
SELECT n.node_id, CAST(coalesce(t.t, 0) AS BIGINT) AS triangles,
       CASE WHEN coalesce(deg.d, 0) < 2 THEN 0.0 ELSE 2.0 * coalesce(t.t, 0) / (deg.d * (deg.d - 1)) END AS coefficient
FROM graph_nodes n LEFT JOIN deg USING (node_id) LEFT JOIN t USING (node_id)"""


def degree_assortativity(spark: SparkSession, root: str) -> DataFrame:
    """One row: r, correlation of end degrees over links in both directions."""
    nodes, links = _simple(spark, root)
    return me.degree_assortativity(nodes, links)


DEGREE_ASSORTATIVITY_SQL = f"""WITH l AS ({LINKS_SQL}),
e AS (SELECT u AS a, v AS b FROM l UNION ALL SELECT v, u FROM l),
deg AS (SELECT a AS node_id, count(*) AS d FROM e GROUP BY 1),
p AS (SELECT da.d::DOUBLE AS x, db.d::DOUBLE AS y FROM e JOIN deg da ON da.node_id = e.a JOIN deg db ON db.node_id = e.b)
SELECT CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS r FROM p"""


def role_assortativity(spark: SparkSession, root: str) -> DataFrame:
    """One row: r from the role mixing matrix; links with a NULL role end are left out."""
    nodes, links = _simple(spark, root)
    return me.attribute_assortativity(nodes, links, "role")


ROLE_ASSORTATIVITY_SQL = f"""WITH l AS ({LINKS_SQL}),
e AS (SELECT u AS a, v AS b FROM l UNION ALL SELECT v, u FROM l),
p AS (SELECT na.role AS ri, nb.role AS rj FROM e JOIN graph_nodes na ON na.node_id = e.a
      JOIN graph_nodes nb ON nb.node_id = e.b WHERE na.role IS NOT NULL AND nb.role IS NOT NULL),
t AS (SELECT count(*)::DOUBLE AS t FROM p),
a AS (SELECT ri, count(*) / (SELECT t FROM t) AS ai FROM p GROUP BY 1),
s AS (SELECT (SELECT count(*) FROM p WHERE ri = rj) / (SELECT t FROM t) AS tr, (SELECT sum(ai * ai) FROM a) AS a2)
SELECT CASE WHEN (SELECT t FROM t) > 0 AND 1 - a2 <> 0 THEN (tr - a2) / (1 - a2) END AS r FROM s"""


def label_propagation_communities(spark: SparkSession, root: str) -> DataFrame:
    """(node_id, community) after 5 rounds of synchronous label propagation."""
    nodes, links = _simple(spark, root)
    return it.label_propagation(nodes, links)


def _lpa_sql(rounds: int = 5) -> str:
    parts = [f"""l AS ({LINKS_SQL}),
v AS (SELECT u AS src, v AS dst FROM l UNION ALL SELECT v, u FROM l UNION ALL SELECT node_id, node_id FROM graph_nodes),
c0 AS (SELECT node_id, node_id AS label FROM graph_nodes)"""]
    for i in range(1, rounds + 1):
        parts.append(f"""k{i} AS (SELECT v.src AS node_id, c.label, count(*) AS n FROM v JOIN c{i-1} c ON c.node_id = v.dst GROUP BY 1, 2),
c{i} AS (SELECT node_id, arg_min(label, (-n, label)) AS label FROM k{i} GROUP BY 1)""")
    return "WITH " + ",\n".join(parts) + f"\nSELECT node_id, label AS community FROM c{rounds}"


LABEL_PROPAGATION_COMMUNITIES_SQL = _lpa_sql()


def modularity(spark: SparkSession, root: str) -> DataFrame:
    """One row: q of the partition of G by node colour."""
    nodes, links = _simple(spark, root)
    return me.modularity(nodes, links, "color")


MODULARITY_SQL = f"""WITH l AS ({LINKS_SQL}),
e AS (SELECT u AS a, v AS b FROM l UNION ALL SELECT v, u FROM l),
deg AS (SELECT n.node_id, n.color, count(e.b) AS d FROM graph_nodes n LEFT JOIN e ON e.a = n.node_id GROUP BY 1, 2),
m AS (SELECT count(*)::DOUBLE AS m FROM l),
lc AS (SELECT na.color, count(*) AS lc FROM l JOIN graph_nodes na ON na.node_id = l.u
       JOIN graph_nodes nb ON nb.node_id = l.v WHERE na.color = nb.color GROUP BY 1),
dc AS (SELECT color, sum(d) AS dc FROM deg GROUP BY 1)
SELECT CASE WHEN (SELECT m FROM m) > 0 THEN
  (SELECT coalesce(sum(lc), 0) FROM lc) / (SELECT m FROM m)
  - (SELECT sum(dc * dc) FROM dc) / (4 * (SELECT m FROM m) * (SELECT m FROM m)) END AS q"""


def _bfs_sql(max_hops: int) -> str:
    parts = [f"""l AS ({LINKS_SQL}),
e AS (SELECT u AS a, v AS b FROM l UNION ALL SELECT v, u FROM l),
s AS ({SEEDS_SQL}),
h0 AS (SELECT seed, seed AS node_id, 1.0::DOUBLE AS n FROM s)"""]
    for h in range(1, max_hops + 1):
        seen = " UNION ALL ".join(f"SELECT seed, node_id FROM h{i}" for i in range(h))
        parts.append(f"""h{h} AS (SELECT p.seed, e.b AS node_id, sum(p.n) AS n FROM h{h-1} p JOIN e ON e.a = p.node_id
  WHERE (p.seed, e.b) NOT IN (SELECT (seed, node_id) FROM ({seen})) GROUP BY 1, 2)""")
    body = " UNION ALL ".join(f"SELECT seed, node_id, {h} AS hop, n AS n_paths FROM h{h}" for h in range(max_hops + 1))
    return "WITH " + ",\n".join(parts) + "\n" + body


SHORTEST_PATHS_SQL = _bfs_sql(4)

"""Jobs on the person co-appearance network derived from cast credits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelnet.operators import catalog as cat
from reelnet.operators import careers
from reelnet.operators import graph as gr
from reelnet.operators import iterative as it
from reelnet.operators import metrics as me
from reelnet.operators.pairs import cooccurrence_network, oversized_groups
from reelnet.plans._sql import category_cte
from reelnet.session import cut_lineage, new_work_path, read_table, write_beside

log = logging.getLogger(__name__)

category_cte_sql = category_cte()


def cast_network(credits: DataFrame, min_weight: int = 1) -> DataFrame:
    """(src, dst, weight): people credited in the same films, weight = shared films."""
    return cooccurrence_network(credits, "film_id", "person_id", min_weight=min_weight)


def cast_graph(credits: DataFrame, min_weight: int = 1) -> tuple[DataFrame, DataFrame]:
    """(nodes, links) of the cast network: nodes are all credited people, links (u, v, weight).

    Both are checkpointed once, since every measure reads them several times.
    """
    nodes = cut_lineage(credits.select(F.col("person_id").alias("node_id")).distinct())
    links = cut_lineage(cast_network(credits, min_weight).select(
        F.col("src").alias("u"), F.col("dst").alias("v"), "weight"))
    return nodes, links


def build_cast_network(spark: SparkSession, root: str, min_weight: int = 1,
                       out: str | None = None) -> DataFrame:
    """(src, dst, weight) written as an edge table under ``out``; credits of people missing
    from persons are counted and logged."""
    credits = read_table(spark, root, "cast_credits")
    net = cast_network(credits, min_weight)
    out = out or new_work_path(spark, "cast_network")
    net.write.mode("errorifexists").parquet(out)
    persons = read_table(spark, root, "persons").select("person_id")
    n_unknown = credits.join(persons, "person_id", "left_anti").count()
    if n_unknown:
        log.warning("%d credits name people missing from persons", n_unknown)
    return spark.read.schema(net.schema).parquet(out)


def _cast_pairs_sql(min_weight: int, where: str = "") -> str:
    return f"""c AS (SELECT DISTINCT film_id, person_id FROM cast_credits {where}),
net AS (SELECT a.person_id AS src, b.person_id AS dst, count(*) AS weight
        FROM c a JOIN c b ON a.film_id = b.film_id AND a.person_id < b.person_id
        GROUP BY 1, 2 HAVING count(*) >= {min_weight})"""


BUILD_CAST_NETWORK_SQL = "WITH " + _cast_pairs_sql(1) + " SELECT src, dst, weight FROM net"


def build_film_network(spark: SparkSession, root: str, max_group_size: int = 1000,
                       left_out: str | None = None) -> DataFrame:
    """(src, dst, weight): films sharing cast members, without people of more than
    ``max_group_size`` films.

    Those people are written to ``left_out`` with their film counts (by default to a new
    folder ``left-out-people-...`` under the shared one).
    """
    credits = read_table(spark, root, "cast_credits")
    dropped = write_beside(oversized_groups(credits, "person_id", "film_id", max_group_size), left_out, "left-out-people")
    n_dropped = dropped.count()
    if n_dropped:
        log.warning("%d prolific people left out of the film network", n_dropped)
    return cooccurrence_network(credits, "person_id", "film_id", max_group_size=max_group_size)


BUILD_FILM_NETWORK_SQL = """WITH c AS (SELECT DISTINCT person_id, film_id FROM cast_credits),
k AS (SELECT person_id FROM c GROUP BY 1 HAVING count(*) <= 1000),
c2 AS (SELECT * FROM c WHERE person_id IN (SELECT person_id FROM k))
SELECT a.film_id AS src, b.film_id AS dst, count(*) AS weight
FROM c2 a JOIN c2 b ON a.person_id = b.person_id AND a.film_id < b.film_id GROUP BY 1, 2"""


def person_network_metrics(spark: SparkSession, root: str) -> DataFrame:
    """(person_id, degree, strength, component, component_size, triangles, coefficient) in
    the cast network with at least two shared films per link."""
    nodes, links = cast_graph(read_table(spark, root, "cast_credits"), min_weight=2)
    tri = me.triangles(nodes, links)
    strength = (links.select(F.explode(F.array("u", "v")).alias("node_id"), "weight")
                .groupBy("node_id").agg(F.sum("weight").alias("strength")))
    comp = it.connected_components(nodes, links)
    return (tri.join(strength, "node_id", "left").join(comp, "node_id")
            .select(F.col("node_id").alias("person_id"), "degree",
                    F.coalesce("strength", F.lit(0)).cast("long").alias("strength"),
                    "component", F.col("size").alias("component_size"), "triangles", "coefficient"))


def hub_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """(person_id, hop) within two hops of the person with most co-stars (links of two or
    more shared films), ties to the smallest id."""
    credits = read_table(spark, root, "cast_credits")
    # Degrees and the two-hop expansion both read the links, so only they are stored;
    # the node list is read once, by the degree count.
    nodes = credits.select(F.col("person_id").alias("node_id")).distinct()
    links = cut_lineage(cast_network(credits, 2).select(F.col("src").alias("u"), F.col("dst").alias("v"), "weight"))
    adj = gr.both_directions(links)
    hub = gr.top_node(me.degrees(nodes, links))
    tiers = gr.neighborhood_tiers(adj, F.broadcast(hub.select(F.col("node_id").alias("seed"))))
    return tiers.select(F.col("node_id").alias("person_id"), "hop")


HUB_NEIGHBORHOOD_SQL = "WITH " + _cast_pairs_sql(2) + """,
adj AS (SELECT src AS a, dst AS b FROM net UNION ALL SELECT dst, src FROM net),
p AS (SELECT DISTINCT person_id FROM cast_credits),
d AS (SELECT p.person_id, count(adj.b) AS deg FROM p LEFT JOIN adj ON adj.a = p.person_id GROUP BY 1),
hub AS (SELECT person_id AS seed FROM d ORDER BY deg DESC, person_id LIMIT 1),
t AS (SELECT seed AS person_id, 0 AS hop FROM hub
      UNION ALL SELECT a.b, 1 FROM hub JOIN adj a ON a.a = hub.seed
      UNION ALL SELECT b.b, 2 FROM hub JOIN adj a ON a.a = hub.seed JOIN adj b ON b.a = a.b)
SELECT person_id, CAST(min(hop) AS INTEGER) AS hop FROM t GROUP BY 1"""


def _person_categories(spark: SparkSession, root: str) -> DataFrame:
    """(person_id, film_id, category): each distinct credited film with a category."""
    credits = read_table(spark, root, "cast_credits").select("person_id", "film_id").distinct()
    cats = cat.resolve_category(read_table(spark, root, "genre_listings")).filter(
        F.col("category").isNotNull())
    return credits.join(cats, "film_id")


def community_genre_profile(spark: SparkSession, root: str) -> DataFrame:
    """(community, n_people, top_category, top_share) for communities of at least 3 people."""
    credits = read_table(spark, root, "cast_credits")
    nodes, links = cast_graph(credits, min_weight=2)
    com = it.label_propagation(nodes, links)
    sizes = com.groupBy("community").agg(F.count(F.lit(1)).alias("n_people")).filter(
        F.col("n_people") >= 3)
    pc = _person_categories(spark, root).join(
        com.select(F.col("node_id").alias("person_id"), "community"), "person_id")
    per_cat = pc.groupBy("community", "category").agg(F.count(F.lit(1)).alias("_c"))
    stats = per_cat.groupBy("community").agg(F.max("_c").alias("_mx"), F.sum("_c").alias("_tot"))
    top = (per_cat.join(stats, "community").filter(F.col("_c") == F.col("_mx"))
           .groupBy("community", "_mx", "_tot").agg(F.min("category").alias("top_category")))
    return (sizes.join(top, "community", "left")
            .select("community", "n_people", "top_category",
                    (F.col("_mx") / F.col("_tot")).alias("top_share")))


def yearly_network_metrics(spark: SparkSession, root: str) -> DataFrame:
    """(year, n_people, n_links, largest_component, n_triangles): the cast network of each
    release year, computed for all years at once with one node for each year and person."""
    credits = read_table(spark, root, "cast_credits").select("film_id", "person_id")
    films = read_table(spark, root, "films").filter(F.col("year").isNotNull()).select("film_id", "year")
    yc = credits.join(films, "film_id").select(
        "film_id", "year", F.struct("year", "person_id").alias("yp"))
    # People get a short number, which takes a third of the space of the pair in the rounds of the components.
    people = write_beside(yc.select("yp").distinct().withColumn("node_id", F.monotonically_increasing_id()), None, "people-by-year")
    pairs = cooccurrence_network(yc, "film_id", "yp")
    links = write_beside(pairs.select(F.col("src.year").alias("year"), F.col("src.person_id").alias("u"),
                                      F.col("dst.person_id").alias("v")), None, "links-by-year")
    # A cast is linked throughout, so the links of one member to the others give the same components.
    cast = yc.join(people, "yp").select("film_id", F.col("node_id").alias("v"))
    stars = (cast.join(cast.groupBy("film_id").agg(F.min("v").alias("u")), "film_id").filter(F.col("u") != F.col("v"))
             .select("u", "v"))
    comp = it.connected_components(people, stars)
    largest = (people.join(comp, "node_id").groupBy(F.col("yp.year").alias("year"))
               .agg(F.max("size").alias("largest_component")))
    n_people = people.groupBy(F.col("yp.year").alias("year")).agg(F.count(F.lit(1)).alias("n_people"))
    n_links = links.groupBy("year").agg(F.count(F.lit(1)).alias("n_links"))
    n_tri = (me.triangle_corners(links, "year").groupBy("year")
             .agg((F.sum("triangles") / 3).cast("long").alias("n_triangles")))
    return (n_people.join(n_links, "year", "left").join(largest, "year", "left").join(n_tri, "year", "left")
            .select("year", "n_people", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.col("largest_component").cast("long"),
                    F.coalesce("n_triangles", F.lit(0)).cast("long").alias("n_triangles")))


def top_people_by_pagerank(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """(category, position, person_id, rank): the k best-ranked people per film category.

    Ranks that differ by less than a billionth of the mean rank count as ties and go to the
    smaller person_id, so the order does not depend on the summation order of the rounds and
    stays as fine in a large network as in a small one.
    """
    credits = read_table(spark, root, "cast_credits")
    nodes, links = cast_graph(credits, min_weight=1)
    pr = it.pagerank(nodes, links).select(F.col("node_id").alias("person_id"), "rank")
    pc = _person_categories(spark, root).select("person_id", "category").distinct()
    j = pc.join(pr, "person_id")
    w = Window.partitionBy("category").orderBy(F.round(F.col("rank") * nodes.count(), 9).desc(), F.col("person_id").asc())
    return (j.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
            .select("category", F.col("position").cast("int"), "person_id", "rank"))


def _cast_graph_ctes(min_weight: int, where: str = "") -> str:
    return _cast_pairs_sql(min_weight, where) + """,
nodes AS (SELECT DISTINCT person_id AS node_id FROM cast_credits),
e AS (SELECT src AS a, dst AS b FROM net UNION ALL SELECT dst, src FROM net)"""


PERSON_NETWORK_METRICS_SQL = "WITH RECURSIVE " + _cast_graph_ctes(2) + """,
deg AS (SELECT n.node_id, count(e.b) AS degree, coalesce(sum(x.weight), 0) AS strength
        FROM nodes n LEFT JOIN e ON e.a = n.node_id
        LEFT JOIN net x ON x.src = least(e.a, e.b) AND x.dst = greatest(e.a, e.b) GROUP BY 1),
r(node_id, reach) AS (SELECT node_id, node_id FROM nodes UNION SELECT r.node_id, e.b FROM r JOIN e ON e.a = r.reach),
comp AS (SELECT node_id, min(reach) AS component FROM r GROUP BY 1),
cs AS (SELECT component, count(*) AS component_size FROM comp GROUP BY 1),
t AS (SELECT e1.a AS node_id, count(*) / 2 AS t FROM e e1 JOIN e e2 ON e1.a = e2.a AND e1.b <> e2.b
      JOIN net x ON x.src = least(e1.b, e2.b) AND x.dst = greatest(e1.b, e2.b) GROUP BY 1)
SELECT deg.node_id AS person_id, deg.degree, CAST(deg.strength AS BIGINT) AS strength, comp.component,
       cs.component_size, CAST(coalesce(t.t, 0) AS BIGINT) AS triangles,
       CASE WHEN deg.degree < 2 THEN 0.0 ELSE 2.0 * coalesce(t.t, 0) / (deg.degree * (deg.degree - 1)) END AS coefficient
FROM deg JOIN comp USING (node_id) JOIN cs USING (component) LEFT JOIN t USING (node_id)"""


def _cast_pagerank_sql(rounds: int = 10, d: float = 0.85) -> str:
    parts = [_cast_graph_ctes(1) + """,
deg AS (SELECT n.node_id, count(e.b) AS degree FROM nodes n LEFT JOIN e ON e.a = n.node_id GROUP BY 1),
nn AS (SELECT count(*)::DOUBLE AS n FROM deg),
r0 AS (SELECT node_id, 1.0 / (SELECT n FROM nn) AS rank FROM deg)"""]
    for i in range(1, rounds + 1):
        parts.append(f"""r{i} AS (
  SELECT deg.node_id, (1 - {d}) / (SELECT n FROM nn) + {d} * (coalesce(c.s, 0)
         + (SELECT coalesce(sum(r.rank), 0) FROM r{i-1} r JOIN deg d2 USING (node_id) WHERE d2.degree = 0)
           / (SELECT n FROM nn)) AS rank
  FROM deg LEFT JOIN (SELECT e.b AS node_id, sum(r.rank / dd.degree) AS s FROM e
                      JOIN r{i-1} r ON r.node_id = e.a JOIN deg dd ON dd.node_id = e.a GROUP BY 1) c
  USING (node_id))""")
    return "WITH " + ",\n".join(parts)


TOP_PEOPLE_BY_PAGERANK_SQL = _cast_pagerank_sql() + """,
""" + category_cte_sql + """,
pc AS (SELECT DISTINCT c.person_id, cats.category FROM cast_credits c JOIN cats USING (film_id)
       WHERE cats.category IS NOT NULL),
ranked AS (SELECT pc.category, pc.person_id, r10.rank,
                  row_number() OVER (PARTITION BY pc.category ORDER BY round(r10.rank * (SELECT count(*) FROM nodes), 9) DESC, pc.person_id) AS position
           FROM pc JOIN r10 ON r10.node_id = pc.person_id)
SELECT category, CAST(position AS INTEGER) AS position, person_id, rank FROM ranked WHERE position <= 10"""


def _cast_lpa_sql(rounds: int = 5) -> str:
    parts = [_cast_graph_ctes(2) + """,
v AS (SELECT a AS src, b AS dst FROM e UNION ALL SELECT node_id, node_id FROM nodes),
c0 AS (SELECT node_id, node_id AS label FROM nodes)"""]
    for i in range(1, rounds + 1):
        parts.append(f"""k{i} AS (SELECT v.src AS node_id, c.label, count(*) AS n FROM v JOIN c{i-1} c ON c.node_id = v.dst GROUP BY 1, 2),
c{i} AS (SELECT node_id, arg_min(label, (-n, label)) AS label FROM k{i} GROUP BY 1)""")
    return "WITH " + ",\n".join(parts)


COMMUNITY_GENRE_PROFILE_SQL = _cast_lpa_sql() + """,
""" + category_cte_sql + """,
sizes AS (SELECT label AS community, count(*) AS n_people FROM c5 GROUP BY 1 HAVING count(*) >= 3),
pc AS (SELECT c5.label AS community, cats.category, count(*) AS n
       FROM (SELECT DISTINCT person_id, film_id FROM cast_credits) cc JOIN cats USING (film_id)
       JOIN c5 ON c5.node_id = cc.person_id WHERE cats.category IS NOT NULL GROUP BY 1, 2),
best AS (SELECT community, max(n) AS mx, sum(n) AS tot FROM pc GROUP BY 1),
top AS (SELECT pc.community, min(pc.category) AS top_category, best.mx, best.tot FROM pc JOIN best
        ON best.community = pc.community AND pc.n = best.mx GROUP BY pc.community, best.mx, best.tot)
SELECT s.community, s.n_people, top.top_category, top.mx / top.tot AS top_share
FROM sizes s LEFT JOIN top USING (community)"""


YEARLY_NETWORK_METRICS_SQL = """WITH RECURSIVE yc AS (SELECT DISTINCT f.year, c.film_id, c.person_id FROM cast_credits c
                                JOIN films f USING (film_id) WHERE f.year IS NOT NULL),
nodes AS (SELECT DISTINCT year, person_id FROM yc),
net AS (SELECT a.year, a.person_id AS u, b.person_id AS v FROM yc a JOIN yc b
        ON a.film_id = b.film_id AND a.year = b.year AND a.person_id < b.person_id GROUP BY 1, 2, 3),
e AS (SELECT year, u AS a, v AS b FROM net UNION ALL SELECT year, v, u FROM net),
r(year, node, reach) AS (SELECT year, person_id, person_id FROM nodes
     UNION SELECT r.year, r.node, e.b FROM r JOIN e ON e.year = r.year AND e.a = r.reach),
c AS (SELECT year, node, min(reach) AS comp FROM r GROUP BY 1, 2),
big AS (SELECT year, max(n) AS largest_component FROM (SELECT year, comp, count(*) AS n FROM c GROUP BY 1, 2) GROUP BY 1),
tri AS (SELECT x.year, count(*) AS n_triangles FROM net x JOIN net y ON x.year = y.year AND x.v = y.u
        JOIN net z ON z.year = x.year AND z.u = x.u AND z.v = y.v GROUP BY 1),
np AS (SELECT year, count(*) AS n_people FROM nodes GROUP BY 1),
nl AS (SELECT year, count(*) AS n_links FROM net GROUP BY 1)
SELECT np.year, np.n_people, coalesce(nl.n_links, 0) AS n_links, big.largest_component,
       coalesce(tri.n_triangles, 0) AS n_triangles
FROM np LEFT JOIN nl USING (year) LEFT JOIN big USING (year) LEFT JOIN tri USING (year)"""


def cast_track_record(spark: SparkSession, root: str) -> DataFrame:
    """(film_id, n_cast, n_newcomers, n_earlier_credits, mean_earlier_rating): what the cast of
    each dated film had done in earlier years, for studies that must not look ahead."""
    return careers.cast_track_record(read_table(spark, root, "films"), read_table(spark, root, "cast_credits"))


CAST_TRACK_RECORD_SQL = """WITH f AS (SELECT film_id, year, CASE WHEN NOT isnan(rating) THEN rating END AS rating FROM films WHERE year IS NOT NULL),
c AS (SELECT DISTINCT film_id, person_id FROM cast_credits),
m AS (SELECT f.film_id, c.person_id, count(e.film_id) AS n, avg(e.rating) AS mean
      FROM f JOIN c USING (film_id) LEFT JOIN c b ON b.person_id = c.person_id
      LEFT JOIN f e ON e.film_id = b.film_id AND e.year < f.year GROUP BY 1, 2)
SELECT f.film_id, count(m.person_id) AS n_cast, count(*) FILTER (WHERE m.n = 0) AS n_newcomers,
       coalesce(sum(m.n), 0)::BIGINT AS n_earlier_credits, avg(m.mean) AS mean_earlier_rating
FROM f LEFT JOIN m USING (film_id) GROUP BY 1"""


def opposite_people(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """(source, target): the people with the ``k`` smallest ids, each with one of the ``k`` largest."""
    known = read_table(spark, root, "persons").select("person_id").join(
        read_table(spark, root, "cast_credits").select("person_id"), "person_id", "left_semi").distinct()
    ends = [known.orderBy(order).limit(k).select(F.row_number().over(Window.orderBy(order)).alias("k"), F.col("person_id").alias(end))
            for end, order in (("source", F.col("person_id").asc()), ("target", F.col("person_id").desc()))]
    return ends[0].join(ends[1], "k").filter("source < target").select("source", "target")


def shortest_paths_between(spark: SparkSession, root: str, pairs: DataFrame | None = None) -> DataFrame:
    """(source, target, distance, n_paths): how far apart two people are in the network of those
    who share at least two films.  Without ``pairs``, those of ``opposite_people`` are taken."""
    nodes, links = cast_graph(read_table(spark, root, "cast_credits"), min_weight=2)
    return it.shortest_paths_between(nodes, links, pairs if pairs is not None else opposite_people(spark, root))


SHORTEST_PATHS_BETWEEN_SQL = "WITH RECURSIVE " + _cast_graph_ctes(2) + """,
p AS (SELECT person_id, row_number() OVER (ORDER BY person_id) AS lo, row_number() OVER (ORDER BY person_id DESC) AS hi
      FROM persons WHERE person_id IN (SELECT person_id FROM cast_credits)),
pairs AS (SELECT a.person_id AS source, b.person_id AS target FROM p a JOIN p b ON a.lo = b.hi
          WHERE a.lo <= 10 AND a.person_id < b.person_id),
walk(source, node, hop) AS (SELECT DISTINCT source, source, 0 FROM pairs
                            UNION SELECT w.source, e.b, w.hop + 1 FROM walk w JOIN e ON e.a = w.node WHERE w.hop < 12),
dist AS (SELECT source, node, min(hop) AS hop FROM walk GROUP BY 1, 2),
paths(source, node, hop, n) AS (
  SELECT DISTINCT source, source, 0, 1.0::DOUBLE FROM pairs
  UNION ALL SELECT w.source, e.b, w.hop + 1, sum(w.n) FROM paths w JOIN e ON e.a = w.node
            JOIN dist d ON d.source = w.source AND d.node = e.b AND d.hop = w.hop + 1 GROUP BY 1, 2, 3)
SELECT pairs.source, pairs.target, CAST(paths.hop AS INTEGER) AS distance, coalesce(paths.n, 0.0) AS n_paths
FROM pairs LEFT JOIN paths ON paths.source = pairs.source AND paths.node = pairs.target"""

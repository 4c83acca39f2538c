"""Single-pass network measures on a simple undirected graph.

Links are given as (u, v) with u < v (see ``graph.simple_links``); nodes as a table of
ids.  Isolated nodes take part wherever a measure is defined per node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelnet.operators.graph import both_directions
from reelnet.session import broadcast_if_small, cut_lineage

#: Links of a network in which one task counts the triangles; larger networks are dealt among several.
CELL_LINKS = 1 << 21
#: Pairs of links that are looked up at a time.
WEDGES_AT_A_TIME = 1 << 21
#: Largest number of networks whose sizes are broadcast.
NETWORK_BROADCAST_ROWS = 100_000


def degrees(nodes: DataFrame, links: DataFrame, key: str = "node_id") -> DataFrame:
    """(node_id, degree) over all nodes; 0 for isolated ones."""
    ends = links.select(F.explode(F.array("u", "v")).alias(key))
    deg = ends.groupBy(key).agg(F.count(F.lit(1)).alias("degree"))
    return (nodes.select(key).join(deg, key, "left")
            .select(key, F.coalesce("degree", F.lit(0)).cast("long").alias("degree")))


def strengths(nodes: DataFrame, edges: DataFrame, key: str = "node_id",
              weight: str = "weight") -> DataFrame:
    """(node_id, strength): sum of non-null weights over stored edge rows between two
    different known nodes, the node at either end; a link stored twice counts twice."""
    ids = nodes.select(F.col(key).alias("_id"))
    e = (edges.filter(F.col("src") != F.col("dst"))
         .join(ids, edges["src"] == ids["_id"], "left_semi")
         .join(ids, edges["dst"] == ids["_id"], "left_semi"))
    ends = e.select(F.explode(F.array("src", "dst")).alias(key), F.col(weight).alias("_w"))
    s = ends.groupBy(key).agg(F.sum("_w").alias("strength"))
    return (nodes.select(key).join(s, key, "left")
            .select(key, F.coalesce("strength", F.lit(0)).cast("long").alias("strength")))


def degree_distribution(deg: DataFrame) -> DataFrame:
    """(degree, n, share, ccdf) from per-node degrees.

    The running sum runs over the histogram, not the nodes.  Distinct degree values sum to
    at most 2m, so the histogram has at most 2·sqrt(m) rows and one window partition
    suffices for it.
    """
    hist = deg.groupBy("degree").agg(F.count(F.lit(1)).alias("n"))
    w_all = Window.partitionBy()
    w_tail = Window.orderBy(F.col("degree").desc()).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("n").over(w_all)
    return hist.select("degree", "n", (F.col("n") / total).alias("share"),
                       (F.sum("n").over(w_tail) / total).alias("ccdf"))


def triangles(nodes: DataFrame, links: DataFrame, key: str = "node_id") -> DataFrame:
    """(node_id, triangles, coefficient, degree) with coefficient = 2t / (d (d - 1)), 0 when d < 2.

    Only links are exchanged, never the far more numerous pairs of links that meet in a node; see
    ``triangle_corners``.
    """
    per_node = triangle_corners(links).groupBy(F.col("node").alias(key)).agg(F.sum("triangles").alias("triangles"))
    d = F.col("degree")
    return (degrees(nodes, links, key).join(per_node, key, "left")
            .select(key, F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"),
                    F.when(d < 2, F.lit(0.0))
                    .otherwise(2.0 * F.coalesce("triangles", F.lit(0)) / (d * (d - 1)))
                    .alias("coefficient"), "degree"))


def triangle_corners(links: DataFrame, within: str | None = None, cell_links: int = CELL_LINKS) -> DataFrame:
    """(within, node, triangles): triangles around each node, in parts that are still to be summed.

    ``links`` holds each link (u, v) once; with ``within``, every value of that column is a network of its own.
    A network of more than ``cell_links`` links is dealt into cells (Suri and Vassilvitskii, 2011): nodes get one
    of c colours by hash, and a cell of three colours holds the links between them.  So each link is sent to c
    cells, and a cell holds about 6 / c^2 of the links.
    """
    group = F.lit(0).alias("network") if within is None else F.col(within).alias("network")
    links = links.select(group, "u", "v")
    colours = F.when(F.col("n") <= cell_links, 1).otherwise(F.ceil(F.sqrt(6 * F.col("n") / cell_links))).cast("int")
    if within is None:
        sized = links.withColumn("n", F.lit(links.count())).withColumn("colours", colours)
    else:
        sizes = cut_lineage(links.groupBy("network").agg(F.count(F.lit(1)).alias("n")).withColumn("colours", colours))
        sized = links.join(broadcast_if_small(sizes, NETWORK_BROADCAST_ROWS), "network")
    colour = lambda node: F.pmod(F.xxhash64(node), F.col("colours")).cast("int")
    low, high = F.least("cu", "cv", "third"), F.greatest("cu", "cv", "third")
    # A triangle of one colour also lies in the cells that hold this colour twice; it is counted in its own cell only.
    elsewhere = (F.col("cu") == F.col("cv")) & (F.col("cu") != F.col("third"))
    cells = (sized.withColumns({"cu": colour("u"), "cv": colour("v")})
             .withColumn("third", F.explode(F.sequence(F.lit(0), F.col("colours") - 1)))
             .select("network", F.concat_ws("-", low, F.col("cu") + F.col("cv") + F.col("third") - low - high, high).alias("cell"),
                     "u", "v", elsewhere.alias("elsewhere")))
    kind = links.schema["u"].dataType.simpleString()

    def count(cell: pa.Table) -> pa.Table:
        node, n = cell_triangles(cell["u"], cell["v"], cell["elsewhere"].to_numpy())
        return pa.table({"network": pa.repeat(cell["network"][0], len(node)), "node": node, "triangles": n})

    # Cells are few bytes but much work, so they are not gathered in as few tasks as their size would suggest.
    tasks = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = cells.repartition(tasks, "network", "cell").groupBy("network", "cell").applyInArrow(
        count, f"network {links.schema['network'].dataType.simpleString()}, node {kind}, triangles long")
    return found.drop("network") if within is None else found.withColumnRenamed("network", within)


def cell_triangles(u: pa.ChunkedArray, v: pa.ChunkedArray, elsewhere: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Nodes of the links (u, v) and the triangles around each, without those of links marked ``elsewhere`` only.

    Links lead from the end with fewer links to the other one.  Two links from one node then close a triangle if
    their far ends are linked; no node has more than sqrt(2m) links that lead away.
    """
    codes = pa.concat_arrays([*u.chunks, *v.chunks]).dictionary_encode("encode")
    names, ends, m = codes.dictionary, codes.indices.to_numpy(), len(u)
    n = len(names)
    order = np.argsort(np.bincount(ends, minlength=n), kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    a, b = rank[ends[:m]], rank[ends[m:]]
    link = np.minimum(a, b) * n + np.maximum(a, b)
    place = np.argsort(link)
    link, elsewhere = link[place], elsewhere[place]
    low, high = link // n, link % n
    later = np.searchsorted(low, low, "right") - np.arange(m) - 1  # links from the same node that follow in order
    total, first = np.concatenate([[0], np.cumsum(later)]), 0
    around = np.zeros(n, np.int64)
    while first < m:
        last = max(first + 1, int(np.searchsorted(total, total[first] + WEDGES_AT_A_TIME, "right")) - 1)
        at = np.repeat(np.arange(first, last), later[first:last])
        other = at + 1 + np.arange(len(at)) - (total[at] - total[first])
        x, y = high[at], high[other]
        wanted = x * n + y
        closed = link[np.searchsorted(link, wanted).clip(max=m - 1)] == wanted
        closed &= ~(elsewhere[at] & elsewhere[other])
        for corner in (low[at[closed]], x[closed], y[closed]):
            around += np.bincount(corner, minlength=n)
        first = last
    found = np.flatnonzero(around)
    return names.take(pa.array(order[found])), around[found]


def triangle_count(links: DataFrame) -> DataFrame:
    """One row: n_triangles, the number of sets of three mutually linked nodes."""
    return triangle_corners(links).agg((F.coalesce(F.sum("triangles"), F.lit(0)) / 3).cast("long").alias("n_triangles"))


def pearson_parts(df: DataFrame, x: str, y: str) -> list:
    """Aggregates for population correlation and slope of y on x."""
    return [F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("_cov"),
            F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy")]


def pearson_finish(n="n") -> tuple:
    """(pearson, slope) from ``pearson_parts``; NULL when n < 2 or a variance is 0."""
    ok = (F.col(n) >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    pearson = F.when(ok, F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy")))
    slope = F.when(ok, F.col("_cov") / F.col("_vx"))
    return pearson.alias("pearson"), slope.alias("slope")


def degree_assortativity(nodes: DataFrame, links: DataFrame, key: str = "node_id") -> DataFrame:
    """One row: r, the Pearson correlation of end degrees over links in both directions.

    Degrees are stored before the joins, so that Spark can split the links of a hub.
    """
    deg = cut_lineage(degrees(nodes, links, key))
    pairs = (both_directions(links)
             .join(deg.select(F.col(key).alias("src"), F.col("degree").alias("x")), "src")
             .join(deg.select(F.col(key).alias("dst"), F.col("degree").alias("y")), "dst"))
    agg = pairs.agg(*pearson_parts(pairs, "x", "y"))
    ok = (F.col("n") >= 1) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select(F.when(ok, F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("r"))


def attribute_assortativity(nodes: DataFrame, links: DataFrame, attr: str, key: str = "node_id") -> DataFrame:
    """One row: r = (sum e_ii - sum a_i^2) / (1 - sum a_i^2) from the mixing matrix of a
    categorical attribute over links in both directions; links with a NULL end value are
    left out.  NULL when no link remains or the denominator is 0."""
    vals = nodes.select(key, attr).filter(F.col(attr).isNotNull())
    pairs = (both_directions(links)
             .join(vals.select(F.col(key).alias("src"), F.col(attr).alias("ri")), "src")
             .join(vals.select(F.col(key).alias("dst"), F.col(attr).alias("rj")), "dst"))
    per_value = pairs.groupBy("ri").agg(F.count(F.lit(1)).alias("c"),
                                         F.count_if(F.col("ri") == F.col("rj")).alias("d"))
    tot = per_value.agg(F.sum("c").alias("t"), F.sum("d").alias("dd"),
                        F.sum(F.col("c").cast("double") * F.col("c")).alias("s2"))
    a2 = F.col("s2") / (F.col("t").cast("double") * F.col("t"))
    den = 1 - a2
    return tot.select(F.when(F.col("t") > 0, F.when(den != 0, (F.col("dd") / F.col("t") - a2) / den))
                      .alias("r"))


def modularity(nodes: DataFrame, links: DataFrame, community: str, key: str = "node_id") -> DataFrame:
    """One row: q = sum over communities of (L_c / m - (d_c / 2m)^2); NULL when m = 0."""
    deg = degrees(nodes, links, key).join(nodes.select(key, community), key)
    d_c = deg.groupBy(community).agg(F.sum("degree").alias("d_c"))
    com = nodes.select(key, community)
    inner = (links.join(com.select(F.col(key).alias("u"), F.col(community).alias("cu")), "u")
             .join(com.select(F.col(key).alias("v"), F.col(community).alias("cv")), "v")
             .filter(F.col("cu") == F.col("cv"))
             .groupBy(F.col("cu").alias(community)).agg(F.count(F.lit(1)).alias("l_c")))
    per = d_c.join(inner, community, "left").fillna(0, ["l_c"])
    tot = per.agg(F.sum("d_c").alias("two_m"), F.sum("l_c").alias("l"),
                  F.sum(F.col("d_c").cast("double") * F.col("d_c")).alias("d2"))
    m = F.col("two_m") / 2
    return tot.select(F.when(F.col("two_m") > 0,
                             F.col("l") / m - F.col("d2") / (F.col("two_m").cast("double") * F.col("two_m")))
                      .alias("q"))

"""Graph loading, adjacency and bounded neighbourhood expansion.

A graph is a pair of DataFrames: nodes keyed by ``node_id`` and edges with ``src`` and
``dst``.  Links are undirected; ``adjacency`` stores each once per direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelnet.session import cut_lineage

#: Parts of a node's neighbours, by hash of their ids.
SLOTS = 32
#: Nodes, repeats included, that one task takes in when neighbourhoods are gathered.
TASK_NODES = 2_000_000


def check_unique_ids(nodes: DataFrame, key: str = "node_id") -> None:
    """Raise if a node id occurs twice (reads only the first repeat)."""
    rep = nodes.groupBy(key).count().filter(F.col("count") > 1).limit(1).collect()
    if rep:
        raise ValueError(f"{key} {rep[0][key]} occurs {rep[0]['count']} times")


def load_graph(nodes: DataFrame, edges: DataFrame, key: str = "node_id",
               validate: bool = True) -> tuple[DataFrame, DataFrame]:
    """Edges whose both ends are known nodes, and the quarantined rest.

    Returns ``(kept, quarantine)``: ``kept`` has the edge columns unchanged (repeats,
    self-loops and links stored both ways included); ``quarantine`` has the edge columns
    plus ``missing_id``, one row per unknown end.
    """
    if validate:
        check_unique_ids(nodes, key)
    ids = nodes.select(F.col(key).alias("_id"))
    kept = (edges.join(ids, edges["src"] == ids["_id"], "left_semi")
            .join(ids, edges["dst"] == ids["_id"], "left_semi"))
    ends = edges.select("*", F.explode(F.array(F.col("src"), F.col("dst"))).alias("missing_id"))
    quarantine = ends.join(ids, ends["missing_id"] == ids["_id"], "left_anti")
    return kept, quarantine


def adjacency(edges: DataFrame) -> DataFrame:
    """(src, dst): the distinct union of each edge and its reverse, as stored."""
    e = edges.select("src", "dst")
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def simple_links(nodes: DataFrame, edges: DataFrame, key: str = "node_id") -> DataFrame:
    """(u, v) with u < v: distinct unordered pairs of edges between two different known nodes."""
    ids = nodes.select(F.col(key).alias("_id")).hint("merge")  # a broadcast would pass all nodes through the driver
    pairs = (edges.filter(F.col("src") != F.col("dst"))
             .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")))
    pairs = (pairs.join(ids, pairs["u"] == ids["_id"], "left_semi")
             .join(ids, pairs["v"] == ids["_id"], "left_semi"))
    return pairs.distinct()


def both_directions(links: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """(src, dst) for each undirected link in both directions."""
    a = links.select(F.col(u).alias("src"), F.col(v).alias("dst"))
    return a.unionByName(a.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def neighbors(adj: DataFrame, seeds: DataFrame, seed: str = "seed") -> DataFrame:
    """(seed, node_id) for every node adjacent to a seed."""
    s = seeds.select(F.col(seed).alias("seed")).distinct()
    return (s.join(adj, s["seed"] == adj["src"])
            .select("seed", F.col("dst").alias("node_id")).distinct())


def two_hop_neighbors(adj: DataFrame, seeds: DataFrame, seed: str = "seed") -> DataFrame:
    """(seed, node_id) for nodes at the end of a walk of exactly two edges from a seed."""
    _, two = _reached(adj, seeds.select(F.col(seed).alias("seed")).distinct())
    return _dealt(two).select("seed", "slot", F.explode("nodes").alias("node_id")).distinct().select("seed", "node_id")


def neighborhood_tiers(adj: DataFrame, seeds: DataFrame, seed: str = "seed") -> DataFrame:
    """(seed, node_id, hop): smallest hop 0, 1 or 2 of every node near a seed."""
    s = seeds.select(F.col(seed).alias("seed")).distinct()
    zero = s.select("seed", _slot("seed").alias("slot"), F.array("seed").alias("nodes"))
    tiers = [lists.withColumn("hop", F.lit(hop)) for hop, lists in enumerate((zero, *_reached(adj, s)))]
    return (_dealt(tiers[0].union(tiers[1]).union(tiers[2])).select("seed", "slot", "hop", F.explode("nodes").alias("node_id"))
            .groupBy("seed", "slot", "node_id").agg(F.min("hop").cast("int").alias("hop")).select("seed", "node_id", "hop"))


def _slot(node: str) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(SLOTS)).cast("int")


def _reached(adj: DataFrame, seeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(seed, slot, nodes): the nodes one edge away from each seed, and those at the end of each walk of two edges.

    Neighbours are kept as lists, one for each slot of node ids.  So a well-connected node is spread over the
    slots, and a node that a seed reaches in several ways is always in the same slot.  Both sides of the joins are
    exchanged: seeds and walks pack so well that Spark would broadcast them, and every task would hold them all.
    """
    unknown = F.array(F.lit(None).cast(adj.schema["dst"].dataType))
    lists = cut_lineage(adj.groupBy("src", _slot("dst").alias("slot")).agg(F.collect_list("dst").alias("nodes"), F.count_if(F.col("dst").isNull()).alias("n"))
                        .select("src", "slot", F.when(F.col("n") > 0, F.concat("nodes", unknown)).otherwise(F.col("nodes")).alias("nodes")))
    one = cut_lineage(seeds.join(lists.hint("merge"), seeds["seed"] == lists["src"]).select("seed", "slot", "nodes"))
    walks = one.select("seed", F.explode("nodes").alias("mid")).select("seed", "mid", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("slot"))
    two = walks.join(lists.withColumnRenamed("src", "mid").hint("merge"), ["mid", "slot"]).select("seed", "slot", "nodes")
    return one, two


def _dealt(lists: DataFrame) -> DataFrame:
    """``lists`` of (seed, slot, nodes) with all of a seed and slot in one task, and about ``TASK_NODES`` nodes in each."""
    n = lists.agg(F.sum(F.size("nodes"))).first()[0] or 0
    tasks = max(int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions")), n // TASK_NODES)
    return lists.repartition(tasks, "seed", "slot")


def node_degrees(adj: DataFrame, nodes: DataFrame | None = None, key: str = "node_id") -> DataFrame:
    """(node_id, degree): number of distinct neighbours; with ``nodes``, every node, 0 if none."""
    deg = adj.groupBy(F.col("src").alias(key)).agg(F.count(F.lit(1)).alias("degree"))
    if nodes is None:
        return deg
    return (nodes.select(key).join(deg, key, "left")
            .select(key, F.coalesce("degree", F.lit(0)).cast("long").alias("degree")))


def top_node(degrees: DataFrame, key: str = "node_id") -> DataFrame:
    """The one row with the largest degree, ties to the smallest id (a bounded top-1)."""
    best = degrees.agg(F.max(F.struct(F.col("degree"), (-F.col(key)).alias("_neg"))).alias("_b"))
    return best.select((-F.col("_b._neg")).alias(key)).filter(F.col(key).isNotNull())

"""Iterative network algorithms, run as a loop of DataFrame rounds on the driver.

Each round is a join and an aggregate over the whole graph; the plan of every round is cut
with a reliable checkpoint, so neither the lineage nor the plan grows with the number of
rounds, and a lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelnet.operators.graph import both_directions
from reelnet.operators.metrics import degrees
from reelnet.operators.path_blocks import PathBlocks
from reelnet.session import cut_lineage


def _exchanged(df: DataFrame) -> DataFrame:
    """``df`` for a join that exchanges both sides.

    Spark would broadcast a side that is still small.  Every broadcast passes through the driver, and over many
    rounds on a large network they add up to more than it should handle.
    """
    return df.hint("merge")


class RoundLimitReached(RuntimeError):
    """An iterative job hit its round limit before converging."""


def connected_components(nodes: DataFrame, links: DataFrame, key: str = "node_id",
                         max_rounds: int = 60) -> DataFrame:
    """(node_id, component, size): component is the smallest id in the node's component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) contract each
    component into a star around its smallest id in O(log^2 n) rounds.  The job stops when
    every link joins two nodes with the same star centre, and raises rather than return a
    partial labelling if ``max_rounds`` is reached.
    """
    e = links.select(F.col("u").alias("a"), F.col("v").alias("b")).filter(F.col("a") != F.col("b"))
    e = cut_lineage(e.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    for _ in range(max_rounds):
        e = cut_lineage(_small_star(_large_star(e)))
        if _is_star_forest(e):
            break
    else:
        raise RoundLimitReached(f"connected components did not converge in {max_rounds} rounds")
    centre = (both_directions(e, "a", "b").groupBy(F.col("src").alias(key))
              .agg(F.min("dst").alias("_m")))
    labels = cut_lineage(nodes.select(key).join(centre, key, "left")
                         .select(key, F.least(F.col(key), F.coalesce("_m", F.col(key))).alias("component")))
    # Isolated nodes need no entry.  So where one component holds most nodes, the stored table is small, and Spark
    # broadcasts it instead of sending that component to one task.
    sizes = cut_lineage(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"))
    return labels.join(sizes, "component", "left").select(key, "component", F.coalesce("size", F.lit(1)).cast("long").alias("size"))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every strictly larger neighbour of u to the minimum of u's closed neighbourhood."""
    adj = both_directions(e, "a", "b")
    m = cut_lineage(adj.groupBy("src").agg(F.min("dst").alias("_m")))  # stored, so that Spark can split a hub's links
    j = adj.join(m, "src").filter(F.col("dst") > F.col("src"))
    out = j.select(F.col("dst").alias("x"), F.least(F.col("src"), F.col("_m")).alias("y"))
    return out.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")) \
        .filter(F.col("a") != F.col("b")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and each of its smaller neighbours to the minimum of those neighbours."""
    m = cut_lineage(e.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("_m")))
    j = e.join(m, e["b"] == m["u"])
    linked = j.select(F.col("a").alias("x"), F.col("_m").alias("y"))
    own = m.select(F.col("u").alias("x"), F.col("_m").alias("y"))
    out = linked.unionByName(own)
    return out.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")) \
        .filter(F.col("a") != F.col("b")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every link's ends share the same minimum closed-neighbourhood id."""
    adj = both_directions(e, "a", "b")
    p = adj.groupBy("src").agg(F.min("dst").alias("_m"))
    p = p.select("src", F.least("src", "_m").alias("p"))
    chk = (e.join(p.select(F.col("src").alias("a"), F.col("p").alias("pa")), "a")
           .join(p.select(F.col("src").alias("b"), F.col("p").alias("pb")), "b"))
    return chk.filter(F.col("pa") != F.col("pb")).isEmpty()


def shortest_paths(links: DataFrame, seeds: DataFrame, max_hops: int | None = None,
                   key: str = "node_id", keep_levels: bool = False):
    """(seed, node_id, hop, n_paths) by breadth-first search from every seed.

    ``n_paths`` counts distinct shortest paths as a double.  In an undirected graph a
    neighbour of a node at distance h lies at h - 1, h or h + 1, so each new frontier is
    checked only against the two previous ones, never against everything visited.
    With ``keep_levels`` the list of per-hop frontiers is returned as well.
    """
    adj = cut_lineage(both_directions(links))
    s = seeds.select(F.col(seeds.columns[0]).alias("seed")).distinct()
    level0 = cut_lineage(s.select("seed", F.col("seed").alias(key), F.lit(1.0).alias("n_paths")))
    levels = [level0]
    prev2, prev = None, level0
    hop = 0
    while max_hops is None or hop < max_hops:
        step = _next_frontier(adj, prev, prev2, key)
        if step.isEmpty():
            break
        hop += 1
        levels.append(step)
        prev2, prev = prev, step
    out = None
    for h, lv in enumerate(levels):
        part = lv.select("seed", key, F.lit(h).alias("hop"), "n_paths")
        out = part if out is None else out.unionByName(part)
    return (out, levels) if keep_levels else out


def _next_frontier(adj: DataFrame, prev: DataFrame, prev2: DataFrame | None, key: str) -> DataFrame:
    """(seed, node_id, n_paths) one hop beyond ``prev``; ``prev2`` is the frontier before it."""
    step = prev.join(_exchanged(adj), prev[key] == adj["src"]).select("seed", F.col("dst").alias(key), "n_paths")
    # Visited nodes come without a path count, so one grouping both sums the paths and tells which nodes are new.
    for seen in (prev, prev2):
        if seen is not None:
            step = step.union(seen.select("seed", key, F.lit(None).cast("double")))
    return cut_lineage(step.groupBy("seed", key)
                       .agg(F.sum("n_paths").alias("n_paths"), F.count_if(F.col("n_paths").isNull()).alias("_seen"))
                       .filter("_seen = 0").select("seed", key, "n_paths"))


def shortest_paths_between(nodes: DataFrame, links: DataFrame, pairs: DataFrame, key: str = "node_id") -> DataFrame:
    """(source, target, distance, n_paths) of each distinct given pair, searched from both ends.

    The two searches take turns, so each goes half the way and stays far smaller than a full one.  After i
    hops from the source and j from the target, a path of i + j links has exactly one node on both frontiers:
    the first meeting gives the distance, and the products of path counts there count every path once.
    Searches end when all their pairs have met or one side has nowhere to go.  Pairs that no path joins, and
    those with an unknown node, have a null distance and 0 paths; a node is at distance 0 from itself.
    """
    asked = cut_lineage(pairs.select("source", "target").distinct())
    adj = cut_lineage(both_directions(links))
    left, fronts = asked, {}
    for end in ("source", "target"):
        seeds = asked.select(F.col(end).alias(key)).distinct().join(nodes.select(key).distinct(), key)
        fronts[end] = [None, cut_lineage(seeds.select(F.col(key).alias("seed"), key, F.lit(1.0).alias("n_paths")))]
    found, hops = [], 0
    while True:
        ahead, back = (fronts[e][1].select(F.col("seed").alias(e), key, F.col("n_paths").alias(f"_{e}")) for e in ("source", "target"))
        met = cut_lineage(left.join(ahead, "source").join(back, ["target", key]).groupBy("source", "target")
                          .agg(F.lit(hops).alias("distance"), F.sum(F.col("_source") * F.col("_target")).alias("n_paths")))
        found.append(met)
        reached = left.join(met, ["source", "target"], "left_anti")
        left = cut_lineage(reached.join(ahead.select("source").distinct(), "source", "left_semi")
                           .join(back.select("target").distinct(), "target", "left_semi").select("source", "target"))
        if left.isEmpty():
            break
        hops += 1
        end = "source" if hops % 2 else "target"
        prev2, prev = fronts[end]
        searching = prev.join(left.select(F.col(end).alias("seed")).distinct(), "seed", "left_semi")
        fronts[end] = [prev, _next_frontier(adj, searching, prev2, key)]
    out = found[0]
    for met in found[1:]:
        out = out.union(met)
    return (asked.join(out, ["source", "target"], "left")
            .select("source", "target", "distance", F.coalesce("n_paths", F.lit(0.0)).alias("n_paths")))


def approx_harmonic(nodes: DataFrame, links: DataFrame, log_size: int = 12, key: str = "node_id") -> DataFrame:
    """(node_id, harmonic): harmonic closeness estimated from one sketch of reached nodes per node.

    A node's sketch (HyperLogLog with 2 ** ``log_size`` registers) starts with the node itself and takes in its
    neighbours' sketches each round, so after h rounds it counts the nodes within h links (Boldi and
    Vigna, 2013).  What a round adds lies at distance h.  Memory grows with the nodes, not with their pairs;
    counts have a standard error of 1.04 / sqrt(2 ** log_size), 1.6 % by default, and small ones are exact.
    """
    adj = cut_lineage(both_directions(links))
    linked = adj.select(F.col("src").alias(key)).distinct()
    now = cut_lineage(linked.groupBy(key).agg(F.hll_sketch_agg(key, log_size).alias("sketch"))
                      .select(key, "sketch", F.lit(1.0).alias("reached"), F.lit(0.0).alias("harmonic")))
    hops = 0
    while True:
        hops += 1
        met = adj.join(_exchanged(now.select(F.col(key).alias("dst"), "sketch")), "dst").select(F.col("src").alias(key), "sketch")
        union = met.union(now.select(key, "sketch")).groupBy(key).agg(F.hll_union_agg("sketch").alias("sketch"))
        gained = F.greatest(F.col("count") - F.col("reached"), F.lit(0.0))
        now = cut_lineage(union.select(key, "sketch", F.hll_sketch_estimate("sketch").cast("double").alias("count"))
                          .join(_exchanged(now.select(key, "reached", "harmonic")), key)
                          .select(key, "sketch", F.greatest("count", "reached").alias("reached"), (F.col("harmonic") + gained / hops).alias("harmonic"),
                                  (gained > 0).alias("grew")))
        if now.filter("grew").isEmpty():
            break
    return nodes.select(key).join(_exchanged(now.select(key, "harmonic")), key, "left").select(key, F.coalesce("harmonic", F.lit(0.0)).alias("harmonic"))


def path_centrality(nodes: DataFrame, links: DataFrame, pivots: DataFrame | None = None,
                    max_hops: int | None = None, key: str = "node_id") -> DataFrame:
    """(node_id, harmonic, betweenness) by Brandes' dependency accumulation (2001).

    Breadth-first levels from each pivot give distances and path counts; dependencies are
    then summed backwards one level at a time.  Both work on blocks of nodes and batches of
    pivots (see ``path_blocks``), so no row is kept for a single pair of nodes.
    With every node as pivot and no hop limit this is exact: harmonic is the sum of
    1/distance to every reachable node and betweenness the undirected value (halved).
    With a pivot sample, callers scale the sums (see ``approx_betweenness``).
    """
    blocks = PathBlocks(links, pivots if pivots is not None else nodes, key)
    levels = [blocks.start()]
    while max_hops is None or len(levels) <= max_hops:
        level = blocks.next_level(levels[-1], levels[-2] if len(levels) > 1 else None)
        if level.isEmpty():
            break
        levels.append(level)
    if len(levels) == 1:
        return nodes.select(key, F.lit(0.0).alias("harmonic"), F.lit(0.0).alias("betweenness"))
    given = []
    for level in levels[:0:-1]:
        given.append(blocks.dependencies(level, given[-1] if given else None))
    sums = blocks.by_node(levels[1:], given)
    return (nodes.select(key).join(_exchanged(sums), key, "left")
            .select(key, F.coalesce("harmonic", F.lit(0.0)).alias("harmonic"),
                    (F.coalesce("dependency", F.lit(0.0)) / 2).alias("betweenness")))


def hash_pivots(nodes: DataFrame, n_pivots: int, seed: int = 17, key: str = "node_id") -> DataFrame:
    """(key): the ``n_pivots`` nodes with the smallest hash of (seed, id).

    The order by hash is a bounded top-k, taken per partition before one small merge, so
    the node table is never gathered in one place; the seed makes the sample repeatable.
    """
    ranked = nodes.select(key, F.xxhash64(F.lit(seed), F.col(key)).alias("_h"))
    return ranked.orderBy("_h", key).limit(n_pivots).select(key)


def approx_betweenness(nodes: DataFrame, links: DataFrame, n_pivots: int = 64, seed: int = 17,
                       key: str = "node_id") -> DataFrame:
    """(node_id, betweenness, n_pivots): betweenness estimated from a pivot sample.

    Dependencies are accumulated from the ``hash_pivots`` sample only and scaled by N / k
    (k pivots among N nodes), the unbiased estimator of Brandes and Pich (2007).  The work
    is k breadth-first searches instead of N, so it grows with the sample, not with the
    square of the network.  With ``n_pivots`` at least N the result is exact.
    """
    n = nodes.count()
    k = min(n_pivots, n)
    pc = path_centrality(nodes, links, pivots=hash_pivots(nodes, n_pivots, seed, key), key=key)
    scale = (n / k) if k else 0.0
    return pc.select(key, (F.col("betweenness") * F.lit(scale)).alias("betweenness"),
                     F.lit(k).cast("long").alias("n_pivots"))


def pagerank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, rounds: int = 10,
             key: str = "node_id") -> DataFrame:
    """(node_id, rank): PageRank (Brin and Page, 1998), unweighted, links both ways.

    Uniform start; the rank mass of isolated nodes is spread evenly over all nodes each
    round.  Isolated nodes all share one value, so their mass is tracked as a scalar on the
    driver from a single count instead of a global aggregate per round.
    """
    deg = cut_lineage(degrees(nodes, links, key))
    n = deg.count()
    if n == 0:
        return deg.select(key, F.lit(None).cast("double").alias("rank"))
    k = deg.filter(F.col("degree") == 0).count()
    adj = cut_lineage(both_directions(links))
    base = (1 - damping) / n
    rank = cut_lineage(deg.select(key, "degree", F.lit(1.0 / n).alias("rank")))
    r_iso = 1.0 / n
    for i in range(rounds):
        dangling = k * r_iso / n
        # Each node divides its rank before links are joined, so that every round exchanges only their two ends.
        given = rank.filter("degree > 0").select(F.col(key).alias("src"), (F.col("rank") * (1.0 / F.col("degree"))).alias("_given"))
        contrib = adj.join(given, "src").groupBy(F.col("dst").alias(key)).agg(F.sum("_given").alias("_s"))
        rank = (deg.select(key, "degree").join(contrib, key, "left")
                .select(key, "degree", (F.lit(base) + F.lit(damping) * (F.coalesce("_s", F.lit(0.0)) + F.lit(dangling)))
                        .alias("rank")))
        rank = cut_lineage(rank)
        r_iso = base + damping * dangling
    return rank.select(key, "rank")


def label_propagation(nodes: DataFrame, links: DataFrame, rounds: int = 5,
                      key: str = "node_id") -> DataFrame:
    """(node_id, community) after synchronous label propagation (Raghavan et al., 2007).

    Each round every node takes the label held most often among itself and its neighbours
    (its own vote counts once), ties to the smallest label.  The vote counts are a
    map-side-combined aggregate per (node, label), then a max per node.
    """
    voters = both_directions(links).unionByName(
        nodes.select(F.col(key).alias("src"), F.col(key).alias("dst")))
    voters = cut_lineage(voters)
    labels = cut_lineage(nodes.select(key, F.col(key).alias("label")))
    for _ in range(rounds):
        votes = (voters.join(labels.select(F.col(key).alias("dst"), "label"), "dst")
                 .groupBy(F.col("src").alias(key), "label").agg(F.count(F.lit(1)).alias("_c")))
        best = votes.groupBy(key).agg(F.max(F.struct("_c", (-F.col("label")).alias("_neg"))).alias("_b"))
        labels = cut_lineage(best.select(key, (-F.col("_b._neg")).alias("label")))
    return labels.select(key, F.col("label").alias("community"))

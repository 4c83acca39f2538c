"""Selection, property filters and attribute edits on a node/edge network.

These are the set-based forms of an interactive network view: highlight the
neighbourhood of a node, show only a selection, filter by a node or edge property, and
write attribute edits back in bulk.  All of them are stateless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelnet.functions import cast_values, truthy
from reelnet.operators.graph import adjacency, neighborhood_tiers

NEAR_COLOR = "rgba(150,150,150,0.75)"
FAR_COLOR = "rgba(200,200,200,0.5)"


def _ids_frame(spark: SparkSession, ids, key: str) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).alias(key))
    return spark.createDataFrame([(int(i),) for i in ids], T.StructType(
        [T.StructField(key, T.LongType(), True)]))


def neighborhood_view(nodes: DataFrame, edges: DataFrame, selection, key: str = "node_id",
                      near_color: str = NEAR_COLOR, far_color: str = FAR_COLOR) -> DataFrame:
    """(node_id, hop, label, color) for every node, dimmed by distance from the seed.

    ``selection`` is a list of ids or a one-column DataFrame of at most one row; only the
    first id is the seed.  Hops 0 and 1 keep label and colour, hop 2 keeps its label and
    gets ``near_color``, the rest lose the label and get ``far_color``.  An empty selection
    returns every node unchanged with hop NULL.
    """
    spark = nodes.sparkSession
    if isinstance(selection, DataFrame):
        seed = selection.select(F.col(selection.columns[0]).alias("seed")).limit(1)
    else:
        seed = _ids_frame(spark, list(selection)[:1], "seed")
    if seed.isEmpty():
        return nodes.select(key, F.lit(None).cast("int").alias("hop"), "label", "color")
    tiers = neighborhood_tiers(adjacency(edges), F.broadcast(seed))
    hop = tiers.select(F.col("node_id").alias(key), "hop")
    j = nodes.select(key, "label", "color").join(hop, key, "left")
    near = F.col("hop") <= 1
    return j.select(
        key, "hop",
        F.when(F.col("hop").isNotNull(), F.col("label")).alias("label"),
        F.when(near, F.col("color")).when(F.col("hop") == 2, F.lit(near_color))
        .otherwise(F.lit(far_color)).alias("color"))


def select_nodes(nodes: DataFrame, selection, key: str = "node_id",
                 on_empty: str = "all") -> DataFrame:
    """(node_id, hidden, label): unselected nodes hidden with a blank label.

    Repeated ids are harmless and unknown ids match nothing.  When the selection matches
    no node, ``on_empty='all'`` shows every node and ``'none'`` hides every node.
    """
    if on_empty not in ("all", "none"):
        raise ValueError("on_empty must be 'all' or 'none'")
    sel = _ids_frame(nodes.sparkSession, selection, key).distinct().withColumn("_sel", F.lit(True))
    j = nodes.select(key, "label").join(sel, key, "left")
    any_match = not j.filter(F.col("_sel")).isEmpty()
    if any_match:
        hidden = F.col("_sel").isNull()
    else:
        hidden = F.lit(on_empty == "none")
    return j.select(key, hidden.alias("hidden"),
                    F.when(~hidden, F.col("label")).alias("label"))


def property_match(df: DataFrame, prop: str, values: Sequence[str],
                   match_falsy: bool = False) -> Column:
    """Condition: ``prop``, compared in its own type, equals one of ``values`` and, unless
    ``match_falsy``, is not falsy (NULL, '', 0, NaN, false).  A NULL result rejects the
    row, and the plain comparison lets the scan push the filter down."""
    if prop not in df.columns:
        raise ValueError(f"unknown property {prop!r}")
    dtype = df.schema[prop].dataType
    col = F.col(prop)
    cond = col.isin(cast_values(values, dtype)) if values else F.lit(False)
    if not match_falsy:
        cond = cond & truthy(col, dtype)
    return cond


def match_nodes(nodes: DataFrame, prop: str, values: Sequence[str], key: str = "node_id",
                match_falsy: bool = False) -> DataFrame:
    """(node_id) of nodes whose property matches one of the values."""
    return nodes.filter(property_match(nodes, prop, values, match_falsy)).select(key).distinct()


def match_edge_endpoints(edges: DataFrame, prop: str, values: Sequence[str],
                         key: str = "node_id", match_falsy: bool = False) -> DataFrame:
    """(node_id) of both ends of every matching edge, known nodes or not."""
    m = edges.filter(property_match(edges, prop, values, match_falsy))
    return m.select(F.explode(F.array("src", "dst")).alias(key)).distinct()


def filter_graph(nodes: DataFrame, edges: DataFrame, item: str, prop: str,
                 values: Sequence[str], key: str = "node_id", on_empty: str = "all",
                 match_falsy: bool = False) -> tuple[DataFrame, DataFrame]:
    """The visible subgraph ``(nodes, edges)`` after a node or edge property filter.

    Visible nodes are the selected ones; every edge with both ends visible is kept,
    whatever its own properties.  If no node is selected, ``on_empty='all'`` returns the
    whole graph and ``'none'`` an empty one.  An unknown ``item`` raises.
    """
    if item == "edge":
        ids = match_edge_endpoints(edges, prop, values, key, match_falsy)
    elif item == "node":
        ids = match_nodes(nodes, prop, values, key, match_falsy)
    else:
        raise ValueError(f"item must be 'node' or 'edge', not {item!r}")
    if on_empty not in ("all", "none"):
        raise ValueError("on_empty must be 'all' or 'none'")
    visible = nodes.join(ids, key, "left_semi")
    if visible.isEmpty():
        visible = nodes if on_empty == "all" else nodes.limit(0)
    vid = visible.select(F.col(key).alias("_id"))
    vis_edges = (edges.join(vid, edges["src"] == vid["_id"], "left_semi")
                 .join(vid, edges["dst"] == vid["_id"], "left_semi"))
    return visible, vis_edges


def latest_edits(updates: DataFrame, key: str = "node_id", order: Sequence[str] = ("changed_at", "change_id"),
                 fields: Sequence[str] = ("label", "color")) -> DataFrame:
    """Per node, the values of its newest edit (latest ``changed_at``, ties to the largest
    ``change_id``), NULL values included."""
    best = updates.groupBy(key).agg(F.max(F.struct(*order, *fields)).alias("_e"))
    return best.select(key, *[F.col(f"_e.{c}").alias(c) for c in (*order, *fields)])


def apply_edits(nodes: DataFrame, edits: DataFrame, key: str = "node_id",
                fields: Sequence[str] = ("label", "color")) -> DataFrame:
    """Nodes with ``fields`` replaced by the edit's values where an edit exists; a NULL in
    the edit clears the value, so this is a matched-flag join rather than a coalesce."""
    e = edits.select(key, *[F.col(c).alias(f"_new_{c}") for c in fields]).withColumn("_hit", F.lit(True))
    j = nodes.join(e, key, "left")
    out = []
    for c in nodes.columns:
        if c in fields:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def update_nodes(nodes: DataFrame, updates: DataFrame, key: str = "node_id",
                 fields: Sequence[str] = ("label", "color")) -> tuple[DataFrame, DataFrame]:
    """Apply an edit log: ``(updated_nodes, unknown_edits)``.  Row order of the log is
    irrelevant; edits of unknown nodes are returned separately and otherwise ignored."""
    latest = latest_edits(updates, key, fields=fields)
    unknown = updates.join(nodes.select(key), key, "left_anti")
    return apply_edits(nodes, latest, key, fields), unknown

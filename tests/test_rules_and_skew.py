"""Hand-worked cases of text, catalogue and network rules, and joins with one dominant key."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from reelnet.functions import SENTINEL, plot_section
from reelnet.operators import catalog as cat
from reelnet.operators import corpus as cor
from reelnet.operators import iterative as it
from reelnet.operators import metrics as me
from reelnet.operators import pairs as pr
from reelnet.operators import text as tx

SPLITTING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def small_partitions(spark):
    """Settings under which a few thousand rows of one key already count as skewed."""
    before = {k: spark.conf.get(k, None) for k in SPLITTING}
    for k, v in SPLITTING.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_of_a_dominant_duplicate_is_split(spark, small_partitions):
    rows = spark.range(0, 40_000, 1, 16).select(
        F.sha2(F.col("id").cast("string"), 256).alias("path"),
        F.when(F.col("id") % 10 < 8, "same").otherwise(F.concat(F.lit("k"), (F.col("id") / 100).cast("int"))).alias("k"))
    found = cor.keep_first(rows, F.col("k"))
    assert "skew=true" in final_plan(found)
    assert found.count() == 40_000


def test_network_measures_with_a_hub(spark, small_partitions):
    # A star of 20,000 links around node 0, and a triangle 0-1-2.
    links = spark.range(1, 20_001, 1, 16).select(F.lit(0).cast("long").alias("u"), F.col("id").alias("v")) \
        .union(spark.createDataFrame([(1, 2)], "u long, v long"))
    nodes = spark.range(20_001).withColumnRenamed("id", "node_id")
    around = me.triangles(nodes, links)
    got = {r.node_id: r.triangles for r in around.filter("triangles > 0").collect()}
    assert got == {0: 1, 1: 1, 2: 1}
    assert me.degree_assortativity(nodes, links).first().r < -0.9


def test_nodes_of_a_giant_component_stay_in_their_partitions(spark):
    links = spark.range(1, 20_001, 1, 16).select(F.lit(0).cast("long").alias("u"), F.col("id").alias("v")) \
        .union(spark.createDataFrame([(30_000, 30_001)], "u long, v long"))
    nodes = spark.range(0, 30_002, 1, 16).withColumnRenamed("id", "node_id")
    found = it.connected_components(nodes, links)
    assert "BroadcastHashJoin" in final_plan(found).split("Initial Plan")[0]
    assert {r.component: r.size for r in found.filter("size > 1").distinct().collect()} == {0: 20_001, 30_000: 2}


def test_newest_fetch_and_attached_text(spark):
    """Made-up pages: the newest revision without a plot section still counts, one without markup does not."""
    plot = "== Plot ==\n%s\n== Cast ==\nx"
    rows = [(1, 1, 10, 5, plot % "old"), (2, 1, 11, 4, plot % "new"), (3, 1, 12, 9, None), (4, 2, 1, 1, plot % "had one"), (5, 2, 2, 1, "no section"),
            (6, 3, 1, 1, plot % "a"), (7, 3, 1, 2, plot % "b"), (8, 3, 1, 2, plot % "c")]
    pages = spark.createDataFrame(rows, "page_id long, film_id long, revision long, fetched_at long, markup string")
    texts = cat.newest_fetch(pages, keep=plot_section(F.col("markup"))).withColumnRenamed("markup", "text")
    films = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "film_id long")
    assert dict(map(tuple, cat.attach_text(films, texts).collect())) == {1: "new", 2: SENTINEL, 3: "c", 4: SENTINEL}


def test_cooccurrence_weights(spark):
    rows = [("f", 1), ("f", 2), ("f", 2), ("g", 1), ("g", 2), ("g", 3), ("h", 3), (None, 1), ("h", None)]
    films = spark.createDataFrame(rows, "film string, person long")
    net = pr.cooccurrence_network(films, "film", "person", chunk=1)
    assert sorted(map(tuple, net.collect())) == [(1, 2, 2), (1, 3, 1), (2, 3, 1)]
    small = pr.cooccurrence_network(films, "film", "person", max_group_size=2)
    assert sorted(map(tuple, small.collect())) == [(1, 2, 1)]


def test_word_sequences_and_best_terms(spark):
    docs = spark.createDataFrame([("x", "a b c A b, c"), ("x", "one two"), ("y", "a"), ("y", None)], "g string, text string")
    threes = {(r.g, r.term): r["count"] for r in tx.term_counts(docs, ["g"], n=3).collect()}
    assert threes == {("x", "a b c"): 2, ("x", "b c a"): 1, ("x", "c a b"): 1}
    with pytest.raises(ValueError):
        tx.term_counts(docs, ["g"], n=0)
    best = tx.top_terms(tx.term_counts(docs, ["g"]), "g", 2).collect()
    got = {(r.g, r["rank"]): (r.term, r.tfidf) for r in best}
    # Group x has 8 words, of which b and c occur twice; "a" is in both groups and weighs nothing.
    assert got[("x", 1)] == ("b", pytest.approx(2 / 8 * math.log(2))) and got[("x", 2)][0] == "c"
    assert got[("y", 1)] == ("a", 0.0)


def test_lexicon_mean_counts_occurrences(spark):
    docs = spark.createDataFrame([("p", "Good good bad"), ("q", "plain")], "path string, text string")
    lexicon = spark.createDataFrame([("GOOD", 2.0), ("bad", -1.0)], "term string, score double")
    got = {r.path: (r.score, r.n_matched) for r in tx.lexicon_sentiment(docs, lexicon).collect()}
    assert got == {"p": (1.0, 3), "q": (None, 0)}


def test_mentions_of_known_names_only(spark):
    files = spark.createDataFrame([("a", "Max (Ann Lee) in town (New York)"), ("b", "no names")], "path string, content string")
    known = spark.createDataFrame([("Ann Lee",), ("Ann Lee",), (None,)], "name string")
    assert [tuple(r) for r in cor.mention_rows(files, known=known).collect()] == [("a", "Ann Lee")]
    assert cor.mention_rows(files).count() == 2

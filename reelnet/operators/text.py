"""Vocabulary, tf-idf, sentiment and length measures over a document table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelnet.functions import bigrams, tokens, word_sequences
from reelnet.session import broadcast_if_small, cut_lineage

LEXICON_BROADCAST_ROWS = 2_000_000
# Largest number of groups whose per-group totals are broadcast in top_terms.
GROUP_BROADCAST_ROWS = 100_000
# Scores are summed as decimals, so the mean does not depend on partitioning and summation order.
SCORE_TYPE = "decimal(38, 18)"


def with_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``tokens``: lower-cased maximal runs of Unicode letters."""
    return docs.withColumn("tokens", tokens(F.col(text)))


def term_counts(docs: DataFrame, by: Sequence[str], text: str = "text", n: int = 1,
                stopwords: Sequence[str] = ()) -> DataFrame:
    """(by..., term, count): occurrences of each token, or of each ``n`` consecutive ones, per group.

    Tokens are exploded and counted with a map-side-combined aggregate, so a large group
    is pre-aggregated on every partition before the shuffle.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    staged = docs.select(*by, tokens(F.col(text)).alias("_t"))
    toks = F.col("_t")
    if stopwords:
        stop = F.array(*[F.lit(s) for s in stopwords])
        staged = staged.select(*by, F.filter(toks, lambda t: ~F.array_contains(stop, t)).alias("_t"))
    terms = toks if n == 1 else bigrams(toks) if n == 2 else word_sequences(toks, n)
    # explode_outer plus a null filter above it gives the rows of explode, but leaves the
    # optimizer no emptiness test to infer and push below, where it would tokenize twice.
    ex = staged.select(*by, F.explode_outer(terms).alias("term")).filter(F.col("term").isNotNull())
    return ex.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("count"))


def top_terms(counts: DataFrame, by: str, k: int, n_groups: int | None = None) -> DataFrame:
    """(by, term, tfidf, rank) for the k best terms of each group.

    tf = count / group total; idf = ln(G / groups containing the term); rank by tfidf
    descending, ties by term.  ``n_groups`` is G, the number of groups that have documents;
    by default it counts the groups present in ``counts``.  The ``row_number() <= k``
    filter lets Spark take a partial top-k per partition before the window shuffle.
    """
    totals = counts.groupBy(by).agg(F.sum("count").alias("_total"))
    df_t = counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    if n_groups is None:
        n_groups = counts.select(by).distinct().count()
    # totals holds one row per group and the group count is known, so below the bound it
    # is broadcast: a join shuffled on the group would send a whole group to one task.
    # Above it the totals are stored: Spark then knows their size and can split a group's terms.
    totals = F.broadcast(totals) if n_groups <= GROUP_BROADCAST_ROWS else cut_lineage(totals)
    scored = (counts.join(totals, by).join(df_t, "term")
              .select(by, "term",
                      ((F.col("count") / F.col("_total"))
                       * F.log(F.lit(float(n_groups)) / F.col("_df"))).alias("tfidf")))
    w = Window.partitionBy(by).orderBy(F.col("tfidf").desc(), F.col("term").asc())
    return (scored.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k).select(by, "term", "tfidf", F.col("rank").cast("int")))


def lexicon_sentiment(docs: DataFrame, lexicon: DataFrame, key: str = "path",
                      text: str = "text") -> DataFrame:
    """(key, score, n_matched): mean lexicon score of the matched token occurrences.

    Terms are lower-cased before matching.  The lexicon is broadcast when its row count is
    below a checked bound, and joined by a shuffle otherwise; the outer join keeps
    documents with no match (score NULL, n_matched 0).
    """
    lex = lexicon.select(F.lower("term").alias("_tok"), F.col("score").alias("_score"))
    lex = broadcast_if_small(lex, LEXICON_BROADCAST_ROWS)
    ex = docs.select(key, F.explode_outer(tokens(F.col(text))).alias("_tok"))
    j = ex.join(lex, "_tok", "left")
    agg = j.groupBy(key).agg(F.sum(F.col("_score").cast(SCORE_TYPE)).alias("_sum"), F.count("_score").alias("n_matched"))
    return agg.select(key, (F.col("_sum").cast("double") / F.col("n_matched")).alias("score"), "n_matched")


def token_lengths(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_tokens``, the number of tokens of the text."""
    return docs.withColumn("n_tokens", F.size(tokens(F.col(text))).cast("long"))


def length_summary(lengths: DataFrame, by: str, length: str = "n_tokens") -> DataFrame:
    """(by, n_docs, mean_tokens, min_tokens, max_tokens, median_tokens) with an exact median.

    Everything comes from a histogram of lengths per group, one row per group and
    distinct length: a running count over it finds the middle one or two values, so no
    group's documents are ever collected in one place, and the documents are read by a
    single aggregate.
    """
    hist = lengths.groupBy(by, length).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(by).orderBy(length).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_hi", F.sum("_c").over(w)).withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
    known = F.col(length).isNotNull()
    stats = hist.groupBy(by).agg(
        F.sum("_c").alias("n_docs"),
        (F.sum(F.col(length) * F.col("_c")).cast("double")
         / F.sum(F.when(known, F.col("_c")))).alias("mean_tokens"),
        F.min(length).cast("long").alias("min_tokens"),
        F.max(length).cast("long").alias("max_tokens"))
    j = cum.join(stats.select(by, "n_docs"), by)
    lo_pos = F.floor((F.col("n_docs") + 1) / 2)
    hi_pos = F.floor(F.col("n_docs") / 2) + 1
    mid = j.groupBy(by).agg(
        F.max(F.when((F.col("_lo") <= lo_pos) & (lo_pos <= F.col("_hi")), F.col(length))).alias("_m1"),
        F.max(F.when((F.col("_lo") <= hi_pos) & (hi_pos <= F.col("_hi")), F.col(length))).alias("_m2"))
    return (stats.join(mid, by)
            .select(by, "n_docs", "mean_tokens", "min_tokens", "max_tokens",
                    ((F.col("_m1") + F.col("_m2")) / 2.0).alias("median_tokens")))

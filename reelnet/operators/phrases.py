"""Words and phrases that many documents share, and the outcomes of the documents that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelnet.functions import word_sequences
from reelnet.session import broadcast_if_small, cut_lineage

#: Words of the documents in which one task looks for phrases.
TASK_WORDS = 1_000_000
#: Largest number of categories whose mean ratings are broadcast.
CATEGORY_BROADCAST_ROWS = 100_000


def frequent_phrases(docs: DataFrame, key: str, tokens: str, min_docs: int, outcomes: dict[str, str], longest: int = 3) -> DataFrame:
    """(term, n_words, n_docs, means) of all phrases of up to ``longest`` words in at least ``min_docs`` documents.

    ``outcomes`` names the mean of each numeric column over the documents that hold the phrase.  A document's
    phrases are made distinct within its row and summed up before they are exchanged, so occurrences never are.
    """
    words = docs.agg(F.sum(F.size(tokens))).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), words // TASK_WORDS)
    # A key that comes in several rows is one document.
    first = F.row_number().over(Window.partitionBy(key).orderBy(key)) == 1
    dealt = cut_lineage(docs.repartition(tasks, key).select(tokens, *outcomes, first.cast("long").alias("_first")))
    out = None
    for n in range(1, longest + 1):
        held = F.array_distinct(F.col(tokens) if n == 1 else word_sequences(F.col(tokens), n))
        # explode_outer leaves the optimizer no emptiness test to infer, which would build the phrases twice.
        part = (dealt.select(*outcomes, "_first", F.explode_outer(held).alias("term")).filter("term IS NOT NULL").groupBy("term")
                .agg(F.lit(n).alias("n_words"), F.count(F.lit(1)).alias("n_docs"), *[F.avg(c).alias(name) for c, name in outcomes.items()],
                     F.sum("_first").alias("_n"))
                .filter(F.col("_n") >= min_docs).drop("_n"))
        out = part if out is None else out.union(part)
    return out


def success_vocabulary(docs: DataFrame, min_docs: int = 5, longest: int = 3) -> DataFrame:
    """(term, n_words, n_films, mean_rating, expected_rating) of each phrase in at least ``min_docs`` documents.

    ``docs`` has film_id, category, rating and tokens.  What is expected of a document is the mean rating of
    its category, so a phrase that only marks a well rated genre does not exceed its expectation.
    """
    expected = cut_lineage(docs.groupBy("category").agg(F.avg("rating").alias("expected")))
    scored = docs.join(broadcast_if_small(expected, CATEGORY_BROADCAST_ROWS), "category")
    return (frequent_phrases(scored, "film_id", "tokens", min_docs, {"rating": "mean_rating", "expected": "expected_rating"}, longest)
            .withColumnRenamed("n_docs", "n_films"))

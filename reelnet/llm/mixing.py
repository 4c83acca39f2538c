"""Mixing document sources to target weights, with DataFrame functions only.

Every document draws an exponential key scaled by its quality weight, so that sorting by the key is
weighted sampling without replacement.  A source is taken in whole epochs first; the rest of its
budget goes to the documents with the smallest keys.  The smallest keys are found from sums over key
ranges, and only the one range that holds the budget's end is sorted: no task holds a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelnet.session import broadcast_if_small, cut_lineage, read_table

#: Ranges of keys for which sizes are summed in each source.
RANGES = 4096
#: Sources up to which their budgets are broadcast; beyond it Spark plans the join by size.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Share of letters and white space among the characters, at least 0.1: a plain quality weight."""
    other = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.greatest(F.lit(0.1), F.coalesce(1 - other / F.nullif(F.length(text), F.lit(0)), F.lit(0.1)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target of each source: ``share`` of all sizes dealt by weight, at most ``most`` times the source.

    ``weights`` repeat over the sources in the order of their names, null last.  What a source can't
    take is dealt anew among the others: that is one common level per unit of weight, the greatest of
    the levels found by filling sources in the order in which they fill up.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    dealt = F.array(*map(F.lit, map(float, weights)))
    s = (sizes.withColumn("weight", F.element_at(dealt, (F.row_number().over(by_name) - 1) % len(weights) + 1))
         .withColumn("cap", most * F.col("source_size")))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (s.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("cap", F.col("weight") * F.col("level"))).select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                size: Column | None = None, quality: Column | None = None, seed: int = 17) -> DataFrame:
    """Every document with the struct ``mix``: size, source_size, target, copies and taken.

    ``copies`` says how often the mix takes the document, and a source's ``taken`` sizes come within
    half a document of its target.  The same rows always give the same mix.  Rows that repeat an id
    and text are taken or left together; null is a source like any other; a source without words
    has target 0.  A column named ``mix`` is replaced.
    """
    size = word_count(F.col(text_col)) if size is None else size
    quality = letter_share(F.col(text_col)) if quality is None else quality
    chance = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = -F.log(chance) / quality
    # Keys of documents with quality 1 spread evenly over the ranges.
    place = F.least(F.floor((1 - F.exp(-F.col("_key"))) * RANGES), F.lit(RANGES - 1)).cast("int")
    narrow = docs.select(F.col(source_col).alias("source"), size.alias("size"), key.alias("_key")).withColumn("place", place)

    sums = cut_lineage(narrow.groupBy("source", "place").agg(F.sum("size").alias("size")))
    targets = source_targets(sums.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    targets = broadcast_if_small(cut_lineage(
        targets.withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumnRenamed("source", "_source")), BROADCAST_SOURCES)

    # The range of keys in which each source's rest ends, and what the ranges before it hold.
    before = F.sum("size").over(Window.partitionBy("source").orderBy("place")) - F.col("size")
    last = broadcast_if_small(cut_lineage(
        sums.withColumn("before", before).join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .filter((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("size") > F.col("rest")))
        .select("_source", F.col("place").alias("last"), (F.col("rest") - F.col("before")).alias("left"))),
        BROADCAST_SOURCES)

    # In that range, the key up to which the sizes come nearest to what is left; null if none does.
    edge = narrow.join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("place") == F.col("last")))
    taken = F.sum("size").over(Window.partitionBy("source").orderBy("_key"))
    cut = (edge.withColumn("off", F.abs(taken - F.col("left")))
           .groupBy("source").agg(F.min(F.struct("off", "_key")).alias("best"), F.first("left").alias("left"))
           .select(F.col("source").alias("_cut_source"), F.when(F.col("best.off") <= F.col("left"), F.col("best._key")).alias("cut")))
    budget = (targets.join(last.withColumnRenamed("_source", "_last_source"),
                           F.col("_source").eqNullSafe(F.col("_last_source")), "left")
              .join(cut, F.col("_source").eqNullSafe(F.col("_cut_source")), "left")
              .select(F.struct("source_size", "target", "epochs", "last", "cut").alias("_budget"), "_source"))
    budget = broadcast_if_small(cut_lineage(budget), BROADCAST_SOURCES)

    kept = docs.drop("mix")
    keyed = kept.withColumns({"_size": size, "_key": key}).withColumn("_place", place)
    b = F.col("_budget")
    chosen = (F.col("_place") < b["last"]) | ((F.col("_place") == b["last"]) & (F.col("_key") <= b["cut"]))
    copies = b["epochs"] + F.coalesce(chosen, F.lit(False)).cast("long")
    return (keyed.join(budget, F.col(source_col).eqNullSafe(F.col("_source"))).withColumn("_copies", copies)
            .select(*kept.columns, F.struct(
                F.col("_size").alias("size"), b["source_size"].alias("source_size"), b["target"].alias("target"),
                F.col("_copies").alias("copies"), (F.col("_size") * F.col("_copies")).alias("taken")).alias("mix")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")

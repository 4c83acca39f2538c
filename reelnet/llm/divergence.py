"""How far the sources of each language differ in their vocabulary, and by which terms.

Terms are never ranked or paired one by one.  What a term adds depends only on how often two groups hold
it, and most terms share these counts with many others.  So terms are first counted into cells of equal
counts, and the measure is taken once for each cell.  For the terms that set a source apart, cells are
ranked by value with a running total of their terms; only cells within the best ranks are expanded again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelnet.llm.storage import keep_batches_small, stored
from reelnet.session import broadcast_if_small, cut_lineage, read_table

#: What stands between terms: ASCII characters other than letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCS, TOP = 3, 200
#: Shares of a vocabulary are whole billionths.
UNIT = 1_000_000_000
#: Groups of a language and source that are broadcast; more are joined by a shuffle.
GROUP_ROWS = 100_000
#: Bytes of documents whose terms are counted together before they are sent on.
BATCH_BYTES = 32 << 20
#: Terms times sources whose distances are taken at a time.
BLOCK_CELLS = 1 << 20


def _share(count: str, size: str) -> Column:
    """Smoothed share of a term in billionths, from its count and the group's counts and terms together."""
    return F.expr(f"1 + (CAST({UNIT} AS DECIMAL(11, 0)) * CAST({count} + 1 AS DECIMAL(19, 0))) div greatest({size}, 1)")


def shares(counts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The same for arrays; the billion is multiplied in three steps, so that no product leaves 64 bits."""
    share, left = np.zeros_like(counts), counts + 1
    for _ in range(3):
        digits, left = np.divmod(left * 1000, size)
        share = share * 1000 + digits
    return share + 1


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of every term in each language and source of a batch, and how many of its documents hold it."""
    for batch in _joined(batches):
        text, lang, source = (pc.fill_null(c, "") for c in batch.columns)
        terms = pc.split_pattern_regex(pc.ascii_lower(text), BETWEEN_TERMS)
        found = terms.flatten().dictionary_encode()
        doc = np.repeat(np.arange(len(batch)), np.diff(terms.offsets))
        in_doc, n = np.unique(np.asarray(found.indices).astype(np.int64) * len(batch) + doc, return_counts=True)
        groups = pa.StructArray.from_arrays([lang, source], ["lang", "source"])
        group = _numbers(lang) * len(batch) + _numbers(source)
        term, doc = np.divmod(in_doc, len(batch))
        ordered = np.lexsort((term, group[doc]))
        term, doc, n = term[ordered], doc[ordered], n[ordered]
        first = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (group[doc[1:]] != group[doc[:-1]])])) if len(term) else term
        of = groups.take(pa.array(doc[first]))
        yield pa.record_batch([of.field(0), of.field(1), found.dictionary.take(pa.array(term[first])),
                               pa.array(np.add.reduceat(n, first) if len(first) else n), pa.array(np.diff(np.append(first, len(term))))],
                              ["lang", "source", "term", "n", "docs"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches joined up to ``BATCH_BYTES``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and sum(b.nbytes for b in held) + batch.nbytes > BATCH_BYTES:
            yield pa.concat_batches(held)
            held = []
        held.append(batch)
    if held:
        yield pa.concat_batches(held)


def _numbers(values: pa.Array) -> np.ndarray:
    """Equal numbers for equal strings."""
    return np.asarray(values.dictionary_encode().indices).astype(np.int64)


def count_vectors(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  min_docs: int = MIN_DOCS) -> DataFrame:
    """(lang, term, total, by_source): counts of every term that stands in ``min_docs`` documents of its language."""
    keep_batches_small(docs.sparkSession)
    counts = (docs.select(text, lang, source).mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
              # Batches are counted already, so one exchange by term serves both sums.
              .filter("term != ''").repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    return (counts.groupBy("lang", "term")
            .agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"),
                 F.array_sort(F.collect_list(F.struct("source", "n"))).alias("by_source"))
            .filter(F.col("docs") >= min_docs).drop("docs"))


def _group_sizes(docs: DataFrame, vectors: DataFrame, lang: str, source: str) -> DataFrame:
    """(lang, source, terms, size, lang_size) of every group, with or without terms.

    ``terms`` counts the language's vocabulary; sizes are what shares are taken of.
    """
    groups = docs.select(F.coalesce(lang, F.lit("")).alias("lang"), F.coalesce(source, F.lit("")).alias("source")).distinct()
    held = (vectors.select("lang", F.explode("by_source").alias("g")).groupBy("lang", F.col("g.source").alias("source"))
            .agg(F.sum("g.n").alias("n")))
    whole = vectors.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_n"))
    zero = F.lit(0).cast("long")
    return cut_lineage(groups.join(held, ["lang", "source"], "left").join(whole, "lang", "left")
                       .select("lang", "source", F.coalesce("terms", zero).alias("terms"),
                               (F.coalesce("n", zero) + F.coalesce("terms", zero)).alias("size"),
                               (F.coalesce("lang_n", zero) + F.coalesce("terms", zero)).alias("lang_size")))


def source_distances(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, other, value): the distance of every source from every other one of its language.

    Terms with the same counts in all sources form one cell and are taken together.  The sources
    of all languages go to every task; they are as few as the square root of the result.
    """
    known: dict[str, tuple[pa.Array, np.ndarray]] = {}
    for lang, of in groups.select("lang", "source", "size").toPandas().groupby("lang"):
        known[lang] = pa.array(of["source"]), of["size"].to_numpy(np.int64)
    shared = vectors.sparkSession.sparkContext.broadcast(known)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                source, size = shared.value[lang]
                cells = batch.filter(pc.equal(batch.column("lang"), lang))
                held = cells.column("by_source")
                counts = np.zeros((len(cells), len(source)), np.int64)
                uses = held.flatten()
                counts[np.repeat(np.arange(len(cells)), np.asarray(pc.list_value_length(held))),
                       np.asarray(pc.index_in(uses.field("source"), source))] = np.asarray(uses.field("n"))
                share, m = shares(counts, size), np.asarray(cells.column("m"))[:, None]
                total = sums.setdefault(lang, np.zeros((len(source), len(source)), np.int64))
                rows = max(1, BLOCK_CELLS // len(source))
                for i in range(0, len(share), rows):
                    q = share[i:i + rows]
                    for s in range(len(source)):
                        total[s] += ((q[:, s:s + 1] - q) ** 2 // q * m[i:i + rows]).sum(0)
        for lang, total in sums.items():
            source = shared.value[lang][0]
            for s in range(len(source)):
                yield pa.record_batch([pa.array([lang] * len(source)), pa.array([source[s].as_py()] * len(source)), source, pa.array(total[s])],
                                      ["lang", "source", "other", "value"])

    pair = ["lang", "source", "other"]
    cells = vectors.groupBy("lang", "by_source").agg(F.count(F.lit(1)).alias("m"))
    values = cells.mapInArrow(add_up, "lang string, source string, other string, value long").groupBy(*pair).agg(F.sum("value").alias("value"))
    others = broadcast_if_small(groups.select("lang", F.col("source").alias("other")), GROUP_ROWS)
    return (groups.select("lang", "source").join(others, "lang").filter("source != other").join(values, pair, "left")
            .select(*pair, F.coalesce("value", F.lit(0)).alias("value")))


def telling_terms(vectors: DataFrame, groups: DataFrame, top: int = TOP) -> DataFrame:
    """(lang, source, term, value, rank): the ``top`` terms that each source uses more than its language does."""
    group = ["lang", "source"]
    uses = vectors.select("lang", "term", "total", F.explode("by_source").alias("g")).select("lang", "g.source", "g.n", "total", "term")
    p, q = _share("n", "size"), _share("total", "lang_size")
    distance = F.expr("((p - q) * (p - q)) div q")
    cells = cut_lineage(uses.groupBy(*group, "n", "total").agg(F.count(F.lit(1)).alias("m"))
                        .join(broadcast_if_small(groups, GROUP_ROWS), group)
                        .withColumns({"p": p, "q": q}).filter("p > q").select(*group, "n", "total", "m", distance.alias("value")))
    by_value = Window.partitionBy(*group).orderBy(F.col("value").desc())
    # Every value has a term at least, so ``top`` values are enough; those that start beyond rank ``top`` go.
    values = (cells.groupBy(*group, "value").agg(F.sum("m").alias("m")).withColumn("place", F.row_number().over(by_value))
              .filter(F.col("place") <= top)
              .withColumn("before", F.sum("m").over(by_value.rowsBetween(Window.unboundedPreceding, 0)) - F.col("m"))
              .filter(F.col("before") < top).select(*group, "value"))
    wanted = cut_lineage(cells.join(values, [*group, "value"]).select(*group, "n", "total", "value"))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.col("value").desc(), "term"))
    return (uses.join(wanted, [*group, "n", "total"]).withColumn("rank", rank).filter(F.col("rank") <= top)
            .select(*group, "term", "value", "rank"))


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = MIN_DOCS,
                  top: int = TOP) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets the sources of each language apart.

    Part ``pair`` ranks all other sources of the language by their distance, part ``term`` the ``top``
    terms that the source uses more than the language does.  Ties go to the smaller item in byte order.
    Null texts, languages and sources count as empty strings, repeated rows as documents of their own.
    A source without terms still has its pairs; an empty table gives no rows.
    """
    vectors = stored(count_vectors(docs, text, lang, source, min_docs), "term-counts")
    groups = _group_sizes(docs, vectors, lang, source)
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "other"))
    pairs = source_distances(vectors, groups).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value",
                                                     rank.alias("rank"))
    terms = telling_terms(vectors, groups, top).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    return pairs.union(terms)


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(read_table(spark, root, "documents").select("text", "lang", "source"))


SOURCE_DIVERGENCE_SQL = r"""WITH d AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
t AS (SELECT id, lang, source, unnest(terms) AS term FROM d),
kept AS (SELECT lang, term, count(*)::HUGEINT AS total FROM t GROUP BY 1, 2 HAVING count(DISTINCT id) >= 3),
g AS (SELECT DISTINCT lang, source FROM d),
held AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM t GROUP BY 1, 2, 3),
c AS (SELECT g.lang, g.source, kept.term, coalesce(held.n, 0) AS n, kept.total FROM g JOIN kept USING (lang)
      LEFT JOIN held USING (lang, source, term)),
p AS (SELECT *, 1 + 1000000000 * (n + 1) // (sum(n) OVER w + count(*) OVER w)::HUGEINT AS p,
             1 + 1000000000 * (total + 1) // (sum(total) OVER w + count(*) OVER w)::HUGEINT AS q
      FROM c WINDOW w AS (PARTITION BY lang, source)),
pairs AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
          FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY 1, 2, 3),
found AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(pairs.value, 0) AS value
          FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN pairs ON pairs.lang = a.lang AND pairs.source = a.source AND pairs.item = b.source
          UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM p WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE part = 'pair' OR rank <= 200"""

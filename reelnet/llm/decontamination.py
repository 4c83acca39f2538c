"""Finding and removing benchmark passages in training documents.

Each batch of documents that a task reads gets an index of its own: words become numbers, the
batch is Burrows-Wheeler transformed, and all benchmark phrases are searched backwards at once.
Only stretches of benchmark words at least as long as the shortest phrase enter the index, since no
other stretch can hold one.  The table is read in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelnet.llm.fm_index import FMIndex
from reelnet.llm.storage import keep_batches_small, stored
from reelnet.llm.text_arrays import LOWER, pieces, prefix_hashes, span_hashes, utf8, word_spans, words
from reelnet.session import read_table

#: Bytes of benchmark text that one pass sends to the executors; more text takes more passes.
BLOCK_BYTES = 8 << 20
#: Bytes of documents in one index.
SHARD_BYTES = 16 << 20

FOUND = "n_words long, n_hit long, items array<long>, starts array<long>, ends array<long>"


@dataclass
class Phrases:
    """Benchmark words as numbers from 1, their hashes, and the phrases to search for."""

    vocabulary: np.ndarray
    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray

    @classmethod
    def of(cls, items: list[int], texts: list[str], size: int) -> "Phrases":
        data, offsets = utf8(pa.array(texts, pa.large_string()))
        hashes, bounds = words(data, offsets)
        vocabulary, numbers = np.unique(hashes, return_inverse=True)
        counts = np.diff(bounds)
        made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        owner = np.repeat(np.arange(len(items)), made)
        start = bounds[:-1][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(made) - made, made)
        return cls(vocabulary, numbers + 1, start, np.minimum(counts, size)[owner], np.asarray(items, np.int64)[owner])

    def find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word bounds, word offsets by text, whether a word is hit, and (text, item) of all occurrences."""
        start, end = word_spans(data, offsets)
        bounds = np.searchsorted(start, offsets)
        hit = np.zeros(len(start) + 1, np.int64)
        nothing = start, end, bounds, hit[:-1] > 0, np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(start) or not len(self.start):
            return nothing
        hashes = np.concatenate([span_hashes(prefix_hashes(LOWER[data[offsets[i]:offsets[j]]]),
                                             start[bounds[i]:bounds[j]] - offsets[i], end[bounds[i]:bounds[j]] - offsets[i])
                                 for i, j in pieces(offsets)])
        number = np.searchsorted(self.vocabulary, hashes).clip(max=len(self.vocabulary) - 1)
        known = self.vocabulary[number] == hashes
        opens = known.copy()
        opens[1:] &= ~known[:-1]
        firsts = bounds[:-1][np.diff(bounds) > 0]
        opens[firsts] = known[firsts]
        run = np.cumsum(opens) - 1
        long = np.bincount(run[known]) >= self.length.min() if known.any() else np.zeros(1, bool)
        kept = np.flatnonzero(known & long[run])
        if not len(kept):
            return nothing
        # A number that no phrase has stands between stretches.
        gap = np.flatnonzero(np.diff(run[kept]))
        text = np.insert(number[kept] + 1, gap + 1, len(self.vocabulary) + 1)
        place = np.insert(kept, gap + 1, -1)
        index = FMIndex(text)
        low, high = index.search(self.words, self.start, self.length)
        found = np.repeat(np.arange(len(low)), high - low)
        rows = low[found] + np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        at = place[index.locate(rows)]
        np.add.at(hit, at, 1)
        np.add.at(hit, at + self.length[found], -1)
        return start, end, bounds, np.cumsum(hit[:-1]) > 0, np.searchsorted(bounds, at, "right") - 1, self.item[found]


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def search_texts(texts: pa.Array, phrases: Phrases) -> pd.DataFrame:
    """Per text: words, hit words, items found and removal spans in characters."""
    data, offsets = utf8(texts)
    rows = []
    for i, j in pieces(offsets, SHARD_BYTES):
        part, cuts = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        start, end, bounds, hit, where, item = phrases.find(part, cuts)
        items: dict[int, set[int]] = {}
        for t, x in np.unique(np.stack([where, item], 1), axis=0).tolist():
            items.setdefault(t, set()).add(x)
        for t in range(j - i):
            a, b = bounds[t], bounds[t + 1]
            if t not in items:
                rows.append((int(b - a), 0, [], [], []))
                continue
            flags = np.diff(np.concatenate([[0], hit[a:b].astype(np.int8), [0]]))
            chars = np.concatenate([[0], np.cumsum((part[cuts[t]:cuts[t + 1]] & 0xC0) != 0x80)])
            begins = chars[start[a:b][np.flatnonzero(flags == 1)] - cuts[t]]
            ends = chars[end[a:b][np.flatnonzero(flags == -1) - 1] - cuts[t]]
            rows.append((int(b - a), int(hit[a:b].sum()), sorted(items[t]), begins.tolist(), ends.tolist()))
    return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "starts", "ends"])


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text: str = "text", size: int = 10, out_col: str = "found",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document with ``out_col``: its words, hit words, items found and removal spans.

    A phrase is ``size`` consecutive words of an item, or all words of a shorter item.  Spans are in
    characters, end exclusive, merged where they touch.  Null texts have no words; items without an
    id or without words are never found.  A benchmark of more than ``block_bytes`` is searched in
    several passes, each over a stored copy of the last pass's rows.
    """
    spark = docs.sparkSession
    keep_batches_small(spark)
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text).alias("text")).dropna()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect() if blocks > 1 \
            else items.collect()
        shared = spark.sparkContext.broadcast(Phrases.of([r.item for r in rows], [r.text for r in rows], size))

        @F.pandas_udf(FOUND)
        def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                yield search_texts(pa.array(texts, pa.large_string()), shared.value)

        if block:
            docs = stored(docs, "passages")
            docs = docs.withColumn(out_col, F.pandas_udf(_both, FOUND)(text_col, out_col, search(F.col(text_col))))
        else:
            docs = docs.withColumn(out_col, search(F.col(text_col)))
    return docs


def _both(texts: pd.Series, first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
    """What two passes found in the same texts, as one."""
    rows = []
    for text, a, b in zip(texts, first.to_dict("records"), second.to_dict("records")):
        spans = _merge([*zip(a["starts"], a["ends"]), *zip(b["starts"], b["ends"])])
        hit = a["n_hit"] + b["n_hit"]
        if a["n_hit"] and b["n_hit"]:
            data, offsets = utf8(pa.array(["\n".join(text[s:e] for s, e in spans)], pa.large_string()))
            hit = len(word_spans(data, offsets)[0])
        rows.append((a["n_words"], hit, sorted({*a["items"], *b["items"]}), [s for s, _ in spans], [e for _, e in spans]))
    return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "starts", "ends"])


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """Documents without their benchmark passages; each removed span leaves a line break.

    Documents of which no word is left are dropped, all others stay, and texts without a passage stay
    as they are.  Columns are those of ``docs``.
    """
    found = find_passages(docs, benchmark, text_col, out_col="_found", **options)
    kept = F.expr(f"""array_join(transform(sequence(0, size(_found.starts)), i -> substring(`{text_col}`,
        int(if(i = 0, 0, _found.ends[i - 1])) + 1,
        int(if(i = size(_found.starts), length(`{text_col}`), _found.starts[i]) - if(i = 0, 0, _found.ends[i - 1])))), '\\n')""")
    return (found.filter((F.col("_found.n_hit") == 0) | (F.col("_found.n_hit") < F.col("_found.n_words")))
            .withColumn(text_col, F.when(F.col("_found.n_hit") > 0, kept).otherwise(F.col(text_col)))
            .select(*docs.columns))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words and which benchmark items each document shares with the benchmark."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, root, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("found.items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))

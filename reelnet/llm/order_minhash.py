"""Fingerprints of documents that follow edit distance: order MinHash (Marcais et al., 2019).

Every three consecutive words are a k-mer, numbered by its occurrence.  Each of many random orders
selects the two least k-mers of a text and hashes them in text order, so that moved passages change a
fingerprint as replaced ones do.  Likeness is the root of the share of equal
hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelnet.llm.storage import keep_batches_small
from reelnet.llm.text_arrays import mix, pieces, shingles, utf8, words
from reelnet.session import new_work_path, read_table

KMER, ORDERS = 3, 64
_PLACE_BITS = np.uint64(26)
_PLACE = np.uint64((1 << 26) - 1)


def fingerprints(texts: list[str | None]) -> np.ndarray:
    """One row of 16-bit hashes for each text; zeros for a text without words."""
    data, offsets = utf8(pa.array(texts, pa.large_string()))
    return np.concatenate([np.zeros((0, ORDERS), np.uint16), *(
        _sketch(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]) for i, j in pieces(offsets, 1 << 17))])


def _sketch(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    kmers, bounds = shingles(*words(data, offsets), KMER)
    out = np.zeros((len(offsets) - 1, ORDERS), np.uint16)
    if not len(kmers):
        return out
    counts = np.diff(bounds)
    texts = np.flatnonzero(counts)
    starts = bounds[:-1][texts]
    grouped = kmers + np.repeat(np.arange(len(counts), dtype=np.uint64), counts) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(grouped, kind="stable")
    ordered = grouped[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    place = np.arange(len(kmers))
    number = np.empty(len(kmers), np.uint64)
    number[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    kmers = mix(kmers + number * np.uint64(0xD1342543DE82EF95))
    index = place - np.repeat(starts, counts[texts])
    index = index.astype(np.uint64) & _PLACE
    for k in range(ORDERS):
        draw = mix(kmers, k + 1)
        draw &= ~_PLACE
        draw |= index
        least = starts + (np.minimum.reduceat(draw, starts) & _PLACE).astype(np.int64)
        draw[least] = np.uint64(0xFFFFFFFFFFFFFFFF)
        second = starts + (np.minimum.reduceat(draw, starts) & _PLACE).astype(np.int64)
        second = np.where(counts[texts] > 1, second, least)
        pair = mix(kmers[np.minimum(least, second)] * np.uint64(3) + kmers[np.maximum(least, second)], k + 1)
        out[texts, k] = (pair >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Root of the share of equal hashes, row by row: each equal hash takes two k-mers in common."""
    return np.sqrt((a == b).mean(1))


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


RESULT = pa.schema([("id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
                    ("part", pa.int64()), ("head", pa.string()), ("tail", pa.string())])
_COLUMNS = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, " \
           "near_next double, part long, head string, tail string"


def _compare(ids: list, texts: list[str], following: list[str], own: np.ndarray, after: np.ndarray) -> dict[str, list]:
    changed = [edited(t, f) for t, f in zip(texts, following)]
    other = fingerprints(changed)
    return {"id": ids, "n_chars": [len(t) for t in texts],
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in changed],
            "fingerprint": [f.tobytes().hex() for f in own], "edited_fingerprint": [f.tobytes().hex() for f in other],
            "near_edited": likeness(own, other).tolist(), "near_next": likeness(own, after).tolist()}


def _table(rows: dict[str, list], part: int | None = None) -> pa.RecordBatch:
    n = len(rows["id"])
    return pa.record_batch([pa.array(rows.get(f.name, [part if f.name == "part" else None] * n), f.type) for f in RESULT], schema=RESULT)


def compare_neighbours(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of each text, of its edited text, and their likeness; see ``edited`` and ``RESULT``.

    The text after another is the one with the next smaller id, null ids last, then by text; the first
    follows the last.  Null counts as empty.  Rows are sorted in ranges of ids.  The last row of each range
    waits until the first of the next range is known: one row for each task is compared afterwards.
    """
    spark = docs.sparkSession
    keep_batches_small(spark)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), None
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                ids, texts = rows.column(0).to_pylist(), rows.column(1).to_pylist()
                prints = fingerprints(texts)
                if held is None:
                    yield _table({"id": [None], "head": [texts[0]]}, part)
                else:
                    ids, texts, prints = [held[0], *ids], [held[1], *texts], np.concatenate([held[2], prints])
                if len(ids) > 1:
                    yield _table(_compare(ids[:-1], texts[:-1], texts[1:], prints[:-1], prints[1:]))
                held = ids[-1], texts[-1], prints[-1:]
        if held is not None:
            yield _table({"id": [held[0]], "tail": [held[1]]}, part)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                key, text, following = (batch.column(k)[i].as_py() for k in range(3))
                yield _table(_compare([key], [text], [following], fingerprints([text]), fingerprints([following])))

    order = [F.col("id").desc_nulls_last(), F.col("text")]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_work_path(spark, "neighbours")
    # Spark samples what rows are dealt by, so that is never a whole text.
    dealt_by = [F.col("id").desc_nulls_last(), F.substring("text", 1, 16)]
    texts.repartitionByRange(ranges, *dealt_by).sortWithinPartitions(*order).mapInArrow(walk, _COLUMNS).write.parquet(path)
    stored = spark.read.schema(_COLUMNS).parquet(path)
    # One head and one tail for each range.
    parts = stored.filter("part is not null").groupBy("part").agg(
        F.max("head").alias("head"), F.max("tail").alias("tail"), F.max("id").alias("id"))
    by_range = Window.orderBy("part")
    first = F.first("head").over(by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    open_rows = parts.select("id", "tail", F.coalesce(F.lead("head").over(by_range), first).alias("head"))
    return stored.filter("part is null").unionByName(open_rows.repartition(ranges).mapInArrow(join, _COLUMNS)).drop("part", "head", "tail")


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced text, with their likeness."""
    return compare_neighbours(read_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")

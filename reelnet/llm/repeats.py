"""Removing passages of 100 bytes and more that occurred before, to the byte.

Equal strings are brought together first.  Each string of 100 bytes is assigned to the least hash among
its 32-byte substrings, which equal strings share at the same place; neighbouring strings with the same
one form a fragment.  Fragments whose hash is unique hold nothing that repeats.  The others are indexed
together by hash: the Burrows-Wheeler transform of the distinct ones is extended backwards, breadth
first, so that boundaries between suffixes appear in the order of their common prefix.  Extension stops
at 100 bytes, and suffixes without a boundary between them begin with the same 100 bytes.

The edge of a very common passage gives one hash with as many fragments as documents hold the passage.
Such a hash is not indexed in one task: its fragments are taken apart into strings, which Spark groups
by their own hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelnet.llm.storage import keep_batches_small, stored
from reelnet.llm.text_arrays import pieces, prefix_hashes, span_hashes, utf8
from reelnet.session import cut_lineage, read_table

LENGTH, ANCHOR = 100, 32
_SPAN = LENGTH - ANCHOR + 1
#: Bytes of fragments in one index; fragments with the same hash stay together.
INDEX_BYTES = 2 << 20
#: Distinct fragments with one hash that are indexed together; those of more are compared string by string.
INDEX_FRAGMENTS = 10_000


def fragments(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Text, first string, number of strings, anchor hash and content hash of all fragments."""
    span = length - anchor + 1
    ends = np.repeat(offsets[1:], np.diff(offsets))
    valid = np.arange(len(data)) + length <= ends
    if not valid.any():
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = prefix_hashes(data)
    place = np.arange(len(data) - anchor + 1)
    hashes = span_hashes(sums, place, place + anchor)
    # Least hash in every run of ``span`` places, leftmost first: suffix minima of one block, prefix minima of the next.
    key = np.full(-(-len(hashes) // span) * span + span, np.uint64(0xFFFFFFFFFFFFFFFF))
    key[:len(hashes)] = hashes & np.uint64(0xFFFFFFFF00000000) | place.astype(np.uint64)
    blocks = key.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    start = np.flatnonzero(valid)
    least = (np.minimum(behind[start], ahead[start + span - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (start[1:] != start[:-1] + 1)]))
    count = np.diff(np.append(first, len(start)))
    begin = start[first]
    text = np.searchsorted(offsets, begin, "right") - 1
    return text, begin - offsets[text], count, hashes[least[first]], span_hashes(sums, begin, begin + count + length - 1)


def repeated_classes(texts: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes and, for each in that order, the number of its class.

    Suffixes of one class have the first ``length`` symbols in common.  ``texts`` are numbers below 65,536.
    """
    n = len(texts)
    rank, width = texts.astype(np.int64), 1
    while True:  # order by at least ``length`` symbols
        key = rank * (n + 65_537)
        key[:n - width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        width *= 2
        if width >= length:
            break
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])

    transform = texts[order - 1].astype(np.uint16)
    by_symbol = np.argsort(transform, kind="stable")
    back = np.empty(n, np.int64)  # where the suffix stands that is one symbol longer
    back[by_symbol] = np.arange(n)
    same = transform[by_symbol[1:]] == transform[by_symbol[:-1]]
    following, previous = np.full(n, n), np.full(n, -1)
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]

    bounded = np.zeros(n + 1, bool)
    bounded[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        size = high - low
        row = np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)
        # Extensions of disjoint intervals are disjoint, so sorted starts and ends belong together.
        new_low = np.sort(back[row[previous[row] < np.repeat(low, size)]])
        new_high = np.sort(back[row[following[row] >= np.repeat(high, size)]]) + 1
        fresh = ~bounded[new_high]
        low, high = new_low[fresh], new_high[fresh]
        bounded[high] = True
        if not len(low):
            break
    return order, np.cumsum(bounded[:n]) - 1


def later_strings(doc: np.ndarray, start: np.ndarray, count: np.ndarray, bodies: list[bytes], length: int = LENGTH) -> np.ndarray:
    """For every string of the fragments in turn: whether it also starts earlier, by document and place."""
    sizes = count + length  # with a symbol between fragments
    at = np.cumsum(sizes) - sizes
    texts = np.zeros(sizes.sum(), np.int64)
    for a, body in zip(at.tolist(), bodies):
        texts[a:a + len(body)] = np.frombuffer(body, np.uint8).astype(np.int64) + 1
    order, group = repeated_classes(texts, length)
    of = np.empty(len(texts), np.int64)
    of[order] = group
    owner = np.repeat(np.arange(len(doc)), count)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    group, place = of[at[owner] + step], start[owner] + step
    ranked = np.lexsort((place, doc[owner], group))
    fresh = np.concatenate([[True], group[ranked][1:] != group[ranked][:-1]])
    first = ranked[np.maximum.accumulate(np.where(fresh, np.arange(len(ranked)), 0))]
    later = np.empty(len(ranked), bool)
    later[ranked] = (doc[owner][ranked] != doc[owner][first]) | (place[ranked] != place[first])
    return later


def later_single_strings(bodies: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, mark, start, count): every string of the fragments that also starts earlier, each as a run of one."""
    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks, start, count = (np.asarray(batch.column(c)) for c in ("id", "mark", "start", "count"))
            sizes = count + length - 1
            owner = np.repeat(np.arange(len(ids)), count)
            step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            at = (np.cumsum(sizes) - sizes)[owner] + step
            sums = prefix_hashes(np.frombuffer(b"".join(batch.column("body").to_pylist()), np.uint8))
            yield pa.record_batch([pa.array(x) for x in (span_hashes(sums, at, at + length).astype(np.int64), ids[owner], marks[owner],
                                                         start[owner] + step)], ["string", "id", "mark", "start"])

    strings = bodies.select("id", "mark", "start", "count", "body").mapInArrow(take_apart, "string long, id long, mark long, start long")
    repeated = cut_lineage(strings.groupBy("string").agg(F.min(F.struct("id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
                           .filter("n > 1").select("string", "first"))
    return (strings.join(repeated, "string").filter((F.col("id") != F.col("first.id")) | (F.col("start") != F.col("first.start")))
            .select("id", "mark", "start", F.lit(1).cast("long").alias("count")))


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 index_fragments: int = INDEX_FRAGMENTS) -> DataFrame:
    """(id, mark, spans): runs of 100-byte strings that also start earlier, as arrays of first and count.

    ``mark`` is the text's CRC-32, which tells apart texts that share an id.  Earlier means a smaller id,
    or the same id and an earlier start.  Null ids count as the smallest number, null texts as empty.
    """
    keep_batches_small(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
                        F.crc32(F.coalesce(F.col(text_col), F.lit(""))).alias("mark"), F.col(text_col).alias("body"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = (np.asarray(batch.column(k)) for k in range(2))
            data, offsets = utf8(batch.column(2))
            for i, j in pieces(offsets):
                text, start, count, anchor, content = fragments(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                yield pa.record_batch([pa.array(x) for x in (anchor.astype(np.int64), content.astype(np.int64), ids[i + text],
                                                             marks[i + text], start, count.astype(np.int16))],
                                      ["anchor", "content", "id", "mark", "start", "count"])

    pieces_of = texts.mapInArrow(cut, "anchor long, content long, id long, mark long, start long, count short")
    # All fragments are exchanged once, by anchor: their sorted order tells which occur before and which have company.
    same = Window.partitionBy("anchor", "content").orderBy("id", "start", "mark", "count").rowsBetween(Window.unboundedPreceding, 0)
    found = stored(pieces_of.repartition("anchor")
                   .select("*", F.row_number().over(same).alias("turn"), F.first("id").over(same).alias("first_id"), F.first("start").over(same).alias("first_start"))
                   .withColumn("distinct", F.count(F.when(F.col("turn") == 1, 1)).over(Window.partitionBy("anchor")))
                   .withColumn("whole", (F.col("id") != F.col("first_id")) | (F.col("start") != F.col("first_start")))
                   .filter("whole OR turn = 1 AND distinct > 1")
                   .select("anchor", "id", "mark", "start", "count", "whole", (F.col("distinct") > index_fragments).alias("common")), "fragments")
    # Every occurrence of a fragment after its first one repeats as a whole.
    whole = found.filter("whole").select("id", "mark", "start", F.col("count").cast("long").alias("count"))
    partial = found.filter("NOT whole")
    wanted = partial.groupBy("id", "mark").agg(F.collect_list(F.struct("anchor", "common", "start", "count")).alias("wanted"))
    body = F.substring(F.encode("body", "utf-8"), F.col("f.start").cast("int") + 1, F.col("f.count").cast("int") + LENGTH - 1)
    bodies = (texts.join(wanted, ["id", "mark"]).select("id", "mark", "body", F.explode("wanted").alias("f"))
              .select("f.anchor", "id", "mark", "f.start", F.col("f.count").cast("long").alias("count"), body.alias("body"), "f.common").distinct())
    any_common = not partial.filter("common").isEmpty()
    if any_common:
        bodies = stored(bodies, "fragment-texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_anchor(batches):
            ids, marks, start, count = (np.asarray(table.column(c)) for c in ("id", "mark", "start", "count"))
            later = later_strings(ids, start, count, table.column("body").to_pylist())
            owner = np.repeat(np.arange(len(ids)), count)
            at = np.flatnonzero(later)
            first = np.concatenate([[True], (at[1:] != at[:-1] + 1) | (owner[at[1:]] != owner[at[:-1]])]) if len(at) else at > 0
            runs = at[first]
            size = np.diff(np.append(np.flatnonzero(first), len(at)))
            of = owner[runs]
            yield pa.record_batch([pa.array(x) for x in (ids[of], marks[of], start[of] + runs - (np.cumsum(count) - count)[of], size)],
                                  ["id", "mark", "start", "count"])

    partly = (bodies.filter("not common").drop("common").repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(compare, "id long, mark long, start long, count long"))
    if any_common:
        partly = partly.union(later_single_strings(bodies.filter("common")))
    return whole.union(partly).groupBy("id", "mark").agg(F.collect_set(F.struct("start", "count")).alias("spans"))


def _by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted fragments in tables of about ``INDEX_BYTES``, never parting those of one anchor."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        anchor = np.asarray(batch.column(0))
        held.append(batch)
        if sum(b.column(5).nbytes for b in held) < INDEX_BYTES or not len(anchor):
            continue
        last = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
        if last or len(held) > 1 and held[-2].column(0)[-1].as_py() != anchor[0]:
            held[-1] = batch.slice(0, last)
            yield pa.Table.from_batches(held)
            held = [batch.slice(last)]
    if held and sum(map(len, held)):
        yield pa.Table.from_batches(held)


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                index_fragments: int = INDEX_FRAGMENTS) -> DataFrame:
    """Every document with its bytes, removed bytes, removed runs, and the bytes that are left (``kept``)."""
    spans = find_repeats(docs, id_col, text_col, index_fragments).withColumnsRenamed({"id": "_id", "mark": "_mark"})
    keyed = docs.withColumns({"_id": F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))),
                              "_mark": F.crc32(F.coalesce(F.col(text_col), F.lit("")))})

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def remove(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, found):
            data = (text or "").encode()
            runs = []
            for s in sorted((s["start"], s["start"] + s["count"] + LENGTH - 1) for s in spans if s) if spans is not None else []:
                if runs and s[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], s[1])
                else:
                    runs.append(list(s))
            edges = [0, *(x for run in runs for x in run), len(data)]
            rows.append((len(data), sum(b - a for a, b in runs), len(runs), b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return (keyed.join(spans, ["_id", "_mark"], "left").withColumn("_cut", remove(F.col(text_col), F.col("spans")))
            .select(*docs.columns, "_cut.*"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return cut_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
